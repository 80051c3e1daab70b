"""Model persistence: factor tables, artist statistics and settings, published as a single version."""

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from playrank.defaults import MIN_RATINGS, RANK
from playrank.functions.vectors import is_valid_vector
from playrank.operators.model import FactorModel, Recommender, to_single_precision
from playrank.operators.ratings import filter_valid_ratings
from playrank.operators.settings import AlsSettings
from playrank.operators.training import TrainingSet
from playrank.sources.dataset import Dataset
from playrank.sources.store import Store


def save_model(
    store: Store,
    model: FactorModel,
    artist_stats: DataFrame,
    settings: AlsSettings,
    also: dict[str, DataFrame] | None = None,
    **notes: Any,
) -> FactorModel:
    """Publish a model with its `artist_stats` and any extra tables in `also`, and return the saved model."""
    tables = {
        "user_factors": to_single_precision(model.users, model.rank),
        "artist_factors": to_single_precision(model.artists, model.rank),
        "artist_stats": artist_stats,
    }
    return load_model(
        store.publish(tables | (also or {}), settings=asdict(settings), **notes)
    )


def train_and_save(
    store: Store, ratings: DataFrame, settings: AlsSettings, **notes: Any
) -> FactorModel:
    """Train a model on valid ratings and publish it."""
    training_set = TrainingSet.of(ratings)
    return save_model(
        store, training_set.fit(settings), training_set.artist_stats, settings, **notes
    )


def load_model(store: Store) -> FactorModel:
    """Load the model from the store's current version."""
    return FactorModel(
        store.read("user_factors"), store.read("artist_factors"), _get_model_rank(store)
    )


class SavedModel:
    """Lazily reads a model from `model_dir` if given, otherwise from the dataset's own tables."""

    def __init__(self, dataset: Dataset, model_dir: str | None = None):
        self._source = Dataset(dataset.spark, model_dir) if model_dir else dataset
        self.rank = _get_model_rank(self._source.published)

    def rows(self, side: str) -> DataFrame:
        """Read the unfiltered factor table for `side`, either 'user' or 'artist'."""
        return self._source.table(f"{side}_factors")

    def vectors(self, side: str) -> DataFrame:
        """Return the factors for `side` that have exactly `rank` values, all finite. Others are treated as missing."""
        return self.rows(side).filter(is_valid_vector("features", self.rank))

    def load(self) -> FactorModel:
        """Load the valid user and artist factors as a model."""
        return FactorModel(self.vectors("user"), self.vectors("artist"), self.rank)


def load_recommender(
    dataset: Dataset, model_dir: str | None = None, min_ratings: int = MIN_RATINGS
) -> Recommender:
    """Build a recommender from a saved model and the dataset's current ratings and catalog."""
    model = SavedModel(dataset, model_dir).load()
    return Recommender(
        model,
        filter_valid_ratings(dataset.ratings()),
        dataset.artists(),
        min_ratings=min_ratings,
    )


def _get_model_rank(store: Store) -> int:
    return store.notes.get("settings", {}).get("rank", RANK)
