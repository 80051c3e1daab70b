"""Nearest-neighbour search over user and artist factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.defaults import TOP_N, NUM_NEIGHBOURS
from playrank.functions.vectors import l2_normalise
from playrank.operators.model import Recommender
from playrank.operators.ratings import PAIR_KEYS
from playrank.operators.search import Ranking, top_k_matches
from playrank.operators.shortlists import approx_top_k_matches
from playrank.plans.joins import lookup_join
from playrank.plans.ordering import top_per_group
from playrank.plans.staging import materialize

_MATCH_COLUMNS = ["query_id", "rank", "item_id", "score"]

# Cosine similarities equal to this many decimal places count as ties, to tolerate rounding error in the vectors.
_COSINE_DECIMALS = 9


def nearest_artists(
    recommender: Recommender, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each eligible artist's exact nearest neighbours by cosine similarity."""
    unit_vectors = _normalize_factors(
        recommender.eligible, "artist_id", recommender.model.rank
    )
    ranking = Ranking(num_neighbours, decimals=_COSINE_DECIMALS, skip_self=True)
    matches = top_k_matches(
        unit_vectors.toDF("query_id", "vector"), unit_vectors, ranking
    )
    names = recommender.eligible.select("artist_id", "artist_name").toDF(
        "item_id", "other_name"
    )
    with_names = lookup_join(matches, names, "item_id", "left").select(
        "query_id", "rank", "item_id", "other_name", "score"
    )
    return with_names.toDF("artist_id", "rank", "other_id", "other_name", "similarity")


def approx_nearest_users(
    user_vectors: DataFrame,
    rank: int,
    recall: float,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return each user's approximate nearest neighbours by cosine similarity."""
    unit_vectors = _normalize_factors(user_vectors, "user_id", rank)
    # Ties go to the lower id, so among users with identical vectors only the first `num_neighbours + 1` can be selected.
    candidates = top_per_group(
        unit_vectors, ["vector"], ["item_id"], num_neighbours + 1
    ).drop("rank")
    ranking = Ranking(num_neighbours, skip_self=True)
    matches = approx_top_k_matches(
        unit_vectors.toDF("query_id", "vector"), candidates, ranking, recall
    )
    return matches.select(_MATCH_COLUMNS).toDF(
        "user_id", "rank", "other_id", "similarity"
    )


def approx_top_artists(
    recommender: Recommender, recall: float, top_n: int = TOP_N
) -> DataFrame:
    """Return each user's approximate top N eligible artists, excluding those already rated."""
    matches = approx_top_k_matches(
        recommender.model.users.select("user_id", "features").toDF(
            "query_id", "vector"
        ),
        recommender.eligible.select("artist_id", "features").toDF("item_id", "vector"),
        Ranking(top_n),
        recall,
        recommender.ratings.select(PAIR_KEYS).toDF("query_id", "item_id"),
    )
    return matches.select(_MATCH_COLUMNS).toDF("user_id", "rank", "artist_id", "score")


def top_users_per_artist(recommender: Recommender, top_n: int = TOP_N) -> DataFrame:
    """Return each eligible artist's exact top N users by score, excluding those who already rated it."""
    matches = top_k_matches(
        recommender.eligible.select("artist_id", "features").toDF("query_id", "vector"),
        recommender.model.users.select("user_id", "features").toDF("item_id", "vector"),
        Ranking(top_n),
        recommender.ratings.select("artist_id", "user_id").toDF("query_id", "item_id"),
    )
    return matches.select(_MATCH_COLUMNS).toDF("artist_id", "rank", "user_id", "score")


def _normalize_factors(factors: DataFrame, id_col: str, rank: int) -> DataFrame:
    """Return L2-normalized factors as `item_id, vector`, dropping zero vectors."""
    normalized = factors.select(
        F.col(id_col).alias("item_id"), l2_normalise("features", rank).alias("vector")
    )
    return materialize(normalized).dropna()
