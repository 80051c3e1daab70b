"""Incrementally update ratings from a stream of play counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.numbers import scale_rating
from playrank.functions.text import null_to_empty
from playrank.plans.joins import salted_lookup_join
from playrank.plans.staging import stage
from playrank.sources.store import IncrementalTable, Store, latest_by


def _merge_listeners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_key").agg(F.max("baseline").alias("baseline"))


LISTENERS = IncrementalTable(
    "listeners",
    "user_key string, baseline long",
    "user_key",
    _merge_listeners,
    bucketed=True,
)
# Baselines never decrease, so a row's latest version has the highest baseline. Rows with a zero baseline are stored
# with a null rating so that they can be rescaled when the baseline increases.
RATED_PLAYS = IncrementalTable(
    "rated_plays",
    "seq long, user_key string, artist_key string, plays long, baseline long, rating double",
    "user_key",
    merge=latest_by(["seq"], "baseline"),
    bucketed=True,
)


def update_play_ratings(store: Store, play_log: DataFrame) -> None:
    """Compute ratings for the batch and rescale the existing rows of listeners whose baseline increased."""
    plays = play_log.dropna(subset="plays").select(
        "seq", null_to_empty(F.col("user_key")).alias("user_key"), "artist_key", "plays"
    )
    old_baselines = store.read(
        LISTENERS, among=plays.select("user_key")
    ).withColumnRenamed("baseline", "old_baseline")
    batch_baselines = store.add(
        LISTENERS, _merge_listeners(plays.withColumnRenamed("plays", "baseline"))
    )
    baseline_increased = F.col("baseline") > F.col("old_baseline")
    listeners = stage(
        batch_baselines.select("user_key", "baseline")
        .join(old_baselines, "user_key", "left")
        .withColumn("baseline", F.greatest("baseline", "old_baseline")),
        any_raised=F.max(baseline_increased),
    )

    if listeners.measures["any_raised"]:
        existing_plays = store.read(
            RATED_PLAYS,
            among=listeners.rows.filter(baseline_increased).select("user_key"),
        )
        plays = plays.unionByName(existing_plays.select(plays.columns))
    with_baseline = salted_lookup_join(
        plays, listeners.rows.select("user_key", "baseline"), "user_key"
    )
    store.add(
        RATED_PLAYS,
        with_baseline.withColumn(
            "rating", scale_rating(F.col("plays"), F.col("baseline"))
        ),
    )
