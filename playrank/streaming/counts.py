"""Incremental aggregates over the reaction stream: per-artist rating totals and daily charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.operators.reactions import reaction_counts
from playrank.plans.ordering import top_per_group
from playrank.sources.feedback_tables import log_reactions
from playrank.sources.store import IncrementalTable, Store, latest_by, sum_by

ARTIST_TOTALS = IncrementalTable(
    "artist_totals",
    "artist_id long, n_streamed long, n_ratings long, rating_sum double",
    "artist_id",
    merge=sum_by(["artist_id"]),
)
DAILY_REACTION_COUNTS = IncrementalTable(
    "daily_verdicts",
    "chart_day date, artist_id long, n_likes long, n_dislikes long",
    "chart_day",
    merge=sum_by(["chart_day", "artist_id"]),
)
# A day's chart never shrinks, so upserting a newer version overwrites every rank of the previous one.
DAILY_CHARTS = IncrementalTable(
    "daily_charts",
    "chart_day date, rank int, artist_id long, n_likes long, n_dislikes long, version int",
    "chart_day",
    merge=latest_by(["chart_day", "rank"], "version"),
)


def seed_artist_totals(store: Store, ratings: DataFrame) -> None:
    """Initialize the artist totals from the static ratings if the store has no totals yet."""
    if ARTIST_TOTALS.name not in store:
        with store.commit():
            store.add(ARTIST_TOTALS, _totals(ratings, streamed=False))


def update_artist_totals(
    store: Store, reactions: DataFrame, catalog: DataFrame
) -> None:
    """Add the batch's new accepted reactions to the per-artist totals."""
    store.add(
        ARTIST_TOTALS, _totals(log_reactions(store, reactions, catalog), streamed=True)
    )


def update_daily_charts(
    store: Store, reactions: DataFrame, catalog: DataFrame, top_n: int
) -> None:
    """Count the batch's new accepted reactions by event date and recompute the charts for the affected days."""
    feedback = log_reactions(store, reactions, catalog)
    batch_counts = store.add(
        DAILY_REACTION_COUNTS,
        feedback.groupBy(F.to_date("ts").alias("chart_day"), "artist_id").agg(
            *reaction_counts()
        ),
    )
    affected_days = [
        row.chart_day for row in batch_counts.select("chart_day").distinct().collect()
    ]
    candidates = store.read(DAILY_REACTION_COUNTS).filter(
        F.col("chart_day").isin(affected_days) & (F.col("n_likes") > 0)
    )
    charts = top_per_group(
        candidates, ["chart_day"], [F.desc("n_likes"), "artist_id"], top_n
    )
    store.add(DAILY_CHARTS, charts.withColumn("version", F.lit(store.version)))


def _totals(ratings: DataFrame, streamed: bool) -> DataFrame:
    return ratings.groupBy("artist_id").agg(
        F.count_if(F.lit(streamed)).alias("n_streamed"),
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )
