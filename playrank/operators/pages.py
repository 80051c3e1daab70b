"""Point-in-time playlist pages that reflect user reactions, and popularity-based lists for cold-start visitors."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playrank.defaults import TOP_N, PAGE_SIZE
from playrank.operators.model import Recommender
from playrank.operators.ratings import PAIR_KEYS
from playrank.plans.joins import lookup_join, salted_lookup_join
from playrank.plans.ordering import Slices, number_rows, top_per_group
from playrank.plans.staging import materialize, stage, run_concurrently

# Initial and maximum chunk sizes for scanning the popularity ranking.
FIRST_STRETCH, _MAX_STRETCH = 512, 65_536

_RUNNING_TOP_K_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "time": pa.int64(),
        "artist_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def pages_as_of(
    recommender: Recommender,
    page_views: DataFrame,
    reactions: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each page view's top candidates that the user had not reacted to as of its `seq`.

    `page_views` is `seq, user_id`, `reactions` is `seq, user_id, artist_id`, and the result is
    `seq, user_id, rank, artist_id, score`. The catalog is searched once per user, not once per page, for the top
    artists that the user never reacts to. A reverse chronological scan then adds each artist with a reaction back
    to the candidates. To spread very active users across tasks, it runs first over whole time slices and then
    within each slice.
    """
    spark = page_views.sparkSession
    page_views, first_reactions, _ = run_concurrently(
        spark,
        lambda: materialize(page_views.select("seq", "user_id")),
        lambda: materialize(
            reactions.groupBy(PAIR_KEYS).agg(F.min("seq").alias("seq"))
        ),
        lambda: recommender.eligible,
    )
    rated, slices = run_concurrently(
        spark,
        lambda: materialize(recommender.rated_by(page_views)),
        lambda: Slices.of(
            page_views.select("seq").union(first_reactions.select("seq")), "seq"
        ),
    )
    first_reactions = lookup_join(
        first_reactions, page_views.select("user_id").distinct(), "user_id", "left_semi"
    )
    base_candidates, reacted_candidates = run_concurrently(
        spark,
        lambda: recommender.top_artists(
            page_size, page_views, rated.unionByName(first_reactions.select(PAIR_KEYS))
        ).drop("rank"),
        lambda: materialize(
            recommender.model.score(
                recommender.candidates_among(first_reactions, rated)
            )
        ),
    )
    reacted_candidates, page_views = (
        df.withColumn("slice", slices.index(F.col("seq")))
        for df in (reacted_candidates, page_views)
    )

    top_per_slice = top_per_group(
        reacted_candidates,
        ["user_id", "slice"],
        [F.desc("score"), "artist_id"],
        page_size,
    )
    top_at_slice_end = _top_k_as_of(
        top_per_slice.unionByName(base_candidates, allowMissingColumns=True),
        page_views.select("user_id", "slice").distinct(),
        ["user_id"],
        "slice",
        page_size,
    )
    candidates = reacted_candidates.unionByName(
        top_at_slice_end, allowMissingColumns=True
    )
    return _top_k_as_of(candidates, page_views, ["user_id", "slice"], "seq", page_size)


def _top_k_as_of(
    artists: DataFrame, queries: DataFrame, group_cols: list[str], time_col: str, k: int
) -> DataFrame:
    """For each as-of query, return the top `k` artists in its group whose `time_col` is later or null (no expiry).

    Scans the rows once in reverse chronological order, carrying at most `k` artists between batches.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            events = pa.concat_batches([*carryover, batch])
            top_indices = _running_top_k(events, group_cols, k)
            is_query = np.array(events["artist_id"].is_null())
            top_per_query = top_indices[is_query]
            selected, offsets = (
                events.take(top_per_query[top_per_query >= 0]),
                np.r_[0, (top_per_query >= 0).sum(axis=1).cumsum()],
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, selected[name])
                for name in ("artist_id", "score")
            )
            yield pa.record_batch(
                [
                    *events.filter(is_query).select(["user_id", time_col]).columns,
                    *list_arrays,
                ],
                schema=_RUNNING_TOP_K_SCHEMA,
            )
            carryover = [events.take(top_indices[-1][top_indices[-1] >= 0])]

    events = artists.select(*group_cols, time_col, "artist_id", "score").unionByName(
        queries.select(*group_cols, time_col), allowMissingColumns=True
    )
    sorted_events = events.repartition(*group_cols).sortWithinPartitions(
        *group_cols, F.desc_nulls_first(time_col), F.asc_nulls_first("artist_id")
    )
    return (
        sorted_events.mapInArrow(
            scan_partition, from_arrow_schema(_RUNNING_TOP_K_SCHEMA)
        )
        .select(
            "user_id",
            F.col("time").alias(time_col),
            F.posexplode(F.arrays_zip("artist_id", "score")),
        )
        .select(time_col, "user_id", (F.col("pos") + 1).alias("rank"), "col.*")
    )


def _running_top_k(events: pa.RecordBatch, group_cols: list[str], k: int) -> np.ndarray:
    """For each event, return the row indices of its group's top `k` artists so far, padded with -1.

    The cumulative minimum of the ranks gives the best so far. The values it discards at each step form a new sequence,
    whose cumulative minimum gives the second best, and so on. Later groups rank ahead of earlier ones, which resets
    the minimum for each group.
    """
    keys = np.column_stack([events[name].to_numpy() for name in group_cols])
    group_ids = np.r_[0, (keys[1:] != keys[:-1]).any(axis=1).cumsum()]
    is_query = np.array(events["artist_id"].is_null())
    artist_ids, scores = (
        events[name].fill_null(0).to_numpy() for name in ("artist_id", "score")
    )
    order = np.lexsort((artist_ids, -scores, -group_ids, is_query))
    ranks = np.argsort(order)
    top_ranks = np.empty((len(order), k), np.int64)
    for position in range(k):
        top_ranks[:, position] = running_min = np.minimum.accumulate(ranks)
        ranks = np.maximum(ranks, np.r_[len(order), running_min[:-1]])
    row_indices = np.r_[order, -1][top_ranks]
    return np.where(
        (group_ids[row_indices] == group_ids[:, None]) & ~is_query[row_indices],
        row_indices,
        -1,
    )


def most_rated_unseen(
    visitors: DataFrame,
    popular_artists: DataFrame,
    interactions: list[DataFrame],
    top_n: int = TOP_N,
) -> DataFrame:
    """For each visitor, return the most rated `popular_artists` that they have not interacted with.

    Each DataFrame in `interactions` is `user_id, artist_id` or `user_id, artist_name`. Nearly every list can be
    filled from the top of the popularity ranking, so it is scanned in chunks of increasing size, each only for the
    visitors whose list is still incomplete. Interactions with artists beyond those chunks are ignored.
    """
    visitors, ranking = run_concurrently(
        visitors.sparkSession,
        lambda: materialize(visitors),
        lambda: number_rows(
            popular_artists, [F.desc("n_ratings"), "artist_id"], "place"
        ),
    )
    num_artists = ranking.count()
    pending, chunk_results, low, chunk_size = (
        visitors.withColumn("found", F.lit(0)),
        [],
        0,
        FIRST_STRETCH,
    )
    while True:
        high = min(low + chunk_size, num_artists)
        chunk = ranking.where(F.col("place").between(low + 1, high))
        chunk_interactions = (
            salted_lookup_join(pairs, pending, "user_id", "left_semi")
            .distinct()
            .join(chunk, pairs.columns[1])
            for pairs in interactions
        )
        seen = (
            reduce(DataFrame.unionByName, chunk_interactions)
            .groupBy("user_id")
            .agg(F.collect_set("place").alias("met"))
        )

        seen_ranks = F.coalesce("met", F.array())
        max_rank = F.least(F.lit(high), low + top_n + F.size(seen_ranks)).cast("long")
        unseen_ranks = F.array_except(
            F.when(max_rank > low, F.sequence(F.lit(low + 1), max_rank)), seen_ranks
        )
        num_found = F.col("found") + F.size("places")
        staged = stage(
            pending.join(seen, "user_id", "left").select(
                "user_id",
                "found",
                F.slice(unseen_ranks, 1, top_n - F.col("found")).alias("places"),
            ),
            n_short=F.count_if(num_found < top_n),
        )
        chunk_results.append(staged.rows)
        if not staged.measures["n_short"] or high == num_artists:
            break
        pending = staged.rows.where(num_found < top_n).select(
            "user_id", num_found.alias("found")
        )
        low = high
        chunk_size = min(8 * chunk_size, _MAX_STRETCH)

    exploded = reduce(DataFrame.unionByName, chunk_results).select(
        "*", F.posexplode("places").alias("offset", "place")
    )
    ranked = exploded.select(
        "user_id", (F.col("found") + F.col("offset") + 1).alias("rank"), "place"
    )
    return lookup_join(ranked, ranking, "place", "left").select(
        "user_id", "rank", *popular_artists.columns
    )
