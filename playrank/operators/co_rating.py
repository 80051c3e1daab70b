"""Exact counts of shared listeners between artists, without exploding each user's ratings into artist pairs.

This is a tiled sparse matrix product. Artists are partitioned into blocks, and each pair of blocks (a tile) has a
fixed-size co-occurrence matrix. A tile streams two lists per user: the user's artists in each of its two blocks. A
user's list is therefore shuffled once per block they have rated in, regardless of the number of users. Blocks are
ordered by popularity, so most of a user's artists fall in the first few. A tile too large for one task is split into
parts whose counts are summed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrank.defaults import MIN_RATINGS, NUM_NEIGHBOURS
from playrank.operators.ratings import PAIR_KEYS, has_min_ratings
from playrank.plans.joins import lookup_join
from playrank.plans.ordering import number_rows, top_per_group
from playrank.plans.staging import materialize
from playrank.session import shuffle_partitions

# Block size (each task's matrix has its square in cells) and the approximate maximum number of pairs per task.
ARTISTS_PER_BLOCK = 4096
PAIRS_PER_TASK = 2 * 10**9

_PAIRS_PER_BATCH = 2**20


def top_co_rated(
    ratings: DataFrame, k: int = NUM_NEIGHBOURS, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each artist's top `k` co-rated artists as `artist_id, rank, other_id, n_shared, jaccard`.

    Only artists that meet the `min_ratings` threshold are considered.
    """
    block_size = ARTISTS_PER_BLOCK
    interactions = materialize(ratings.groupBy(PAIR_KEYS).count())
    artists = _assign_artist_blocks(interactions, min_ratings)
    user_blocks = materialize(
        lookup_join(interactions, artists, "artist_id")
        .groupBy("user_id", "block")
        .agg(F.collect_list("slot").alias("slots"))
    )
    tile_keys = ["block", "other_block"]
    user_tiles = user_blocks.join(
        user_blocks.toDF("user_id", "other_block", "other_slots").hint("merge"),
        "user_id",
    )
    tile_parts = user_tiles.groupBy(tile_keys).agg(
        F.ceil(F.sum(F.size("slots") * F.size("other_slots")) / PAIRS_PER_TASK).alias(
            "parts"
        )
    )

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, other_block, n_parts, _ = (value.as_py() for value in key)
        counts = _count_pairs(batches, block_size)
        if block == other_block:
            np.fill_diagonal(counts, 0)
        # Partial counts cannot determine the top k, so each part of a split tile emits all its counts.
        for slots, other_slots in _top_k_per_row(
            counts, k if n_parts == 1 else block_size
        ):
            indices = {
                "place": block * block_size + slots,
                "other_place": other_block * block_size + other_slots,
            }
            yield pa.record_batch(
                indices | {"n_shared": counts[slots, other_slots].astype(np.int64)}
            )

    task_keys = [*tile_keys, "parts", "part"]
    shared_counts = (
        lookup_join(user_tiles, materialize(tile_parts), tile_keys)
        .select(
            *tile_keys,
            "parts",
            F.pmod(F.xxhash64("user_id"), "parts").alias("part"),
            "slots",
            "other_slots"
        )
        .repartition(shuffle_partitions(ratings.sparkSession), *task_keys)
        .groupBy(task_keys)
        .applyInArrow(count_tile, "place long, other_place long, n_shared long")
        .groupBy("place", "other_place")
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    artist_lookup = artists.select(
        (F.col("block") * block_size + F.col("slot")).alias("place"),
        "artist_id",
        "n_listeners",
    )
    candidates = lookup_join(
        shared_counts,
        artist_lookup.toDF("other_place", "other_id", "n_others"),
        "other_place",
    )
    top_pairs = lookup_join(
        top_per_group(candidates, ["place"], [F.desc("n_shared"), "other_id"], k),
        artist_lookup,
        "place",
    )
    union_size = F.col("n_listeners") + F.col("n_others") - F.col("n_shared")
    return top_pairs.select(
        "artist_id",
        "rank",
        "other_id",
        "n_shared",
        (F.col("n_shared") / union_size).alias("jaccard"),
    )


def _assign_artist_blocks(interactions: DataFrame, min_ratings: int) -> DataFrame:
    """Return `artist_id, n_listeners, block, slot` for artists that meet the `min_ratings` threshold.

    Slots are ordered by artist id for tie-breaking.
    """
    stats = interactions.groupBy("artist_id").agg(
        F.count("*").alias("n_listeners"), F.sum("count").alias("n_ratings")
    )
    ranked = number_rows(
        stats.filter(has_min_ratings(min_ratings)),
        [F.desc("n_listeners"), "artist_id"],
        "rank",
        start=0,
    )
    with_block = ranked.select(
        "artist_id",
        "n_listeners",
        F.floor(F.col("rank") / ARTISTS_PER_BLOCK).alias("block"),
    )
    slot = F.row_number().over(Window.partitionBy("block").orderBy("artist_id")) - 1
    return materialize(with_block.withColumn("slot", slot.cast("short")))


def _count_pairs(batches: Iterator[pa.RecordBatch], block_size: int) -> np.ndarray:
    """Build a tile's co-occurrence matrix: the number of users for each pair of slots from its two blocks."""
    counts = np.zeros(block_size * block_size, np.uint32)
    for batch in batches:
        row_offsets = batch["slots"].flatten().to_numpy().astype(np.int64) * block_size
        user_indices = np.repeat(
            np.arange(len(batch)), batch["slots"].value_lengths().to_numpy()
        )
        lengths = batch["other_slots"].value_lengths().to_numpy()[user_indices]
        splits = (
            np.flatnonzero(np.diff(lengths.cumsum(dtype=np.int64) // _PAIRS_PER_BATCH))
            + 1
        )
        for chunk_offsets, chunk_users, chunk_lengths in zip(
            *(np.split(x, splits) for x in (row_offsets, user_indices, lengths))
        ):
            columns = batch["other_slots"].take(chunk_users).flatten().to_numpy()
            np.add.at(
                counts, np.repeat(chunk_offsets, chunk_lengths) + columns, np.uint32(1)
            )
    return counts.reshape(block_size, block_size)


def _top_k_per_row(
    counts: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of each row's top `k` nonzero counts, breaking ties by lowest column."""
    block_size = len(counts)
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    for rows in np.array_split(
        nonzero_rows, len(nonzero_rows) * block_size // _PAIRS_PER_BATCH + 1
    ):
        sort_keys = np.arange(block_size) - counts[rows].astype(np.int64) * block_size
        cutoff = np.partition(sort_keys, min(k, block_size) - 1, axis=1)[
            :, min(k, block_size) - 1, None
        ]
        row, column = np.nonzero((sort_keys <= cutoff) & (sort_keys < 0))
        yield rows[row], column
