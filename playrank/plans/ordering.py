"""Order-dependent operations that avoid moving a whole table, or a whole skewed group, into a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.plans.joins import lookup_join
from playrank.plans.staging import stage
from playrank.session import shuffle_partitions

# `monotonically_increasing_id` stores the partition id in its upper bits and the row offset in the lower 33.
_ROW_OFFSET_BITS = 33

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark also applies this limit before the shuffle, so a skewed group shuffles at most `k` rows per input task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from `start`, globally or `within` each group of non-null keys.

    `order_by` must have no ties. The sort uses range partitioning, which spreads even a skewed group over many
    partitions. A row's number is its offset in its partition plus the row counts of all preceding partitions.
    """
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sorted_df = df.orderBy(*within, *order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    staged = stage(sorted_df, last_partition=F.max(partition_id))
    numbered = staged.rows
    if last_partition := staged.measures["last_partition"]:
        sizes = dict(numbered.groupBy(partition_id).count().collect())
        offsets = _long_array(
            list(
                accumulate((sizes.get(p, 0) for p in range(last_partition)), initial=0)
            )
        )
        numbered = numbered.withColumn(
            "_place",
            offsets[partition_id] + F.col("_place").bitwiseAND(2**_ROW_OFFSET_BITS - 1),
        )
    row_idx = F.col("_place")
    if within:
        numbered = lookup_join(
            numbered,
            numbered.groupBy(*within).agg(F.min(row_idx).alias("_first")),
            list(within),
        )
        row_idx = row_idx - F.col("_first")
    return numbered.select(*df.columns, (row_idx + start).alias(output_col))


def collect_sample(df: DataFrame, key: str, n_rows: int, sample_size: int) -> pa.Table:
    """Collect about `sample_size` of the `n_rows` rows for job planning, deduplicated and sorted by `key`.

    Rows are sampled by key hash, so the choice of keys does not depend on how `df` is partitioned.
    """
    if sample_size < n_rows:
        df = df.filter(F.xxhash64(key) < 2**64 * sample_size // n_rows - 2**63)
    return df.dropDuplicates([key]).toArrow().sort_by(key)


@dataclass(frozen=True)
class Slices:
    """Contiguous ranges of an integer column that each hold a similar fraction of a table's values.

    Adding the slice to a window's partition key keeps its partitions small even for a hot key. Any state a slice
    needs from earlier slices is carried forward in a summary row.
    """

    ends: list[int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Slices":
        """Choose boundaries from sampled values, so that every slice but the last ends on a value present in `df`."""
        sample_size = (
            shuffle_partitions(df.sparkSession)
            * _SLICES_PER_PARTITION
            * _SAMPLES_PER_SLICE
        )
        values = np.asarray(
            collect_sample(df.select(column), column, df.count(), sample_size)[column]
        )
        return cls(values[_SAMPLES_PER_SLICE - 1 :: _SAMPLES_PER_SLICE].tolist())

    def index(self, value: Column) -> Column:
        """Return the index of the slice containing `value`, using binary search."""
        upper_bounds = _long_array(self.ends)
        steps = F.lit(
            [2**bit for bit in reversed(range(len(self.ends).bit_length() or 1))]
        )
        slice_idx = F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(upper_bounds, acc + step - 1) < value, acc + step
            ).otherwise(acc),
        )
        # Mark the result non-nullable so that a join on the slice does not repeat the search in a null filter.
        return F.coalesce(slice_idx, F.lit(0))

    def is_end(self, value: Column, index: Column) -> Column:
        """Return whether `value`, which lies in slice `index`, is the last value before the next slice."""
        return F.get(_long_array(self.ends), index).eqNullSafe(value)


def _long_array(values: list[int]) -> Column:
    """Build an array literal, sent to the JVM as one string to avoid one call per element."""
    elements = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return elements.cast("array<long>")
