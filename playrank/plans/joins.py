"""Joins that keep partitions balanced when join keys are skewed."""

from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank import files
from playrank.plans.packs import packed_join
from playrank.plans.staging import stage
from playrank.session import broadcast_threshold, shuffle_partitions

# Hot keys are detected by sampling this fraction of rows, then salted into groups of about a quarter of a partition.
_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 4

# Number of range predicates pushed down to a scan. More ranges prune better but make the filter longer.
_MAX_RANGES = 32


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a derived DataFrame, whose keys may be skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) broadcasts `lookup` if its runtime size allows, and otherwise splits the skewed
    partitions of `df`. Splitting requires both sides to come directly from a shuffle, which is not the case
    for a table just grouped by the join key. Rewriting the key as `greatest(key, key)` hides that
    partitioning from the planner and costs nothing when the table is broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    return df.join(
        lookup.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    source: DataFrame | None = None,
    key_shares: DataFrame | None = None,
) -> DataFrame:
    """Join raw input rows, which may contain any number of duplicates, to a lookup table with one row per key.

    AQE detects skew by shuffle bytes, so it misses duplicate rows, which compress to almost nothing. Unless
    `lookup` is small enough to broadcast, hot keys are therefore detected by sampling. Their rows are
    spread over several salts, and the lookup row is replicated for each. If `facts` is itself a join result, pass its
    upstream input as `source` to sample that instead. If each key's `share` of the rows is known, pass
    `key_shares` to skip sampling.
    """
    keys = [on] if isinstance(on, str) else on
    if is_broadcastable(lookup):
        return facts.join(lookup, keys, how)
    facts, lookup = _with_salts(facts, lookup, keys, source, key_shares)
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


def packed_lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Join like an inner `salted_lookup_join`, but shuffle compressed columns, which suits highly repetitive text.

    Every column of `facts` is shuffled, so select only the required columns first.
    """
    if is_broadcastable(lookup):
        return facts.join(lookup, key)
    return packed_join(
        *_with_salts(facts, lookup, [key], source), key, "_salt", lookup.count()
    )


def _with_salts(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    source: DataFrame | None,
    key_shares: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides: each fact row gets one of its key's salts, and lookup rows are replicated per salt."""
    if key_shares is None:
        sample = (facts if source is None else source).sample(_SAMPLE_FRACTION, seed=0)
        counts = stage(sample.groupBy(keys).count(), total=F.sum("count"))
        key_shares = counts.rows.withColumn(
            "share", F.col("count") / (counts.measures["total"] or 1)
        )
    total_salts = _SALTS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    salts_per_key = F.ceil(F.col("share") * total_salts)
    # Safe to broadcast: fewer than `total_salts` keys can have more than one salt.
    hot_keys = F.broadcast(
        key_shares.filter(salts_per_key > 1).select(
            F.struct(*keys).alias("_key"), salts_per_key.alias("_pieces")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", F.struct(*keys)).join(hot_keys, "_key", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    # Unlike a random salt, the partition id is stable across task retries.
    n_salts = F.coalesce("_pieces", F.lit(1))
    fact_salt = F.spark_partition_id() % n_salts
    lookup_salt = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return add_salt(facts, fact_salt), add_salt(lookup, lookup_salt)


def prune_to_ranges(
    df: DataFrame,
    column: str,
    targets: DataFrame,
    low_col: str = "",
    high_col: str = "",
) -> DataFrame:
    """Filter a stored table to ranges of the integer `column` that cover the values in `targets`.

    Each row of `targets` defines a range from `low_col` to `high_col`, both of which default to `column`.
    The ranges are merged into a few wider predicates and pushed down to the Parquet scan, which then skips historical
    data that a batch cannot affect. The result is a superset, so follow it with a join.
    """
    bounds = targets.select(
        F.col(low_col or column).alias("low"), F.col(high_col or column).alias("high")
    )
    min_low, max_low = bounds.agg(F.min("low"), F.max("low")).first()
    if min_low is None:
        return df.limit(0)
    bucket = F.width_bucket(
        "low", F.lit(float(min_low)), F.lit(float(max_low)), F.lit(_MAX_RANGES)
    )
    ranges = (
        bounds.groupBy(bucket)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .collect()
    )
    return df.filter(
        reduce(
            lambda a, b: a | b, (F.col(column).between(r.low, r.high) for r in ranges)
        )
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is backed by files whose total size is within the session's broadcast threshold."""
    spark, paths = df.sparkSession, df.inputFiles()
    limit = broadcast_threshold(spark)
    totals = accumulate(files.get_total_bytes(spark, unquote(path)) for path in paths)
    return bool(paths) and all(total <= limit for total in totals)
