"""Exact top-k search by dot product, without materializing the query-item cross join.

Queries are `query_id, vector`, items are `item_id, vector`, and exclusions are `query_id, item_id`. Results
are `query_id, k, rank, item_id, score`, ranked by score with ties broken by the lower item id. Exclusions apply
before the top-k limit, so a query gets k results whenever enough eligible items exist. Scores are computed inside
tasks, and each task emits only its top matches.

Queries can also share point-in-time exclusions. They then have `owner, as_of` as well, and the exclusions are
`owner, item_id, since`. A query excludes its owner's items where `since <= as_of`.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playrank.operators.search_kernel import MATCH_SCHEMA, prepare_shard, search_shard
from playrank.plans.joins import lookup_join
from playrank.plans.staging import materialize, empty_dataframe, stage
from playrank.session import shuffle_partitions, task_slots

# Maximum items per task, about 30 MB at rank 10. Also bounds the size of a query's exclusion list.
SHARD_SIZE = 250_000

# Approximate maximum result rows per task, and the minimum queries per block that justify replicating the items.
BLOCK_RESULTS = 500_000
_MIN_BLOCK_QUERIES = 2000


@dataclass(frozen=True)
class Ranking:
    """Options for ranking matches.

    `k` is the number of matches per query, either a constant or a column of the queries. With `decimals`, scores
    are compared after rounding to that many places. With `skip_self`, a query never matches the item with the same id.
    """

    k: int | Column
    decimals: int | None = None
    skip_self: bool = False


def top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the top-k items for each query. `items` is read several times, so it should be cheap to read.

    Items that fit in one shard are broadcast. Otherwise, item shards are cogrouped with query blocks,
    which requires a shuffle.
    """
    spark = queries.sparkSession
    n_items = items.count()
    if n_items == 0:
        return empty_dataframe(spark, from_arrow_schema(MATCH_SCHEMA))
    excluded = empty_exclusions(spark) if excluded is None else excluded
    if n_items > SHARD_SIZE:
        inputs = materialize(queries), items, excluded.distinct()
        return top_k_matches_in_cells(
            *(df.withColumn("cell", F.lit(0)) for df in inputs), ranking
        )

    shard = spark.sparkContext.broadcast(
        prepare_shard(items.select("item_id", "vector").toArrow())
    )
    excluded = excluded.join(
        F.broadcast(items.select("item_id")), "item_id", "left_semi"
    )
    queries_with_k = _with_k(queries, ranking).repartition(_exclusion_key(excluded))
    options = ranking.decimals, ranking.skip_self
    return _with_exclusions(queries_with_k, excluded).mapInArrow(
        lambda batches: search_shard(batches, shard.value, *options),
        from_arrow_schema(MATCH_SCHEMA),
    )


def top_k_matches_in_cells(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return each query's top-k items within its `cell`, a low-cardinality column of all three inputs.

    Each cell is split into item shards and query blocks. One task searches one shard for one block, and each
    query's per-shard results are then merged and reranked. `excluded` must not contain duplicates.
    """
    spark = queries.sparkSession
    queries_with_k = _with_k(queries, ranking)
    layout = stage(
        _plan_cell_partitions(queries_with_k, items), most_shards=F.max("shards")
    )
    broadcast_layout = F.broadcast(layout.rows)

    sharded = items.join(broadcast_layout, "cell").withColumn(
        "shard", F.pmod(F.xxhash64("item_id"), "shards")
    )
    item_replicas = sharded.withColumn("block", _explode_range("blocks"))
    query_replicas = (
        queries_with_k.join(broadcast_layout, "cell")
        .withColumn("block", F.pmod(F.xxhash64("query_id", "k"), "blocks"))
        .withColumn("shard", _explode_range("shards"))
    )
    excluded = lookup_join(
        excluded, sharded.select("cell", "item_id", "shard"), ["cell", "item_id"]
    )
    query_replicas = _with_exclusions(query_replicas, excluded, "shard")

    options = ranking.decimals, ranking.skip_self

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return MATCH_SCHEMA.empty_table()
        return pa.Table.from_batches(
            search_shard(block.to_batches(), prepare_shard(shard), *options),
            MATCH_SCHEMA,
        )

    # Groups are far more expensive to compute than their byte size suggests, so use a fixed number of partitions.
    group_keys = ["partition", "cell", "shard", "block"]
    n_partitions = shuffle_partitions(spark)
    partition_id = (
        (F.col("cell") + F.col("shard") * F.col("blocks") + F.col("block"))
        % n_partitions
    ).cast("int")
    query_groups, item_groups = (
        df.withColumn("partition", partition_id)
        .select(*group_keys, *columns, "vector")
        .repartitionById(n_partitions, "partition")
        .groupBy(group_keys)
        for df, columns in (
            (query_replicas, ["query_id", "k", "excluded"]),
            (item_replicas, ["item_id"]),
        )
    )
    matches = query_groups.cogroup(item_groups).applyInArrow(
        search, from_arrow_schema(MATCH_SCHEMA)
    )
    return (
        matches
        if layout.measures["most_shards"] == 1
        else _rerank_matches(matches, ranking)
    )


def empty_exclusions(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the exclusions schema."""
    return empty_dataframe(spark, "query_id long, item_id long")


def _plan_cell_partitions(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each cell's number of `shards` and the fewest `blocks` that bound task output and fill the task slots."""
    n_results = F.sum(F.least("k", F.lit(SHARD_SIZE)))
    query_stats = queries.groupBy("cell").agg(
        F.count("*").alias("n"), n_results.alias("results")
    )
    shard_counts = items.groupBy("cell").agg(
        F.ceil(F.count("*") / SHARD_SIZE).alias("shards")
    )
    blocks_for_slots = F.least(
        task_slots(queries.sparkSession) / F.col("shards"),
        F.col("n") / _MIN_BLOCK_QUERIES,
    )
    n_blocks = F.ceil(F.greatest(F.col("results") / BLOCK_RESULTS, blocks_for_slots))
    return query_stats.join(shard_counts, "cell").select(
        "cell", "shards", n_blocks.alias("blocks")
    )


def _rerank_matches(matches: DataFrame, ranking: Ranking) -> DataFrame:
    score = (
        F.col("score")
        if ranking.decimals is None
        else F.rint(F.col("score") * 10.0**ranking.decimals)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "k").orderBy(score.desc(), "item_id")
    )
    # Prefer a constant limit, which Spark can also apply before the shuffle.
    limit = ranking.k if isinstance(ranking.k, int) else F.col("k")
    return matches.withColumn("rank", rank).where(F.col("rank") <= limit)


def _with_k(queries: DataFrame, ranking: Ranking) -> DataFrame:
    return queries.withColumn("k", F.lit(ranking.k).cast("int")).where(F.col("k") > 0)


def _exclusion_key(excluded: DataFrame) -> str:
    return "owner" if "owner" in excluded.columns else "query_id"


def _with_exclusions(
    queries: DataFrame, excluded: DataFrame, *extra_keys: str
) -> DataFrame:
    """Add the `excluded` array column. The planner cannot estimate array sizes, so the arrays are never broadcast.

    Exclusions are deduplicated, so even a hot query's array holds at most one shard's ids.
    """
    keys = [_exclusion_key(excluded), *extra_keys]
    temporal = "since" in excluded.columns
    grouped = excluded.groupBy(keys).agg(
        F.collect_set(F.struct("item_id", "since") if temporal else "item_id").alias(
            "all"
        )
    )
    excluded_ids = (
        F.filter("all", lambda x: x["since"] <= F.col("as_of"))["item_id"]
        if temporal
        else F.col("all")
    )
    return (
        queries.join(grouped.hint("merge"), keys, "left")
        .withColumn("excluded", excluded_ids)
        .drop("all")
    )


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))
