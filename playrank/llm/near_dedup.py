"""Near-duplicate document clustering using DartMinHash LSH banding and exact similarity verification.

1. Each distinct text becomes one node, with a key for each band of its signature.
2. Nodes that share a band key are candidates. A candidate with too many unique shingles cannot match any other and is
   pruned. This removes texts that only share a common passage from the buckets.
3. Buckets are never expanded into pairs: each candidate is compared with one pivot, the most central node that it
   shares a bucket with. This resolves a dense cluster of any size in linear time.
4. Buckets that still contain several clusters are resolved exactly. Their nodes are partitioned into blocks of bounded
   size. Each task compares the unconnected candidates in a pair of blocks and emits only edges that merge clusters.
5. The connected components of the resulting graph are the final clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import is_new, offsets_to_row_indices
from playrank.llm.dart_minhash import Similarities, WeightedSets
from playrank.llm.exchange import (
    PACKED_SCHEMA,
    Exchange,
    compute_bucket_count,
    rebatch_records,
)
from playrank.llm.texts import (
    blocks,
    select_id_and_text,
    semi_join_docs,
    list_array,
    text_digest,
    make_text_udf,
)
from playrank.operators.graphs import find_connected_components
from playrank.plans.joins import lookup_join, salted_lookup_join
from playrank.plans.staging import Staged, materialize, stage

# Target text size per block. Each node counts as at least `_NODE_BYTES`, which also bounds the nodes per block.
BLOCK_BYTES = 2**21
_NODE_BYTES = 2**11

# `share` is a shingle's fraction of its text's weight. The sizes are text bytes per bucket and shingles per batch.
_SHINGLE_DTYPE = np.dtype([("hash", "u8"), ("node", "i8"), ("share", "f4")])
_BUCKET_BYTES, _COMBINED_SHINGLES = 2**22, 2**19


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity `s` shares no band with probability `(1 - s**rows)**bands`. With the defaults, the false
    negative rate is 1 in 80,000 at 0.8 and negligible at 0.85, while 1% of pairs at 0.3 become candidates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    rows: int = 7


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id, class_id` for each row, where `class_id` is the lowest id among its transitive near duplicates.

    Texts are near duplicates if the weighted Jaccard similarity of their `WeightedSets.of_shingles` is greater than or
    equal to the threshold. Texts are never truncated. Texts without words only match if they are equal, and null is
    treated as empty. Each row is assigned by its own text, so duplicate rows and null ids are preserved; a cluster
    with only null ids has a null `class_id`. Other columns are dropped, and empty input returns no rows.
    """
    doc_digests, clusters = _assign_clusters(docs, likeness)
    return salted_lookup_join(
        doc_digests, clusters.select("digest", "class_id"), "digest"
    ).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one lowest-id row per cluster from `cluster_near_duplicates`, preserving all columns."""
    canonical = (
        _assign_clusters(docs, likeness)[1]
        .filter("is_first")
        .select(F.col("class_id").alias("doc_id"), "digest")
    )
    return semi_join_docs(docs, canonical, once=True)


def _assign_clusters(
    docs: DataFrame, likeness: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return `doc_id, digest` for each row, and `digest, class_id, is_first` for each distinct text."""
    texts = select_id_and_text(docs).withColumn("digest", text_digest())
    band_keys = make_text_udf(
        partial(_compute_band_keys, likeness=likeness), "array<long>"
    )("text")
    # Materialize to make the generated ids stable. A text uses the node id of its first row, whatever its doc ids are.
    rows = materialize(
        texts.select(
            "doc_id",
            "digest",
            band_keys.alias("bands"),
            F.monotonically_increasing_id().alias("node"),
        )
    )
    nodes = materialize(
        rows.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.coalesce(F.min_by("node", "doc_id"), F.min("node")).alias("node"),
        )
    )
    members = _find_bucket_collisions(
        rows.select("node", "bands").join(nodes.select("node"), "node", "left_semi")
    )
    staged = _join_candidate_texts(members, nodes, texts)
    candidates = _compare_with_pivots(
        staged.rows, _find_unmatchable_candidates(staged, likeness), likeness
    )
    pivot_edges = candidates.filter(F.col("cluster") != F.col("node")).select(
        "node", F.col("cluster").alias("other")
    )
    edges = pivot_edges.unionByName(_find_cross_cluster_edges(candidates, likeness))
    roots = find_connected_components(
        edges.select(
            F.greatest("node", "other").alias("high"),
            F.least("node", "other").alias("low"),
        )
    )

    components = nodes.join(roots.toDF("node", "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    clusters = lookup_join(
        components, components.groupBy("root").agg(first), "root"
    ).select(
        "digest",
        F.col("first.doc_id").alias("class_id"),
        (F.col("first.digest") == F.col("digest")).alias("is_first"),
    )
    return rows.select("doc_id", "digest"), clusters


def _compute_band_keys(texts: pa.Array, likeness: SimilaritySettings) -> pa.Array:
    keys = WeightedSets.of_shingles(texts, likeness.shingle_words).band_keys(
        likeness.bands, likeness.rows
    )
    return list_array(np.arange(len(texts) + 1) * likeness.bands, keys.ravel())


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return `bucket, node, size` for band keys shared by multiple nodes."""
    members = signatures.select(F.explode("bands").alias("bucket"), "node")
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return materialize(lookup_join(members, sizes, "bucket"))


def _join_candidate_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> Staged:
    """Stage `node, text, buckets, centrality` for each candidate, recording total text size in the `bytes` measure."""
    # A node in many large buckets contains its group's most common shingles, so it is similar to most of the others.
    by_node = members.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    keyed = by_node.join(nodes, "node").select(
        F.struct("doc_id", "digest").alias("row"), *by_node.columns
    )
    sources = texts.select(F.struct("doc_id", "digest").alias("row"), "text")
    return stage(
        sources.join(keyed, "row").dropDuplicates(["row"]).drop("row"),
        bytes=F.sum(F.octet_length("text")),
    )


def _find_unmatchable_candidates(
    candidates: Staged, likeness: SimilaritySettings
) -> DataFrame:
    """Find candidates with too much unique shingle weight to match any other. Hash collisions only reduce pruning."""
    spark = candidates.rows.sparkSession
    exchange = Exchange(
        _SHINGLE_DTYPE,
        compute_bucket_count(spark, candidates.measures["bytes"] or 0, _BUCKET_BYTES),
    )

    def extract_shingles(block: pa.RecordBatch) -> np.ndarray:
        sets = WeightedSets.of_shingles(block["text"], likeness.shingle_words)
        rows = offsets_to_row_indices(sets.offsets)
        columns = (
            sets.elements,
            block["node"].to_numpy()[rows],
            sets.weights / sets.totals()[rows],
        )
        return np.rec.fromarrays(columns, _SHINGLE_DTYPE).view(np.ndarray)

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(
            _deduplicate_shingles,
            rebatch_records(map(extract_shingles, blocks(batches)), _COMBINED_SHINGLES),
        ):
            partition_keys = records["hash"] >> 32
            records["hash"] &= 2**32 - 1
            yield exchange.packs(records, partition_keys)

    def find_unique_shingles(records: np.ndarray) -> dict[str, np.ndarray]:
        records = _deduplicate_shingles(records)
        return {name: records[name][records["share"] > 0] for name in ("node", "share")}

    packed = candidates.rows.select("node", "text").mapInArrow(
        pack_shingles, PACKED_SCHEMA
    )
    unique_by_node = exchange.per_bucket(
        packed, find_unique_shingles, "node long, share float"
    ).groupBy("node")
    # The tolerance allows for floating-point rounding in `share`.
    return unique_by_node.agg(F.sum("share").alias("share")).filter(
        F.col("share") > 1 - likeness.threshold + 1e-6
    )


def _deduplicate_shingles(shingles: np.ndarray) -> np.ndarray:
    """Keep one record per hash, preserving input order. Set `share` to zero for hashes that had duplicates."""
    order = np.argsort(shingles["hash"])
    is_duplicate = ~is_new(shingles["hash"][order])
    shingles["share"][order[:-1][is_duplicate[1:]]] = 0
    return np.delete(shingles, order[is_duplicate])


def _compare_with_pivots(
    candidates: DataFrame, unmatchable: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return `node, text, buckets, pivot, cluster` for matchable candidates, clustering each match with its pivot."""
    matchable = candidates.join(unmatchable, "node", "left_anti")
    members = materialize(
        matchable.select(F.explode("buckets").alias("bucket"), "node", "centrality")
    )
    top_nodes = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    node_pivots = (
        lookup_join(members, top_nodes, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
    )

    pivots = candidates.select(
        F.col("node").alias("pivot"), F.col("text").alias("pivot_text")
    )
    pairs = lookup_join(candidates.join(node_pivots, "node"), pivots, "pivot")
    similarity = make_text_udf(
        partial(_compute_pair_similarity, likeness=likeness), "double"
    )("text", "pivot_text")
    cluster = F.when(similarity >= likeness.threshold, F.col("pivot")).otherwise(
        F.col("node")
    )
    return materialize(
        pairs.select("node", "text", "buckets", "pivot", cluster.alias("cluster"))
    )


def _compute_pair_similarity(
    left: pa.Array, right: pa.Array, likeness: SimilaritySettings
) -> pa.Array:
    similarities = Similarities(
        WeightedSets.of_shingles(
            pa.concat_arrays([left, right]), likeness.shingle_words
        )
    )
    return pa.array(
        [
            similarities.to(row, np.array([len(left) + row]))[0]
            for row in range(len(left))
        ],
        pa.float64(),
    )


def _find_cross_cluster_edges(
    candidates: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return `node, other` edges connecting any two clusters that have a near-duplicate pair in the same bucket."""
    cells = _group_by_bucket_and_block(candidates)
    # Skip pairs of cells that both contain only their bucket's main cluster.
    minor_cells = (
        cells.filter(~F.col("is_main"))
        .drop("is_main")
        .toDF("bucket", "minor", "others")
    )
    tile = F.xxhash64(F.least("block", "minor"), F.greatest("block", "minor")).alias(
        "tile"
    )
    sides = F.array(
        F.struct("block", "nodes"),
        F.struct(F.col("minor").alias("block"), F.col("others").alias("nodes")),
    )
    tile_cells = cells.join(minor_cells, "bucket").select(tile, F.inline(sides))
    tile_members = tile_cells.select(
        "tile", "block", F.explode("nodes").alias("node")
    ).distinct()
    tiles = lookup_join(tile_members, candidates.drop("pivot"), "node").groupBy("tile")
    return tiles.applyInArrow(
        lambda table: _find_tile_edges(table, likeness), "node long, other long"
    )


def _group_by_bucket_and_block(candidates: DataFrame) -> DataFrame:
    """Return `bucket, block, nodes, is_main` cells, where `is_main` means all nodes are in the bucket's main cluster."""
    # Put a pivot's matches and non-matches in separate blocks, so a few non-matches do not force comparing every block.
    nodes = candidates.select(
        "node",
        "buckets",
        "cluster",
        F.xxhash64("pivot", F.col("cluster") == F.col("pivot")).alias("family"),
        F.greatest(F.octet_length("text"), F.lit(_NODE_BYTES)).alias("bytes"),
    )
    n_blocks = nodes.groupBy("family").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts")).alias("block")
    members = lookup_join(nodes, n_blocks, "family").select(
        F.explode("buckets").alias("bucket"), "node", "cluster", block
    )

    sole_cluster = F.when(F.min("cluster") == F.max("cluster"), F.min("cluster")).alias(
        "sole"
    )
    cells = materialize(
        members.groupBy("bucket", "block").agg(
            sole_cluster, F.collect_list("node").alias("nodes")
        )
    )
    main_cluster = F.max_by(
        "sole", F.struct(F.col("sole").isNotNull(), F.size("nodes"), "sole")
    ).alias("main")
    is_main = (F.col("sole") == F.col("main")).eqNullSafe(True).alias("is_main")
    cells_with_main = lookup_join(
        cells, cells.groupBy("bucket").agg(main_cluster), "bucket"
    )
    return materialize(cells_with_main.select("bucket", "block", "nodes", is_main))


def _find_tile_edges(tile: pa.Table, likeness: SimilaritySettings) -> pa.Table:
    """Find edges that merge clusters across a tile's two blocks, or within the block if the tile has only one."""
    nodes, block_ids, clusters = (
        tile[name].to_numpy().copy() for name in ("node", "block", "cluster")
    )
    similarities = Similarities(
        WeightedSets.of_shingles(tile["text"].combine_chunks(), likeness.shingle_words)
    )
    lists = tile["buckets"].combine_chunks()
    parent_rows = lists.value_parent_indices().to_numpy()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    unique_buckets, bucket_indices = np.unique(
        lists.flatten().to_numpy(), return_inverse=True
    )

    is_left = block_ids == block_ids[0]
    is_pending = np.ones(len(nodes), bool) if is_left.all() else ~is_left
    edges = []
    for row in np.flatnonzero(is_left):
        is_pending[row] = False
        bucket_mask = np.zeros(len(unique_buckets), bool)
        shares_bucket = np.zeros(len(nodes), bool)
        bucket_mask[bucket_indices[offsets[row] : offsets[row + 1]]] = True
        shares_bucket[parent_rows[bucket_mask[bucket_indices]]] = True
        candidate_rows = np.flatnonzero(
            shares_bucket & is_pending & (clusters != clusters[row])
        )
        for matched_row in candidate_rows[
            similarities.to(row, candidate_rows) >= likeness.threshold
        ]:
            if clusters[matched_row] != clusters[row]:
                edges.append((nodes[row], nodes[matched_row]))
                clusters[clusters == clusters[matched_row]] = clusters[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])
