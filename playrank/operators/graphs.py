"""Iterative graph algorithms: connected components of artist keys, and the k-core of the ratings graph.

Each iteration runs a few joins and partial aggregations and is staged in shared storage. No task ever collects a
node's adjacency list, so node degree is not limited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.defaults import MIN_RATINGS
from playrank.operators.ratings import group_by_side
from playrank.plans.joins import lookup_join
from playrank.plans.staging import materialize, stage

# Up to this many removed nodes are collected and pushed down as a scan filter instead of being joined.
MAX_COLLECTED_REMOVALS = 1000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest node in its connected component. Edges are `high, low` with `high > low`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which collapse a path of any length in a roughly logarithmic number of iterations. The
    result has the same columns; each component's lowest node appears only as `low`.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    state = stage(edges.distinct(), moved=F.count("*") > 0)
    while state.measures["moved"]:
        # Large star: replace each edge's lower endpoint with that endpoint's lowest neighbour.
        min_neighbours = (
            state.rows.groupBy("high")
            .agg(F.min(low).alias("lowest"))
            .withColumnRenamed("high", "low")
        )
        large_star = lookup_join(state.rows, min_neighbours, "low", "left").select(
            high,
            F.coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        # Small star: keep each node's edge to its lowest neighbour and reattach the others to that neighbour.
        small_star = lookup_join(
            large_star,
            large_star.groupBy("high").agg(F.min(low).alias("lowest")),
            "high",
        ).select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (F.col("moved") | (low != lowest)).alias("moved"),
        )
        distinct_edges = small_star.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        state = state.replace_with(distinct_edges, moved=F.max("moved"))
    return state.rows.select("high", "low")


def resolve_artist_identities(log: DataFrame) -> DataFrame:
    """Group artist keys connected by shared names and return `artist_key, group_key, group_size`.

    `group_key` is the group's first-seen key.
    """
    aliases = materialize(
        log.filter(F.col("artist_key") != "")
        .groupBy("artist_key", "artist_name")
        .agg(F.min("seq").alias("seq"))
    )
    # Use each key's first `seq` as its node id, so that a component's lowest node is its first-seen key.
    nodes = aliases.groupBy("artist_key").agg(F.min("seq").alias("high"))
    named_nodes = lookup_join(
        aliases.filter(F.col("artist_name") != ""), nodes, "artist_key"
    )
    # Linking each key only to the first key with the same name connects them all without generating every pair.
    edges = lookup_join(
        named_nodes,
        named_nodes.groupBy("artist_name").agg(F.min("high").alias("low")),
        "artist_name",
    )
    roots = find_connected_components(
        edges.filter(F.col("high") > F.col("low")).select("high", "low")
    )

    members = nodes.join(roots, "high", "left").withColumn(
        "root", F.coalesce("low", "high")
    )
    groups = members.groupBy("root").agg(
        F.min_by("artist_key", "high").alias("group_key"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(members, groups, "root").select(
        "artist_key", "group_key", "group_size"
    )


def compute_k_core(
    ratings: DataFrame, min_per_artist: int = MIN_RATINGS, min_per_user: int = 10
) -> DataFrame:
    """Iteratively remove users and artists with too few ratings, and return `side, id, n_before, n_core` for the rest.

    Each iteration finds the ratings of nodes that just fell below their threshold (few after the first iteration) and
    subtracts them from their neighbours' degrees. The staged pairs are compacted whenever half have been removed.
    """
    pairs = stage(
        ratings.groupBy("user_id", "artist_id").agg(F.count("*").alias("n")),
        n_rows=F.sum("n"),
    )
    below_threshold = F.col("n_core") < F.when(
        F.col("side") == "user", min_per_user
    ).otherwise(min_per_artist)
    metrics = {"n_short": F.count_if(below_threshold), "n_rows": F.sum("n_core") / 2}
    state = stage(
        group_by_side(pairs.rows).agg(
            F.sum("n").alias("n_before"), F.sum("n").alias("n_core")
        ),
        **metrics,
    )
    while state.measures["n_short"]:
        if state.measures["n_rows"] < (pairs.measures["n_rows"] or 0) / 2:
            remaining = _filter_pairs_by_members(
                _filter_pairs_by_members(pairs.rows, state.rows, "user"),
                state.rows,
                "artist",
            )
            pairs = pairs.replace_with(remaining, n_rows=F.sum("n"))
        deltas = _compute_degree_deltas(
            pairs.rows, state.rows.filter(below_threshold), state.measures["n_short"]
        )
        degrees = (
            state.rows.filter(~below_threshold)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("side", "id")
            .agg(F.max("n_before").alias("n_before"), F.sum("n_core").alias("n_core"))
            .filter(F.col("n_before").isNotNull())
        )
        state = state.replace_with(degrees, **metrics)
    return state.rows


def _compute_degree_deltas(
    pairs: DataFrame, removed: DataFrame, n_removed: int
) -> DataFrame:
    """Return the negative degree deltas for users and artists adjacent to the nodes in `removed`."""

    def delta(side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_id").alias("id"),
            (-F.col("n")).alias("n_core"),
        )

    if n_removed > MAX_COLLECTED_REMOVALS:
        artist_deltas = _filter_pairs_by_members(pairs, removed, "user").select(
            delta("artist").alias("loss")
        )
        return artist_deltas.union(
            _filter_pairs_by_members(pairs, removed, "artist").select(delta("user"))
        ).select("loss.*")
    removed_rows = removed.select("side", "id").collect()
    user_removed, artist_removed = (
        F.expr(
            f"{side}_id IN ({', '.join(str(row.id) for row in removed_rows if row.side == side) or 'NULL'})"
        )
        for side in ("user", "artist")
    )
    deltas = F.array(
        F.when(user_removed, delta("artist")), F.when(artist_removed, delta("user"))
    )
    return pairs.filter(user_removed | artist_removed).select(
        F.inline(F.array_compact(deltas))
    )


def _filter_pairs_by_members(
    pairs: DataFrame, members: DataFrame, side: str
) -> DataFrame:
    """Keep the pairs whose id on the given side (user or artist) appears among the `side, id` rows of `members`."""
    ids = members.filter(F.col("side") == side).select(F.col("id").alias(f"{side}_id"))
    return pairs.join(ids, f"{side}_id", "left_semi")
