"""Parse, merge and compare the top-N lists that multiple model nodes return for the same request."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.defaults import TOP_N
from playrank.functions.json_text import (
    elements_at,
    has_member,
    integer_in,
    json_list,
    json_row,
    json_string,
    number_in,
    parse_document,
    string_in,
)
from playrank.plans.ordering import top_per_group
from playrank.plans.staging import materialize, with_columns_evaluated_once

REQUEST_KEYS = ["request_id", "user_id"]
ENTRY_COLUMNS = ["artist_name", "score", "n_ratings"]
MERGED_COLUMNS = [*REQUEST_KEYS, "rank", *ENTRY_COLUMNS, "node"]


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each node's reply, a JSON array of `[name, score, count]`, into one row per entry.

    Replies are deduplicated. `problem` is null for a valid entry. Otherwise it indicates whether the entry or
    the whole body is malformed, and `text` holds the malformed content.
    """
    # Partition by request before exploding to avoid shuffling the far more numerous entries later.
    deduplicated = replies.repartition("request_id").distinct()
    bodies = with_columns_evaluated_once(
        deduplicated, entries=elements_at(F.col("body"), parse_document(F.col("body")))
    )
    entries = (
        bodies.filter(F.col("entries").isNull() | (F.size("entries") > 0))
        .withColumn("bad_body", F.when(F.col("entries").isNull(), F.col("body")))
        .select(
            *REQUEST_KEYS,
            "node",
            "bad_body",
            F.posexplode_outer("entries").alias("place", "entry"),
        )
    )
    entry = F.col("entry")
    typed = with_columns_evaluated_once(
        entries,
        artist_name=string_in(entry, 0),
        score=number_in(entry, 1),
        n_ratings=integer_in(entry, 2),
    )
    is_incomplete = (
        F.col("artist_name").isNull()
        | F.col("score").isNull()
        | F.col("n_ratings").isNull()
    )
    problem = F.when(F.col("place").isNull(), "unreadable_body").when(
        is_incomplete | has_member(entry, 3), "bad_entry"
    )
    malformed_text = F.when(problem.isNotNull(), F.coalesce("bad_body", entry["json"]))
    return typed.select(
        *REQUEST_KEYS,
        "node",
        "place",
        *ENTRY_COLUMNS,
        problem.alias("problem"),
        malformed_text.alias("text"),
    )


def filter_valid_entries(parsed: DataFrame) -> DataFrame:
    """Return the valid entries from the output of `parse_replies`."""
    return parsed.filter(F.col("problem").isNull()).drop("problem", "text")


def filter_invalid_entries(parsed: DataFrame) -> DataFrame:
    """Return the malformed bodies and entries from the output of `parse_replies`."""
    return parsed.filter(F.col("problem").isNotNull()).drop(*ENTRY_COLUMNS)


def merge_lists(entries: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each request's top N entries across all nodes, without deduplicating artists."""
    top_entries = top_per_group(entries, REQUEST_KEYS, _entry_sort_order(), top_n)
    return top_entries.select(MERGED_COLUMNS)


def rank_entries(parsed: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the valid entries that `merge_lists` keeps, with their `rank`, plus all invalid entries, in one pass."""
    is_valid = F.col("problem").isNull()
    rank = F.row_number().over(
        Window.partitionBy(*REQUEST_KEYS, is_valid).orderBy(_entry_sort_order())
    )
    return parsed.withColumn("rank", rank).filter(~is_valid | (F.col("rank") <= top_n))


def merge_distinct(entries: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each request's top N distinct artists, with their highest score, its node and the node count."""
    per_artist = entries.groupBy(*REQUEST_KEYS, "artist_name").agg(
        F.max("score").alias("score"),
        F.min_by("node", F.struct(-F.col("score") + 0.0, "node")).alias("node"),
        F.size(F.collect_set("node")).alias("n_nodes"),
    )
    top_artists = top_per_group(
        per_artist, REQUEST_KEYS, [F.desc("score"), "artist_name"], top_n
    )
    return top_artists.select(
        *REQUEST_KEYS, "rank", "artist_name", "score", "node", "n_nodes"
    )


def compare_nodes(entries: DataFrame) -> DataFrame:
    """Compute the list overlap (mean Jaccard similarity) of each node pair over the requests both answered.

    Entries are first aggregated to one row per reply, so the self-join input has one row per request and node.
    """
    artist_sets = materialize(
        entries.groupBy("request_id", "node").agg(
            F.collect_set("artist_name").alias("names")
        )
    )
    a, b = (
        artist_sets.toDF("request_id", f"node_{side}", f"names_{side}") for side in "ab"
    )
    num_shared = F.size(F.array_intersect("names_a", "names_b"))
    return (
        a.join(b, "request_id")
        .filter(F.col("node_a") < F.col("node_b"))
        .select(
            "node_a",
            "node_b",
            num_shared.alias("shared"),
            (F.size("names_a") + F.size("names_b")).alias("total"),
        )
        .groupBy("node_a", "node_b")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("shared").alias("n_shared"),
            F.avg(F.col("shared") / (F.col("total") - F.col("shared"))).alias(
                "mean_overlap"
            ),
        )
    )


def format_replies(ranked_entries: DataFrame) -> DataFrame:
    """Serialize ranked entries to one JSON `body` per request, in the node reply format read by `parse_replies`."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", *ENTRY_COLUMNS)))
    body = json_list(
        F.transform(
            sorted_entries,
            lambda e: json_row(json_string(e.artist_name), e.score, e.n_ratings),
        )
    )
    return ranked_entries.groupBy(REQUEST_KEYS).agg(body.alias("body"))


def _entry_sort_order() -> list[Column | str]:
    return [F.desc("score"), "artist_name", "node", "place"]
