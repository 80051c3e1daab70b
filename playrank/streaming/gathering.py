"""Collect replies from the model nodes and merge them once every node has responded to a request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.operators.node_lists import (
    REQUEST_KEYS,
    merge_lists,
    parse_replies,
    filter_valid_entries,
)
from playrank.plans.joins import prune_to_ranges
from playrank.plans.staging import run_concurrently
from playrank.sources.schemas import SCHEMAS
from playrank.sources.store import IncrementalTable, Store, latest_by

REPLY_LOG = IncrementalTable("reply_log", SCHEMAS["node_replies"], "request_id")
MERGED_LISTS = IncrementalTable(
    "merged_lists",
    "request_id long, user_id long, rank int, artist_name string, score double, n_ratings long, node int",
    "request_id",
)
REQUEST_PROGRESS = IncrementalTable(
    "request_progress",
    "request_id long, user_id long, missing_nodes array<int>, version int",
    "request_id",
    merge=latest_by(REQUEST_KEYS, "version"),
)


def gather_replies(store: Store, replies: DataFrame, n_nodes: int, top_n: int) -> None:
    """Append the merged list for each request this batch completes, and record the missing nodes for the rest.

    Only requests with a new reply are processed. Completed requests get no new replies, so each list is written once.
    """
    new_replies = store.add_new(
        REPLY_LOG,
        replies.filter(F.col("node").between(0, n_nodes - 1)),
        ["request_id", "node"],
    )
    all_replies = prune_to_ranges(
        store.read(REPLY_LOG), "request_id", new_replies
    ).join(new_replies.select(REQUEST_KEYS), REQUEST_KEYS, "left_semi")
    missing_nodes = F.array_except(F.lit(list(range(n_nodes))), F.collect_list("node"))
    progress = all_replies.groupBy(REQUEST_KEYS).agg(
        missing_nodes.alias("missing_nodes")
    )

    completed = all_replies.join(
        progress.filter(F.size("missing_nodes") == 0), REQUEST_KEYS, "left_semi"
    )
    run_concurrently(
        store.spark,
        lambda: store.add(
            MERGED_LISTS,
            merge_lists(filter_valid_entries(parse_replies(completed)), top_n),
        ),
        lambda: store.add(
            REQUEST_PROGRESS, progress.withColumn("version", F.lit(store.version))
        ),
    )


def get_incomplete_requests(store: Store) -> DataFrame:
    """Return `request_id, user_id, missing_nodes` for requests still waiting on at least one node."""
    return (
        store.read(REQUEST_PROGRESS).filter(F.size("missing_nodes") > 0).drop("version")
    )
