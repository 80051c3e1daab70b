"""Jobs that train one model per node and merge or compare the nodes' recommendation lists."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.defaults import TOP_N, MIN_RATINGS, NODE_TOP_N, NUM_NODES
from playrank.operators.model import Recommender
from playrank.operators.node_lists import (
    MERGED_COLUMNS,
    compare_nodes,
    merge_distinct,
    parse_replies,
    rank_entries,
    filter_valid_entries,
    filter_invalid_entries,
)
from playrank.operators.ratings import (
    RATING_COLUMNS,
    append_ratings,
    filter_ratings_for_node,
    filter_valid_ratings,
)
from playrank.operators.reactions import get_accepted_reactions
from playrank.operators.settings import AlsSettings
from playrank.plans.ordering import top_per_group
from playrank.plans.staging import materialize, run_concurrently
from playrank.sources.dataset import Dataset
from playrank.sources.models import train_and_save
from playrank.sources.store import Store


def merge_node_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: int = TOP_N,
) -> DataFrame:
    """Merge the model nodes' top-N lists into a single list per request.

    Writes malformed reply bodies and entries to `quarantine`.

    Returns `request_id, user_id, rank, artist_name, score, n_ratings, node`, ranked by descending score. Artists
    are not deduplicated across nodes.
    """
    ranked = materialize(
        rank_entries(
            parse_replies(Dataset(spark, data_dir).table("node_replies")), length
        )
    )
    Store(spark, out_dir).publish(
        {"quarantine": filter_invalid_entries(ranked).drop("rank")}
    )
    return filter_valid_entries(ranked).select(MERGED_COLUMNS)


def merge_node_lists_distinct(
    spark: SparkSession, data_dir: str, *, length: int = TOP_N
) -> DataFrame:
    """Merge the nodes' top-N lists and deduplicate by artist, keeping the highest score.

    Returns `request_id, user_id, rank, artist_name, score, node, n_nodes`.
    """
    parsed = parse_replies(Dataset(spark, data_dir).table("node_replies"))
    return merge_distinct(filter_valid_entries(parsed), length)


def node_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model nodes' lists pairwise to detect a node that drifts from the rest.

    Returns `node_a, node_b, n_requests, n_shared, mean_overlap`, over the requests for which both nodes have a
    list.
    """
    return compare_nodes(
        filter_valid_entries(
            parse_replies(Dataset(spark, data_dir).table("node_replies"))
        )
    )


def recommend_across_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    nodes: int = NUM_NODES,
    node_top_n: int = NODE_TOP_N,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train one model per node and merge the nodes' recommendations for each user who gave feedback.

    Ratings are sharded across nodes by user id, and every node also trains on all feedback. Each node's
    model and `lists` are written to the subdirectory `node_<n>`.

    Returns `user_id, rank, artist_id, node, score, n_ratings`.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    ratings = filter_valid_ratings(data.ratings())
    catalog = data.artists()
    feedback = materialize(
        get_accepted_reactions(data.table("reactions"), catalog).select(RATING_COLUMNS)
    )

    def run_node(node: int) -> DataFrame:
        node_ratings = append_ratings(
            filter_ratings_for_node(ratings, node, nodes), feedback
        )
        node_store = store.child(f"node_{node}")
        with node_store.commit():
            model = train_and_save(node_store, node_ratings, settings)
            recommender = Recommender(
                model,
                node_ratings,
                catalog,
                node_store.read("artist_stats"),
                min_ratings,
            )
            node_store.overwrite(
                "lists",
                recommender.describe(
                    recommender.top_artists(node_top_n, users=feedback)
                ),
            )
        return node_store.read("lists").withColumn("node", F.lit(node))

    candidates = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(run_node, node) for node in range(nodes))),
    )
    merged = top_per_group(
        candidates, ["user_id"], [F.desc("score"), "artist_id", "node"], length
    )
    return merged.select("user_id", "rank", "artist_id", "node", "score", "n_ratings")
