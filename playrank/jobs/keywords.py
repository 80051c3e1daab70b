"""Keyword counts from text about favourite songs, normalized to ASCII for the bubble chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.operators.keywords import (
    count_tokens,
    count_words,
    count_words_by_key,
    find_frequent_words,
    keyword_sort_order,
)
from playrank.operators.ratings import PAIR_KEYS
from playrank.operators.reactions import get_accepted_reactions
from playrank.plans.joins import lookup_join
from playrank.plans.ordering import number_rows, top_per_group
from playrank.sources.dataset import Dataset


def keyword_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all keywords in the text about favourite songs.

    Returns `word, n, rank`, most frequent first.
    """
    return number_rows(
        count_words(Dataset(spark, data_dir).keyword_text(), "line"),
        keyword_sort_order(),
        "rank",
    )


def user_keyword_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank keywords per user in the text about their favourite songs.

    Returns `user_id, word, n, rank` for all of a user's words.
    """
    counts = count_words_by_key(
        Dataset(spark, data_dir).table("keyword_lines", spread=True), "line", "user_id"
    )
    return number_rows(counts, keyword_sort_order(), "rank", within=["user_id"])


def approx_frequent_keywords(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find frequent keywords for the chart using approximate counts, for very large vocabularies.

    Returns `word, n_estimate, n_total`. Every word with a relative frequency of at least `min_share` is included,
    and every word below half that threshold is excluded.
    """
    return find_frequent_words(
        Dataset(spark, data_dir).keyword_text(), "line", min_share
    )


def document_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw tokens in long documents. Tokens with the same ASCII form are counted separately.

    Returns `token, word, n`; `word` is the token's ASCII form, which is empty if normalization removes every character.
    """
    return count_tokens(
        Dataset(spark, data_dir).table("documents", spread=True), "text"
    )


def liked_artist_keywords(
    spark: SparkSession, data_dir: str, *, per_artist: int = 10
) -> DataFrame:
    """Aggregate the top keywords of each user's liked artists, based on the user's latest reaction to each artist.

    Returns `user_id, word, n_artists, weight`, where `n_artists` is the number of liked artists with that top
    keyword and `weight` is its total count across them.
    """
    data = Dataset(spark, data_dir)
    counts = count_words_by_key(
        data.table("keyword_lines", spread=True), "line", "artist_id"
    )
    top_keywords = (
        top_per_group(counts, ["artist_id"], keyword_sort_order(), per_artist)
        .groupBy("artist_id")
        .agg(F.collect_list(F.struct("word", "n")).alias("keywords"))
    )
    accepted_reactions = get_accepted_reactions(data.table("reactions"), data.artists())
    likes = (
        accepted_reactions.groupBy(PAIR_KEYS)
        .agg(F.max_by("liked", "seq").alias("liked"))
        .filter("liked")
    )
    return (
        lookup_join(likes, top_keywords, "artist_id")
        .select("user_id", F.inline("keywords"))
        .groupBy("user_id", "word")
        .agg(F.count("*").alias("n_artists"), F.sum("n").alias("weight"))
    )
