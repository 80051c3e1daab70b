"""Keyword counts for the bubble chart. Case and punctuation are preserved, and stop words are not removed."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.functions.text import ascii_fold, ascii_fold_tokens, tokens
from playrank.plans.staging import stage, with_columns_evaluated_once


def keyword_sort_order() -> list[Column]:
    """Return the keyword sort order: count `n` descending, then `word` ascending."""
    return [F.desc("n"), F.asc("word")]


def count_tokens(texts: DataFrame, column: str) -> DataFrame:
    """Return `token, word, n` for each distinct token. ASCII folding to `word` runs only after aggregation."""
    exploded = texts.select(F.explode(tokens(F.col(column))).alias("token")).filter(
        F.col("token") != ""
    )
    counts = exploded.groupBy("token").agg(F.count("*").alias("n"))
    return with_columns_evaluated_once(counts, word=ascii_fold(F.col("token"))).select(
        "token", "word", "n"
    )


def count_words(texts: DataFrame, column: str) -> DataFrame:
    """Return `word, n`, summing token counts by ASCII-folded word and dropping empty words."""
    return (
        count_tokens(texts, column)
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def count_words_by_key(texts: DataFrame, column: str, key: str) -> DataFrame:
    """Count words per non-null key and return `key, word, n`."""
    words = _explode_words(texts.filter(F.col(key).isNotNull()), column, key)
    return words.groupBy(key, "word").agg(F.count("*").alias("n"))


def find_frequent_words(texts: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find frequent words using approximate counts and return `word, n_estimate, n_total`.

    The result includes every word with a relative frequency of at least `min_support`, and none below half of that.
    Each task keeps a fixed-size Misra-Gries summary, so neither memory nor shuffle size grows with the vocabulary.
    The merged summaries underestimate a word's frequency by at most a quarter of `min_support`.
    """
    max_counters = math.ceil(4 / min_support)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.table(
            {"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        )
        total = 0
        for batch in batches:
            total += batch.num_rows
            batch_counts = pa.table(
                pc.value_counts(batch["word"]).flatten(), schema=summary.schema
            )
            merged = (
                pa.concat_tables([summary, batch_counts])
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
            )
            counts = merged["n_sum"].to_numpy()
            if len(counts) > max_counters:
                counts = (
                    counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
                )
            summary = pa.table([merged["word"], counts], schema=summary.schema).filter(
                counts > 0
            )
        yield from summary.to_batches()
        # Emit the task's exact total in a sentinel row with a null word.
        yield pa.record_batch([[None], [total]], schema=summary.schema)

    summaries = stage(
        _explode_words(texts, column)
        .mapInArrow(summarize_partition, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        total=F.sum(F.when(F.col("word").isNull(), F.col("n"))),
    )
    total = summaries.measures["total"] or 0
    return summaries.rows.filter(
        F.col("word").isNotNull() & (F.col("n") >= 0.75 * min_support * total)
    ).select(
        "word",
        F.col("n").alias("n_estimate"),
        F.lit(total).cast("long").alias("n_total"),
    )


def _explode_words(texts: DataFrame, column: str, *keys: str) -> DataFrame:
    return texts.select(
        *keys, F.explode(ascii_fold_tokens(F.col(column))).alias("word")
    ).filter(F.col("word") != "")
