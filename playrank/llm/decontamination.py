"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping passages and embedded in a `latent_space`. Every corpus passage is
compared with the item passages by cosine similarity, one bounded block of items at a time. Each candidate is then
verified at the word level. It is a copy if the longest common subsequence covers most of the item's passage. A lower
overlap counts as a paraphrase, provided that the item's answer appears nearby.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.latent_space import (
    PASSAGE_WORDS,
    SEGMENT_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    hashes_to_term_ids,
)
from playrank.llm.texts import (
    Words,
    blocks,
    anti_join_docs,
    select_id_and_text,
    text_digest,
    whole_text,
)
from playrank.plans.staging import materialize, empty_dataframe

# Approximate text size of each block of items that is collected, broadcast and searched in one pass.
QUERY_BYTES = 2**22

_TILE_SIZE = 512
_VERIFY_BATCH_SIZE = 2**12
_ANSWER_MARKER = re.compile(r"\b(?:answer|solution)\s*:", re.IGNORECASE)
_NUM_TRAILING_WORDS = 3
_LEAK_SCHEMA = (
    "item_id long, start long, cosine double, overlap double, answer_found boolean"
)


@dataclass(frozen=True)
class LeakSettings:
    """Passage retrieval settings and leak detection thresholds.

    The latent space has `rank` dimensions and is fitted on every passage of the corpus. Overlap thresholds are
    fractions of an item's passage. Regardless of overlap, at least `min_words` words must match in order, so shorter
    items are never reported.
    """

    rank: int = 96
    min_cosine: float = 0.55
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.45
    min_words: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the best match for each benchmark item found in each document.

    `benchmark` has `item_id, text` and an optional `answer`. A missing answer defaults to whatever follows "Answer:" in
    the text, or else to its last few words.

    The output columns are `doc_id, digest, item_id, start, cosine, overlap, answer_found`. `digest` is the document's
    `text_digest`, and `start` is the word offset of the matching passage.

    Matching ignores case and punctuation. Null and empty texts match nothing, texts are never truncated, and ties go to
    the earliest match. Null ids are preserved, duplicate rows yield one result, other columns are ignored, and an empty
    corpus or benchmark yields an empty result.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    answer = whole_text("answer" if "answer" in benchmark.columns else F.lit(""))
    items = benchmark.select(
        F.col("item_id").cast("long"),
        whole_text().alias("text"),
        answer.alias("answer"),
    )
    items = items.filter(F.col("text") != "").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + 2 * PASSAGE_WORDS)
    ).first()[0]
    if not total_bytes:
        return empty_dataframe(spark, f"doc_id long, digest binary, {_LEAK_SCHEMA}")

    space = fit_latent_space(texts, items, settings.rank)
    block_results = []
    n_blocks = math.ceil(total_bytes / QUERY_BYTES)
    for block_id in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_id
        ).toArrow()
        block_results.append(
            _search(
                texts.withColumn("digest", text_digest()), block_items, space, settings
            )
        )
    best_match = F.max(
        F.struct("overlap", "answer_found", -F.col("start"), "start", "cosine")
    ).alias("best")
    matches = (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("doc_id", "digest", "item_id")
        .agg(best_match)
    )
    return matches.select(
        "doc_id",
        "digest",
        "item_id",
        "best.start",
        "best.cosine",
        "best.overlap",
        "best.answer_found",
    )


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `doc_id, contaminated, n_items` for each row, plus `item_id, overlap` from its best `find_leaks` match."""
    leaks_by_doc = find_leaks(docs, benchmark, settings).groupBy(
        F.struct("doc_id", "digest").alias("row")
    )
    summaries = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("overlap"), "item_id")).alias("item_id"),
        F.max("overlap").alias("overlap"),
    )
    doc_keys = select_id_and_text(docs).select(
        "doc_id", F.struct("doc_id", text_digest().alias("digest")).alias("row")
    )
    flagged = doc_keys.join(summaries, "row", "left").fillna(0, ["n_items", "overlap"])
    return flagged.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all columns."""
    return anti_join_docs(docs, find_leaks(docs, benchmark, settings))


def _search(
    texts: DataFrame, items: pa.Table, space: LatentSpace, settings: LeakSettings
) -> DataFrame:
    schema = f"doc_id long, digest binary, {_LEAK_SCHEMA}"
    if not len(items):
        return empty_dataframe(texts.sparkSession, schema)
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (items, space.idf, space.term_vectors)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _QueryPassages(
            broadcast.value[0], LatentSpace(*broadcast.value[1:]), settings
        )
        for block in blocks(batches, 2**17):
            yield from queries.leaks_in(block)

    leaks = materialize(texts.mapInArrow(search_partition, schema))
    broadcast.destroy()
    return leaks


class _QueryPassages:
    """The passages of a block of benchmark items, embedded as search queries."""

    def __init__(self, items: pa.Table, space: LatentSpace, settings: LeakSettings):
        self.items = items.combine_chunks().to_batches()[0]
        self.space = space
        self.settings = settings
        self.passages = Passages.of(self.items["text"])
        self.words = self.passages.matrix()
        self.lengths = np.count_nonzero(self.words, axis=1)
        self.item_lengths = np.zeros(len(items), np.int64)
        np.maximum.at(
            self.item_lengths, self.passages.rows, self.passages.places + self.lengths
        )
        # Lower the cosine threshold for short items, since they cover only part of the passage that contains them.
        self.limits = settings.min_cosine * np.sqrt(
            self.lengths.clip(SEGMENT_WORDS // 2) / PASSAGE_WORDS, dtype=np.float32
        )
        self.scaled = np.ascontiguousarray(
            (self.passages.directions(space.term_vectors) / self.limits[:, None]).T
        )

    def leaks_in(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        passages = Passages.of(block["text"])
        settings = self.settings
        for passage_ids, query_ids, cosines in self._candidates(
            passages.directions(self.space.term_vectors)
        ):
            lcs_lengths = self._common_words(
                query_ids, passages.matrix(passage_ids, margin=SEGMENT_WORDS)
            )
            overlaps = lcs_lengths / self.lengths[query_ids]
            candidates = np.flatnonzero(
                (overlaps >= settings.paraphrase_overlap)
                & (lcs_lengths >= settings.min_words)
            )
            answer_found = np.array(
                [
                    self._has_answer(passages, passage_ids[i], query_ids[i])
                    for i in candidates
                ],
                bool,
            )
            is_leak = answer_found | (overlaps[candidates] >= settings.copy_overlap)
            if len(matches := candidates[is_leak]):
                doc_keys = block.select(["doc_id", "digest"]).take(
                    passages.rows[passage_ids[matches]]
                )
                match_columns = {
                    "item_id": self.items["item_id"].take(
                        self.passages.rows[query_ids[matches]]
                    ),
                    "start": passages.places[passage_ids[matches]],
                    "cosine": cosines[matches].astype(np.float64).round(3),
                    "overlap": overlaps[matches],
                    "answer_found": answer_found[is_leak],
                }
                yield pa.record_batch(
                    dict(zip(doc_keys.schema.names, doc_keys.columns)) | match_columns
                )

    def _candidates(
        self, embeddings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the passage indices, query indices and cosine similarities of pairs that meet the query's threshold."""
        for row_start in range(0, len(embeddings), 4 * _TILE_SIZE):
            for col_start in range(0, len(self.limits), _TILE_SIZE):
                tile = (
                    embeddings[row_start : row_start + 4 * _TILE_SIZE]
                    @ self.scaled[:, col_start : col_start + _TILE_SIZE]
                )
                hits = np.flatnonzero(tile >= 1)
                for offset in range(0, len(hits), _VERIFY_BATCH_SIZE):
                    rows, columns = np.divmod(
                        hits[offset : offset + _VERIFY_BATCH_SIZE], tile.shape[1]
                    )
                    yield row_start + rows, col_start + columns, tile[
                        rows, columns
                    ] * self.limits[col_start + columns]

    def _common_words(self, query_ids: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return the LCS length of each query and region pair, or 0 if their IDF-weighted overlap is too low."""
        words = self.words[query_ids]
        lcs_lengths = np.zeros(len(query_ids), np.int64)
        is_match = (
            regions.astype(np.uint32)[:, :, None] == words.astype(np.uint32)[:, None, :]
        )
        masks = np.packbits(is_match, axis=None, bitorder="little").view("<u4").reshape(
            regions.shape
        ) * (regions != 0)
        present = (
            np.bitwise_or.reduce(masks, axis=1)[:, None]
            >> np.arange(PASSAGE_WORDS, dtype=np.uint32)
            & 1
        )
        weights = self.space.idf[hashes_to_term_ids(words)]
        meets_threshold = (weights * present).sum(
            axis=1
        ) >= self.settings.paraphrase_overlap * weights.sum(axis=1)
        if meets_threshold.any():
            lcs_lengths[meets_threshold] = common_subsequence_lengths(
                masks[meets_threshold]
            )
        return lcs_lengths

    def _has_answer(self, passages: Passages, passage_id: int, query_id: int) -> bool:
        """Check whether the item's answer appears in the document within one item length of the passage."""
        item_row = self.passages.rows[query_id]
        explicit_answer = self.items["answer"][item_row].as_py()
        parts = _ANSWER_MARKER.split(self.items["text"][item_row].as_py())
        answer = Words.normalised(pa.array([explicit_answer or parts[-1]])).hashes()
        answer = (
            answer
            if explicit_answer or len(parts) > 1
            else answer[-_NUM_TRAILING_WORDS:]
        )

        start = passages.starts[passage_id]
        radius = self.item_lengths[item_row] + len(answer) + PASSAGE_WORDS
        last_start = passages.starts[
            np.searchsorted(passages.rows, passages.rows[passage_id], "right") - 1
        ]
        context = passages.words[
            start
            - min(radius, passages.places[passage_id]) : min(start + radius, last_start)
            + PASSAGE_WORDS
        ]
        return 0 < len(answer) <= len(context) and bool(
            (sliding_window_view(context, len(answer)) == answer).all(1).any()
        )


def common_subsequence_lengths(masks: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence (LCS) length of each pair, using the bit-parallel method of Hyyrö (2004).

    Bit `i` of `masks[pair, j]` is set if word `i` of the pair's first sequence equals word `j` of its second.
    """
    state = np.full(len(masks), np.iinfo(masks.dtype).max, masks.dtype)
    for column in masks.T:
        matched = state & column
        state = (state + matched) | (state - matched)
    return np.bitwise_count(~state)
