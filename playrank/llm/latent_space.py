"""Latent semantic analysis of text passages, using TF-IDF vectors and a randomised SVD.

The decomposition follows Halko, Martinsson and Tropp (2011). Each task computes a partial `A'AR` from its rows of the
passage matrix `A` and a tall-skinny random matrix `R`. Spark sums the partial products, and only that sum is
orthogonalised on the driver to give `Q`. A second pass aggregates the small Gram matrix `(AQ)'AQ`, whose eigenvectors
rotate `Q` onto the singular vectors. Words are hashed to a fixed number of terms, so the size of collected and
broadcast data is independent of the corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import counts_to_offsets, concat_ranges
from playrank.llm.texts import Words, blocks
from playrank.session import task_slots

# Words per segment. Passages are sliding windows of two segments with a stride of one segment.
SEGMENT_WORDS = 16
PASSAGE_WORDS = 2 * SEGMENT_WORDS

# Term 0 is reserved for the padding after a text's last word.
NUM_TERMS = 2**15

_OVERSAMPLING = 8
_TERMS_PER_ROW = 2**10
_ROW_BATCH_SIZE = 2**11

# Segments per batch, chosen so that their word vectors fit in the CPU cache.
_SEGMENT_BATCH_SIZE = 2**6

# Use large text blocks, since each term's row of the product is updated once per block.
_PRODUCT_BLOCK_BYTES = 2**20

# Each task emits a fixed-size partial product, so give it enough passages to amortise that cost.
_PASSAGES_PER_TASK = 2**20


@dataclass(frozen=True)
class Passages:
    """Normalised word hashes for a batch of texts, each zero-padded to whole segments and separated by extra padding.

    Passage `i` belongs to text `rows[i]` and starts at `words[starts[i]]`, at word offset `places[i]` in that text.
    """

    words: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        words = Words.normalised(texts)
        n_segments = -(-words.counts() // SEGMENT_WORDS)
        text_offsets = SEGMENT_WORDS * (
            1 + counts_to_offsets(np.maximum(n_segments, 2) + 1)
        )
        padded = np.zeros(text_offsets[-1], np.uint64)
        padded[concat_ranges(text_offsets[:-1], words.counts())] = words.hashes()
        n_passages = np.maximum(n_segments - 1, n_segments > 0)
        rows = np.repeat(np.arange(len(texts)), n_passages)
        word_offsets = SEGMENT_WORDS * concat_ranges(0, n_passages)
        return cls(padded, rows, text_offsets[rows] + word_offsets, word_offsets)

    def matrix(
        self, selection: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return a row of word hashes per selected passage, with `margin` words (at most a segment) on either side."""
        return sliding_window_view(self.words, PASSAGE_WORDS + 2 * margin)[
            self.starts[selection] - margin
        ]

    def directions(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return each passage's unit vector in the latent space."""
        return _normalise_rows(self.sums(term_vectors))

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of the word vectors in each passage."""
        terms = hashes_to_term_ids(self.words).reshape(-1, SEGMENT_WORDS)
        segment_sums = np.empty((len(terms), term_vectors.shape[1]), np.float32)
        for batch in (
            slice(start, start + _SEGMENT_BATCH_SIZE)
            for start in range(0, len(terms), _SEGMENT_BATCH_SIZE)
        ):
            term_vectors.take(terms[batch].T, axis=0).sum(
                axis=0, out=segment_sums[batch]
            )
        return (segment_sums[:-1] + segment_sums[1:]).take(
            self.starts // SEGMENT_WORDS, axis=0
        )


def hashes_to_term_ids(words: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id."""
    return ((words >> 32) * (NUM_TERMS - 1) >> 32).view(np.int64) + (words != 0)


@dataclass(frozen=True)
class LatentSpace:
    """Each term's passage-level IDF and its latent vector, scaled so that its norm equals the IDF.

    Without rescaling, the vectors of rare terms would be near zero, even though they are the most discriminative.
    """

    idf: np.ndarray
    term_vectors: np.ndarray


def fit_latent_space(corpus: DataFrame, queries: DataFrame, rank: int) -> LatentSpace:
    """Fit IDF weights and a truncated SVD on all passages in the `text` column of `corpus`.

    Passages from `queries` are included in the SVD with the same total weight as the corpus, so the space covers them.
    """
    counts = _count_passage_frequencies(corpus)
    n_query_passages = int(_count_passage_frequencies(queries)[0])
    idf = np.append(0, np.log((counts[0] + 1) / (counts[1:] + 1)) + 1).astype(
        np.float32
    )
    weights = (1 / np.maximum([counts[0], n_query_passages], 1)).astype(np.float32)
    n_partitions = max(
        math.ceil(counts[0] / _PASSAGES_PER_TASK), task_slots(corpus.sparkSession)
    )
    query_rows = queries.coalesce(n_query_passages // _PASSAGES_PER_TASK + 1).select(
        "text", F.lit(1).alias("side")
    )
    rows = (
        corpus.coalesce(n_partitions)
        .select("text", F.lit(0).alias("side"))
        .unionByName(query_rows)
    )

    random_basis = _orthonormalise(
        np.random.default_rng(0).standard_normal(
            (NUM_TERMS, rank + _OVERSAMPLING), np.float32
        )
    )
    basis = _orthonormalise(_gram_product(rows, idf, weights, random_basis))
    rotation = np.linalg.eigh(
        _compute_projected_gram(rows, idf, weights, basis)
    ).eigenvectors[:, ::-1][:, :rank]
    return LatentSpace(idf, _normalise_rows(basis @ rotation) * idf[:, None])


def _count_passage_frequencies(corpus: DataFrame) -> np.ndarray:
    """Count the passages that contain each term. Index 0 holds the total number of passages."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_TERMS, np.int64)
        for block in blocks(batches):
            terms = np.sort(
                hashes_to_term_ids(Passages.of(block["text"]).matrix()).astype(
                    np.int32
                ),
                axis=1,
            )
            terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
            counts[1:] += np.bincount(terms.ravel(), minlength=NUM_TERMS)[1:]
            counts[0] += len(terms)
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        corpus.select("text")
        .mapInArrow(count_partition, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.zeros(NUM_TERMS, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _gram_product(
    rows: DataFrame, idf: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A'AQ`, where `A` holds the L2-normalised TF-IDF vector of each passage in `rows`, weighted by `side`."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis * idf[:, None])

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for block in blocks(batches, _PRODUCT_BLOCK_BYTES):
            passages, terms, scale_factors = _build_weighted_passages(
                block, idf, weights
            )
            projected = passages.sums(broadcast_basis.value)
            projected *= scale_factors
            segment_vectors = np.zeros(
                (len(terms) // SEGMENT_WORDS, n_components), np.float32
            )
            segment_vectors[passages.starts // SEGMENT_WORDS] = projected
            segment_vectors[passages.starts // SEGMENT_WORDS + 1] += projected
            _accumulate_term_vectors(product, terms, segment_vectors)
        chunks = [
            chunk.tobytes() for chunk in np.split(product, NUM_TERMS // _TERMS_PER_ROW)
        ]
        yield pa.record_batch({"part": np.arange(len(chunks)), "values": chunks})

    def sum_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_TERMS_PER_ROW * n_components, np.float64)
        for batch in batches:
            for values in batch["values"]:
                total += np.frombuffer(values.as_buffer(), np.float32)
        yield pa.record_batch(
            {"part": batch["part"][:1], "values": [total.astype(np.float32).tobytes()]}
        )

    schema = "part long, values binary"
    n_components = basis.shape[1]
    totals = (
        rows.mapInArrow(compute_partial_product, schema)
        .groupBy("part")
        .applyInArrow(sum_partial_products, schema)
        .toArrow()
    )
    broadcast_basis.destroy()
    product = np.zeros(
        (NUM_TERMS // _TERMS_PER_ROW, _TERMS_PER_ROW * n_components), np.float32
    )
    for chunk_id, values in zip(totals["part"].to_pylist(), totals["values"]):
        product[chunk_id] = np.frombuffer(values.as_buffer(), np.float32)
    return product.reshape(basis.shape) * idf[:, None]


def _compute_projected_gram(
    rows: DataFrame, idf: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `basis.T @ _gram_product(...)` from the projected passages, without mapping back to term space."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis * idf[:, None])
    n_components = basis.shape[1]

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_components, n_components))
        for block in blocks(batches):
            passages, _, scale_factors = _build_weighted_passages(block, idf, weights)
            projected = passages.sums(broadcast_basis.value)
            projected *= np.sqrt(scale_factors)
            gram += projected.T @ projected
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    totals = (
        rows.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    broadcast_basis.destroy()
    gram = np.zeros(n_components * n_components, np.float32)
    gram[totals[0].to_numpy()] = totals[1].to_numpy()
    return gram.reshape(n_components, n_components)


def _build_weighted_passages(
    block: pa.RecordBatch, idf: np.ndarray, weights: np.ndarray
) -> tuple[Passages, np.ndarray, np.ndarray]:
    """Return a block's passages, its term ids, and a column vector of passage weights divided by squared norms."""
    passages = Passages.of(block["text"])
    terms = hashes_to_term_ids(passages.words).astype(np.int32)
    squared_norms = _compute_squared_norms(
        sliding_window_view(terms, PASSAGE_WORDS)[passages.starts], idf
    )
    return (
        passages,
        terms,
        (weights[block["side"].to_numpy()][passages.rows] / squared_norms)[:, None],
    )


def _compute_squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute each row's squared TF-IDF norm, using the fact that the first `n` odd numbers sum to `n ** 2`."""
    terms = np.sort(terms, axis=1)
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    prior_occurrences = positions - np.maximum.accumulate(
        positions * (np.diff(terms, axis=1, prepend=-1) != 0), axis=1
    )
    return (idf.take(terms) ** 2 * (2 * prior_occurrences + 1)).sum(axis=1)


def _accumulate_term_vectors(
    product: np.ndarray, terms: np.ndarray, segment_vectors: np.ndarray
) -> None:
    """Add each word's segment vector to its term's row of `product`, in place.

    Terms are bucketed by frequency and summed per bucket, padded with the first segment, which is empty and all zeros.
    """
    segment_ids = np.argsort(terms.astype(np.uint16), kind="stable") // SEGMENT_WORDS
    counts = np.bincount(terms)
    unique_terms = np.flatnonzero(counts[1:]) + 1
    starts = counts_to_offsets(counts)
    buckets = np.ceil(2 * np.log2(counts[unique_terms]))
    for bucket_terms in (
        unique_terms[buckets == bucket] for bucket in np.unique(buckets)
    ):
        positions = np.arange(counts[bucket_terms].max())[:, None]
        source_segments = segment_ids.take(
            starts[bucket_terms] + positions, mode="clip"
        ) * (positions < counts[bucket_terms])
        batch_size = max(_ROW_BATCH_SIZE // len(positions), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(bucket_terms), batch_size)
        ):
            product[bucket_terms[batch]] += segment_vectors.take(
                source_segments[:, batch], axis=0
            ).sum(axis=0)


def _orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the column space. If the matrix is rank-deficient, the extra columns are zero."""
    matrix = matrix.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    scales = (
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf) ** -0.5
    )
    return (matrix @ (eigenvectors * scales)).astype(np.float32)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix)).clip(1e-20)[:, None]
