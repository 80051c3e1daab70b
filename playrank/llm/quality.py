"""Document quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

A text's score is the dot product of its hashed features with weights shared by all grades. Ordered thresholds map
scores to grades: `P(grade >= g) = sigmoid(score - threshold[g])`. This gives each document an expected grade for
ranking and a tail probability for filtering. The model is fitted to a bounded sample and has a fixed size, so grading
a corpus requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import (
    GOLDEN_RATIO_64,
    is_new,
    mix64,
    offsets_to_row_indices,
    rolling_hashes,
    run_offsets,
    sums,
)
from playrank.llm.optimise import sample_labelled_documents, minimise, sigmoid
from playrank.llm.texts import Words, list_array, struct_array, make_text_udf
from playrank.plans.staging import stage

FEATURE_BITS = 17

# Training sample limits: the number of rated ids, and the number of non-zero features above which it is downsampled.
MAX_EXAMPLES = 20_000
MAX_FEATURE_VALUES = 4_000_000

_REGULARISATION = 0.02
_MAX_ITERATIONS = 60

# Character class of each byte, for word shapes: digit, uppercase or other letter. Each symbol is its own class.
_CHAR_SHAPES = np.array(
    [
        ord("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c)
        for c in map(chr, range(128))
    ]
    + [ord("a")] * 128,
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: the training `grades` in ascending order, the `thresholds` between them, and feature `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def judge(self, text: Column | str, min_grade: int) -> Column:
        """Score the full text, returning a struct of `expected_grade` and `tail_probability`, P(grade >= min_grade)."""
        return_type = "expected_grade double, tail_probability double"
        return make_text_udf(partial(self._judge, min_grade=min_grade), return_type)(
            text
        )

    def grade_documents(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Return `doc_id, expected_grade, tail_probability, keep` for each row. `min_probability` is inclusive.

        Null text is treated as empty. Null ids and duplicate rows are preserved, other columns are dropped, and empty
        input returns no rows.
        """
        scored = docs.select(
            "doc_id", self.judge("text", min_grade).alias("judged")
        ).select("doc_id", "judged.*")
        return scored.withColumn("keep", F.col("tail_probability") >= min_probability)

    def select_documents(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that `grade_documents` would keep, preserving all columns."""
        return docs.filter(
            self.judge("text", min_grade)["tail_probability"] >= min_probability
        )

    def _judge(self, texts: pa.Array, min_grade: int) -> pa.Array:
        if not len(self.grades):
            return struct_array(
                expected_grade=pa.nulls(len(texts), pa.float64()),
                tail_probability=np.ones(len(texts)),
            )
        offsets, indices, values = _extract_features(texts)
        scores = sums(self.weights[indices] * values, offsets)
        tail_probs = sigmoid(
            scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
        )
        return struct_array(
            expected_grade=(-np.diff(tail_probs) * self.grades).sum(axis=1),
            tail_probability=tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_feature_values: int = MAX_FEATURE_VALUES,
) -> QualityModel:
    """Fit a model to `ratings` with columns `doc_id, grade`, where a higher integer grade is better.

    Null ratings are ignored. If an id has multiple ratings, the lowest is used. With only one distinct grade, the model
    always predicts it. With no grades, it returns a null expected grade and keeps every document.
    """
    vector = make_text_udf(
        _extract_feature_lists, "indices array<int>, values array<float>"
    )("text")
    examples = sample_labelled_documents(
        docs, ratings, "grade", max_examples
    ).withColumn("vector", vector)
    staged = stage(
        examples.select("doc_id", "label", "vector.*"), size=F.sum(F.size("indices"))
    )
    fraction = max_feature_values / (staged.measures["size"] or 1)
    sample_df = staged.rows.filter(
        F.pmod(F.hash("doc_id"), F.lit(2**20)) < fraction * 2**20
    ).dropDuplicates(["doc_id"])
    sample = sample_df.toArrow().sort_by("doc_id").combine_chunks()
    staged.folder.remove()

    grades, levels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(2**FEATURE_BITS))
    indices = sample["indices"].chunk(0)
    values = sample["values"].chunk(0)
    csr_arrays = (
        indices.offsets.to_numpy(),
        indices.values.to_numpy().astype(np.intp),
        values.values.to_numpy(),
    )
    return QualityModel(grades, *_fit_cumulative_link(*csr_arrays, levels))


def _fit_cumulative_link(
    offsets: np.ndarray, indices: np.ndarray, values: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the L2-penalised likelihood.

    Thresholds are parameterised as the first threshold and the logs of successive gaps, which keeps them ordered.
    """
    n_thresholds = levels.max()
    row_sizes = np.diff(offsets)

    def compute_thresholds(parameters: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(parameters[0], np.exp(parameters[1:n_thresholds].clip(-30, 30)))
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        cutpoints = np.array([-np.inf, *compute_thresholds(parameters), np.inf])
        weights = parameters[n_thresholds:]
        scores = sums(weights.astype(np.float32)[indices] * values, offsets)
        # The probability of a grade is sigmoid(z_lower) * sigmoid(z_upper) * (1 - exp(-gap)).
        z_lower = scores - cutpoints[levels]
        z_upper = cutpoints[levels + 1] - scores
        gaps = np.diff(cutpoints)[levels]
        loss = (
            np.logaddexp(0, -z_lower)
            + np.logaddexp(0, -z_upper)
            - np.log(-np.expm1(-gaps))
        ).sum()
        d_lower = sigmoid(-z_lower)
        d_upper = sigmoid(-z_upper)
        d_gap = np.exp(-gaps) / -np.expm1(-gaps)
        cutpoint_grad = (
            np.bincount(levels, d_lower + d_gap)[1:]
            - np.bincount(levels, d_upper + d_gap)[:-1]
        )
        threshold_param_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, np.diff(cutpoints[1:-1])
        )
        weight_grad = np.zeros(len(weights), np.float32)
        np.add.at(
            weight_grad,
            indices,
            np.repeat((d_upper - d_lower).astype(np.float32), row_sizes) * values,
        )
        gradient = np.append(
            threshold_param_grad, weight_grad + _REGULARISATION * weights
        )
        return (loss + _REGULARISATION / 2 * weights @ weights) / len(
            levels
        ), gradient / len(levels)

    fitted_params = minimise(
        objective, np.zeros(n_thresholds + 2**FEATURE_BITS), _MAX_ITERATIONS
    )
    return compute_thresholds(fitted_params), fitted_params[n_thresholds:]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    offsets, indices, values = _extract_features(texts)
    return struct_array(
        indices=list_array(offsets, indices.astype(np.int32)),
        values=list_array(offsets, values),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features as CSR `offsets, indices, values`, where each value is sqrt(feature count / word count).

    Each word produces four features: the word itself, its shape, whether it repeats the previous word, and whether it
    ends a trigram already seen in the text. A text without words gets a single dedicated feature.
    """
    words = Words.verbatim(texts)
    hashes = words.hashes()
    rows = offsets_to_row_indices(words.offsets).view(np.uint64)
    lengths = words.ends - words.starts
    first, middle, last = (
        _CHAR_SHAPES[words.data[pos]]
        for pos in (words.starts, words.starts + lengths // 2, words.ends - 1)
    )
    shapes = (
        first << 8
        | middle << 16
        | last << 24
        | np.minimum(lengths // 3, 7).view(np.uint64) << 32
    )

    word_keys = hashes + rows * GOLDEN_RATIO_64
    positions = np.arange(len(word_keys)) - words.offsets[rows.view(np.int64)]
    # Sorting by (row, trigram) keeps each text's trigrams within its original index range.
    trigrams = np.append(np.zeros(2, np.uint64), rolling_hashes(hashes, 3))[
        : len(word_keys)
    ]
    trigrams = np.sort(
        rows << 44
        | np.where(positions < 2, positions.view(np.uint64), mix64(trigrams) >> 20)
    )
    feature_groups = [
        hashes,
        shapes,
        1 + is_new(word_keys).astype(np.uint64),
        3 + is_new(trigrams).astype(np.uint64),
    ]

    keys = [
        rows << FEATURE_BITS | group * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS
        for group in feature_groups
    ]
    keys.append(np.flatnonzero(words.counts() == 0).view(np.uint64) << FEATURE_BITS)
    keys = np.sort(
        np.concatenate(keys).astype(
            np.min_scalar_type(max(len(texts), 1) << FEATURE_BITS)
        )
    )
    runs = run_offsets(is_new(keys))
    keys = keys[runs[:-1]].astype(np.int64)
    values = np.sqrt(
        np.diff(runs) / words.counts().clip(1)[keys >> FEATURE_BITS], dtype=np.float32
    )
    return (
        np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS),
        keys & 2**FEATURE_BITS - 1,
        values,
    )
