"""Utilities for fitting small models to a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.texts import select_id_and_text

_LBFGS_HISTORY_SIZE = 10


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id, text, label` for at most `max_examples` labelled ids, sampled by hash.

    Labels with a null id or value are ignored. If an id has multiple labels, the lowest is used. The limit allows the
    labels to be broadcast, which avoids shuffling the texts.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(
        max_examples
    )
    return select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a smooth function using L-BFGS. `objective` must return its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for step, grad_diff in history:
            direction += step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        for step in (direction / 2**n_backtracks for n_backtracks in range(40)):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
        if not value - new_value > 1e-9 * abs(value):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x
