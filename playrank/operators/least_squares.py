"""Exact least-squares updates for matrix factorization, in double precision.

Spark ML's ALS does not support warm starts and collects all ratings for a key in one task. Here each vector is
solved from partial sums that every task computes over its own partition, so arbitrarily skewed keys are supported.
The sums are computed in NumPy because the equivalent SQL aggregates (66 at rank 10) compile to very slow code.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.vectors import from_matrix, to_matrix
from playrank.operators.ratings import PAIR_KEYS
from playrank.operators.settings import AlsSettings
from playrank.plans.staging import Staged, materialize, stage, run_concurrently
from playrank.session import shuffle_partitions

# Broadcast a side's vectors if they hold at most this many values in total; otherwise use a shuffle join.
MAX_BROADCAST_VALUES = 10_000_000

# Chunks of sorted user or artist ids, each with a matrix that has one column per id.
Terms = Iterator[tuple[np.ndarray, np.ndarray]]


def build_observations(
    ratings: DataFrame, settings: AlsSettings, *extra_keys: str
) -> DataFrame:
    """Aggregate each user-artist pair into its normal equation inputs: row count `n`, `weight` and `target`."""
    rating = F.col("rating")
    # With implicit feedback, a rating is the confidence added to every pair's baseline of 1 (Hu et al., 2008).
    weight, target = (rating, rating + 1) if settings.implicit else (F.lit(1.0), rating)
    return ratings.groupBy(*PAIR_KEYS, *extra_keys).agg(
        F.count("*").alias("n"),
        F.sum(weight).alias("weight"),
        F.sum(target).alias("target"),
    )


def fits_broadcast(n_vectors: int, settings: AlsSettings) -> bool:
    """Return whether `n_vectors` vectors fit within the broadcast limit."""
    return n_vectors * settings.rank <= MAX_BROADCAST_VALUES


def equation_terms(observations: pa.RecordBatch) -> np.ndarray:
    """Compute normal equation terms from observations joined with their fixed `features`.

    Returns one column per observation: the upper triangle of its weighted outer product, its moments and `n`.
    """
    x = np.ascontiguousarray(to_matrix(observations["features"]).T)
    weighted = x * observations["weight"].to_numpy()
    products = (weighted[i] * x[i:] for i in range(len(x)))
    return np.vstack(
        [*products, x * observations["target"].to_numpy(), observations["n"].to_numpy()]
    )


def unobserved_terms(
    fixed_factors: DataFrame, settings: AlsSettings
) -> np.ndarray | float:
    """Return the term that accounts for unrated pairs in every system: the Gram matrix if implicit, otherwise 0."""
    return _gram_matrix(fixed_factors, settings.rank) if settings.implicit else 0.0


def solve_equations(
    sums: np.ndarray, unobserved: np.ndarray | float, settings: AlsSettings
) -> np.ndarray:
    """Solve the normal equations, returning one vector per row of summed `equation_terms`."""
    upper_rows, upper_columns = np.triu_indices(settings.rank)
    products, moments, n = np.split(sums, [len(upper_rows), -1], axis=1)
    system = np.empty((len(sums), settings.rank, settings.rank))
    system[:, upper_rows, upper_columns] = system[:, upper_columns, upper_rows] = (
        products
    )
    return solve_matrix_equations(system, moments, n[:, 0], unobserved, settings)


def solve_matrix_equations(
    products: np.ndarray,
    moments: np.ndarray,
    n: np.ndarray,
    unobserved: np.ndarray | float,
    settings: AlsSettings,
) -> np.ndarray:
    """Solve the normal equations as in `solve_equations`, with each key's `products` given as a full matrix."""
    systems = products + unobserved
    penalties = settings.regularisation * n
    diagonal = np.arange(settings.rank)
    systems[:, diagonal, diagonal] += penalties[:, None]
    return _solve_batch(systems, moments, penalties)


def solve_side(
    observations: DataFrame, fixed_factors: Staged, settings: AlsSettings
) -> DataFrame:
    """Solve for one side's `features` with the other side fixed, and report the number of rows used as `n_used`.

    Each vector minimizes its squared error plus an L2 penalty: the regularization parameter times its row count
    times its squared norm (Zhou et al., 2008). Pairs without a fixed vector are ignored.
    """
    fixed_key, solve_key = (
        PAIR_KEYS if "user_id" in fixed_factors.rows.columns else reversed(PAIR_KEYS)
    )
    unobserved = unobserved_terms(fixed_factors.rows, settings)

    def compute_row_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch[solve_key].to_numpy(), equation_terms(batch)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_terms_by_key(map(compute_row_terms, batches)):
            yield pa.record_batch({solve_key: ids, "sums": from_matrix(sums.T)})

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_terms_by_key(
            (batch[solve_key].to_numpy(), to_matrix(batch["sums"]).T)
            for batch in batches
        ):
            vectors = solve_equations(sums.T, unobserved, settings)
            n_used = sums[-1].astype(np.int64)
            yield pa.record_batch(
                {solve_key: ids, "features": from_matrix(vectors), "n_used": n_used}
            )

    vectors = fixed_factors.rows.select(fixed_key, "features")
    joined = observations.join(
        (
            F.broadcast(vectors)
            if fits_broadcast(fixed_factors.count, settings)
            else vectors
        ),
        fixed_key,
    )
    partial_sums = (
        joined.drop(fixed_key)
        .sortWithinPartitions(solve_key)
        .mapInArrow(sum_partition, f"{solve_key} long, sums array<double>")
    )
    repartitioned = partial_sums.repartition(solve_key).sortWithinPartitions(solve_key)
    return repartitioned.mapInArrow(
        solve_partition, f"{solve_key} long, features array<double>, n_used long"
    )


def run_als_passes(
    ratings: DataFrame, initial_factors: DataFrame, n_passes: int, settings: AlsSettings
) -> tuple[DataFrame, DataFrame]:
    """Run `n_passes` ALS iterations from one side's vectors, each solving the other side and then the initial side.

    Returns the vectors of the initial side, followed by those of the other side.
    """
    if n_passes < 1:
        raise ValueError("at least one pass is needed")
    spark = ratings.sparkSession
    # Range-partition by user so that most users' sums complete within one task. A hot user spans several partitions.
    by_user = build_observations(ratings, settings).repartitionByRange(
        shuffle_partitions(spark), *PAIR_KEYS
    )
    observations, factors = run_concurrently(
        spark,
        lambda: materialize(by_user.sortWithinPartitions(PAIR_KEYS)),
        lambda: stage(initial_factors),
    )
    other_factors = stage(solve_side(observations, factors, settings))
    factors = factors.replace_with(solve_side(observations, other_factors, settings))
    for _ in range(n_passes - 1):
        other_factors = other_factors.replace_with(
            solve_side(observations, factors, settings)
        )
        factors = factors.replace_with(
            solve_side(observations, other_factors, settings)
        )
    return factors.rows.drop("n_used"), other_factors.rows.drop("n_used")


def _sum_terms_by_key(chunks: Terms) -> Terms:
    """Sum the columns for each id. The last id of a chunk is buffered because it may continue in the next chunk."""
    pending = None
    for ids, terms in chunks:
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        ids = ids[starts]
        sums = np.add.reduceat(terms, starts, axis=1)
        if pending and pending[0] == ids[0]:
            sums[:, :1] += pending[1]
        elif pending:
            yield pending
        yield ids[:-1], sums[:, :-1]
        pending = ids[-1:], sums[:, -1:]
    if pending:
        yield pending


def _solve_batch(
    systems: np.ndarray, moments: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve a batch of linear systems.

    A system whose penalty is negligible relative to its trace is treated as singular and solved with a pseudo-inverse.
    A system that overflows yields NaN.
    """
    is_finite = np.isfinite(systems).all(axis=(1, 2))
    is_invertible = is_finite & (
        penalties > 1e-13 * np.trace(systems, axis1=1, axis2=2)
    )
    if is_invertible.all():
        return np.linalg.solve(systems, moments[:, :, None])[:, :, 0]
    is_singular = is_finite & ~is_invertible
    solutions = np.full((*moments.shape, 1), np.nan)
    solutions[is_invertible] = np.linalg.solve(
        systems[is_invertible], moments[is_invertible, :, None]
    )
    solutions[is_singular] = (
        np.linalg.pinv(systems[is_singular], rtol=1e-13) @ moments[is_singular, :, None]
    )
    return solutions[:, :, 0]


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the `rank` x `rank` Gram matrix: the sum of the outer products of all vectors."""
    entries = vectors.select(
        "features", F.posexplode(F.col("features").cast("array<double>"))
    )
    sums = entries.groupBy("pos").agg(
        *(F.sum(F.col("col") * F.col("features")[j]) for j in range(rank))
    )
    return np.array(sorted(sums.collect()))[:, 1:]
