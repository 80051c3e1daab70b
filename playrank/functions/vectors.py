"""Operations on fixed-length vectors in array columns, and NumPy conversions for use in tasks.

Expressions are unrolled over the vector dimension because Spark interprets higher-order array functions instead of
generating code for them. Both the expressions and `rowwise_dot` sum left to right in double precision, so they
produce identical scores for the same pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str, dim: int) -> Column:
    """Return true if the array contains exactly `dim` finite numbers, and false or null otherwise."""
    finite_checks = (f"abs(get({column}, {i})) < double('inf')" for i in range(dim))
    return F.expr(" AND ".join([f"size({column}) = {dim}", *finite_checks]))


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two vector columns, or null if either is null."""
    return F.expr(
        " + ".join(
            ["0D", *(f"double({left}[{i}]) * double({right}[{i}])" for i in range(dim))]
        )
    )


def squared_distance(left: str, right: str, dim: int) -> Column:
    """Return the squared Euclidean distance between two vector columns."""
    diffs = [f"(double({left}[{i}]) - double({right}[{i}]))" for i in range(dim)]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def l2_normalise(column: str, dim: int) -> Column:
    """Scale a vector to unit L2 norm. Return null for the zero vector."""
    norm = F.sqrt(dot(column, column, dim))
    return F.when(
        norm > 0, F.array(*(F.try_divide(F.col(column)[i], norm) for i in range(dim)))
    )


def mean_vector(column: str, dim: int) -> Column:
    """Return an aggregate expression for the element-wise mean of a group's vectors."""
    return F.expr(f"array({', '.join(f'avg({column}[{i}])' for i in range(dim))})")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each row of `left` with the corresponding row of `right`."""
    total = np.zeros(len(left))
    for products in (left * right).T:
        total += products
    return total
