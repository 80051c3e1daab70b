"""Helpers for building small test tables and comparing results."""

import math
import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from playrank.jobs.common_sql import ACCEPTED_REACTIONS, VALID_RATINGS
from playrank.sources.schemas import SCHEMAS
from playrank.sources.store import Store

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<long>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named input table."""
    schema = pa.schema(
        [
            (field.split()[0], _ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(", ")
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_file(data_dir: Path | str, name: str, rows: list[tuple] | pa.Table) -> None:
    """Append a Parquet file to an input table. It gets the latest mtime, since streams read files in mtime order."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(table, path)
    mtime = max(part.stat().st_mtime for part in table_dir.iterdir()) + 0.01
    os.utime(path, (mtime, mtime))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the tables to a dataset directory and return its path."""
    for name, rows in tables.items():
        add_file(data_dir, name, rows)
    return str(data_dir)


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables and any `extra_tables`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame or an Arrow table as a sorted list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, using floats only as tie-breakers so that rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def assert_close_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-12
) -> None:
    def is_close(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if both_floats
            else a == b
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_close_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def get_valid_vectors(factors, rank: int = 10) -> dict[int, np.ndarray]:
    """Return factor vectors by id, keeping only those of length `rank` whose values are all finite."""
    vectors = {
        key: np.array(features, dtype=float)
        for key, features in to_sorted_tuples(factors)
    }
    return {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == rank and np.isfinite(vector).all()
    }


def query_used_ratings(data_dir: str) -> list[tuple]:
    return to_sorted_tuples(
        run_sql(f"WITH {VALID_RATINGS} SELECT * FROM used", data_dir)
    )


def query_accepted_feedback(
    data_dir: str, columns: str = "user_id, artist_id, rating"
) -> list[tuple]:
    return to_sorted_tuples(
        run_sql(f"WITH {ACCEPTED_REACTIONS} SELECT {columns} FROM accepted", data_dir)
    )


def brute_force_recommendations(
    store: Store, ratings: list[tuple], catalog_ids, top_k: int = 21, users=None
) -> list[tuple]:
    """Return `user_id, rank, artist_id, score, n_ratings` rows by scoring every eligible pair with the stored model."""
    user_factors = get_valid_vectors(store.read("user_factors"))
    artist_factors = get_valid_vectors(store.read("artist_factors"))
    rating_counts = Counter(artist for _, artist, _ in ratings)
    rated_pairs = {row[:2] for row in ratings}
    candidates = [
        artist
        for artist, n in rating_counts.items()
        if n >= 25 and artist in catalog_ids
    ]
    artist_matrix = np.array([artist_factors[artist] for artist in candidates]).reshape(
        -1, 10
    )
    rows = []
    for user in {user for user, _, _ in ratings} if users is None else users:
        scores = sum(
            artist_matrix[:, i] * user_factors[user][i] for i in range(10)
        ).tolist()
        ranked = sorted(
            (-score, artist)
            for score, artist in zip(scores, candidates)
            if (user, artist) not in rated_pairs
        )
        rows += [
            (user, rank, artist, -score, rating_counts[artist])
            for rank, (score, artist) in enumerate(ranked[:top_k], 1)
        ]
    return rows


def read_csv_text(store: Store, name: str) -> str:
    """Return the contents of a published CSV table, concatenating its part files in filename order."""
    [table_dir] = store.paths(name)
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(table_dir).glob("part-*"))
    )


def make_reaction(
    seq: int, user_id: int, artist_name: str | None = None, liked: bool | None = None
) -> tuple:
    """Build a `reactions` row: feedback on the named artist, or a login event if no artist is given."""
    timestamp = datetime(2025, 3, 1)
    return (
        seq,
        timestamp,
        timestamp,
        user_id,
        "react" if artist_name else "start",
        artist_name,
        liked,
    )
