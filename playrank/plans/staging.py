"""Lineage truncation using staging tables in shared storage, so that completed work survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playrank import files
from playrank.session import is_local

T = TypeVar("T")

_folders_in_scope: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "folders_in_scope"
)


@dataclass(frozen=True)
class Staged:
    """A materialized table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    folder: files.TemporaryFolder

    def replace_with(self, rows: DataFrame, **measures: Column) -> "Staged":
        """Stage the next iteration's result, then delete this table."""
        replacement = stage(rows, **measures)
        self.folder.remove()
        return replacement


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which also becomes the context's checkpoint folder.

    Only a local session may go without the setting, because only there do all tasks see the same disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = files.TemporaryFolder(spark, tempfile.gettempdir()).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a temporary folder in the checkpoint directory.

    It is deleted when the enclosing `scratch_scope`, or the application, ends.
    """
    folder = files.TemporaryFolder(spark, resolve_checkpoint_dir(spark))
    _folders_in_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged in this context on exit, so that a long-running stream does not accumulate them."""
    folders: list[files.TemporaryFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def stage(rows: DataFrame, **measures: Column) -> Staged:
    """Write `rows` to a scratch table, computing the row count and the given aggregates in the same pass.

    A Parquet table works better than `checkpoint()` here: downstream steps benefit from column pruning, and
    the planner knows the actual size when choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    path = f"{folder.path}/rows"
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    rows.observe(observation, F.count("*").alias("count"), *aggregates).write.parquet(
        path
    )
    metrics = dict(observation.get)
    return Staged(
        spark.read.schema(rows.schema).parquet(path),
        metrics.pop("count"),
        metrics,
        folder,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once."""
    return stage(rows).rows


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a plain column's expression into every filter that references it. It cannot push those filters
    through a generator, and a single-row generator leaves the result otherwise unchanged.
    """
    return rows.withColumns(columns).select(
        *rows.columns, F.inline(F.array(F.struct(*columns)))
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_most: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
