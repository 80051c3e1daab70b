"""Versioned job output with atomic multi-table commits.

Every write goes to a new subfolder, called a part. A commit then adds a small JSON manifest that lists the current
parts of each table. Readers use the latest manifest, so they never see partial output, and a rerun replaces a table
without deleting the version that others may still be reading.

    <folder>/_versions/0000000002.json
    <folder>/ratings.csv/0000000002-5f1c09ab/part-00000-....csv
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playrank import files
from playrank.plans.joins import prune_to_ranges
from playrank.plans.staging import (
    empty_dataframe,
    create_scratch_folder,
    run_concurrently,
)
from playrank.sources.text_files import CSV_DIALECT, write_csv

logger = logging.getLogger(__name__)

# An incremental table's most recent parts are compacted once its part count exceeds this limit.
MAX_PARTS = 32

_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class IncrementalTable:
    """An incrementally written Parquet table whose write cost scales with batch size, not table size.

    With `merge` it is an upsert table: a batch writes only the changed keys, and `merge` reduces the rows of
    several batches to one per key. Otherwise it is an append-only log. Files are sorted by the `order` column to
    enable data skipping in range scans. A `bucketed` table is clustered by a hash of that column instead, so key
    lookups with `among` skip most of the data even when the keys are widely scattered.
    """

    name: str
    schema: str
    order: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    bucketed: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Sort and optionally bucket rows for writing. Rebalancing splits a skewed bucket across several files."""
        if not self.bucketed:
            return rows.select(self.columns).sortWithinPartitions(self.order)
        rebalanced = rows.select(*self.columns, self._bucket()).hint(
            "rebalance", "_bucket"
        )
        return rebalanced.sortWithinPartitions("_bucket", self.order)

    def holding(self, keys: DataFrame) -> Column:
        """Return a bucket-pruning predicate for `keys`. It also matches other keys in the same buckets."""
        buckets = [
            str(row[0]) for row in keys.select(self._bucket()).distinct().collect()
        ]
        return F.expr(f"_bucket IN ({', '.join(buckets) or 'NULL'})")

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.order), F.lit(_NUM_BUCKETS))
            .cast("int")
            .alias("_bucket")
        )


class Store:
    """The tables in an output folder at a given version, by default the latest. Supports one writer at a time.

    Without a folder, the store is temporary and lasts until the application ends.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.folder = str(folder or create_scratch_folder(spark).path).rstrip("/")
        if version is None:
            names = files.list_directory(spark, f"{self.folder}/_versions")
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        self.version = version
        manifest = (
            json.loads(files.read_text(spark, self._manifest_path(version)))
            if version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._committing = False
        # Maps each part written by this instance to the last version that references it.
        self._own_parts: dict[str, int] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def child(self, name: str) -> "Store":
        """Return an independently versioned store in a subfolder of this one."""
        return Store(self.spark, f"{self.folder}/{name}")

    def paths(self, name: str) -> list[str]:
        """Return the subfolders containing a table's data files, for tools that read them directly."""
        return [f"{self.folder}/{part['path']}" for part in self._parts(name)]

    def row_count(self, name: str) -> int:
        """Return the number of rows in a table's files, before any merge."""
        return sum(part["rows"] for part in self._parts(name))

    def read(
        self, table: str | IncrementalTable, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's current rows.

        An incremental table that was never written is empty. For a bucketed table, pass a DataFrame of key
        columns as `among` to read and merge only those keys.
        """
        if isinstance(table, IncrementalTable):
            return self._merged(table, self.paths(table.name), among)
        if table not in self._tables:
            raise FileNotFoundError(f"{self.folder} holds no table {table}")
        reader = self.spark.read.schema(self._tables[table]["schema"])
        if table.endswith(".csv"):
            return reader.csv(
                self.paths(table), multiLine=True, lineSep="\n", **CSV_DIALECT
            )
        return reader.parquet(*self.paths(table))

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[None]:
        """Atomically publish the block's writes and `notes` metadata as the next version, rolling back on failure.

        A nested commit is part of the outer commit.
        """
        if self._committing:
            self.notes.update(notes)
            yield
            return
        previous_state = copy.deepcopy((self._tables, self.notes))
        self._committing = True
        try:
            self.notes.update(notes)
            yield
            manifest = json.dumps(
                {"notes": self.notes, "tables": self._tables}, indent=1
            )
            files.write_text_atomic(
                self.spark, self._manifest_path(self.version + 1), manifest
            )
        except BaseException:
            self._tables, self.notes = previous_state
            raise
        finally:
            self._committing = False
        self.version += 1
        referenced_paths = {part["path"] for name in self for part in self._parts(name)}
        self._own_parts |= dict.fromkeys(
            referenced_paths & self._own_parts.keys(), self.version
        )
        logger.info(
            "version %d of %s holds %s",
            self.version,
            self.folder,
            {t: self.row_count(t) for t in self},
        )

    def publish(self, tables: Mapping[str, DataFrame], **notes: Any) -> "Store":
        """Overwrite several tables in one commit."""
        with self.commit(**notes):
            run_concurrently(
                self.spark,
                *(partial(self.overwrite, name, df) for name, df in tables.items()),
            )
        return self

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Within a commit, overwrite a table with `rows`: headerless CSV if the name ends in .csv, else Parquet."""
        self._tables[name] = {
            "schema": rows.schema.toNullable().toDDL(),
            "parts": [self._write(name, rows)],
        }

    def unite(self, name: str, *tables: str) -> None:
        """Within a commit, create a zero-copy union of the current rows of `tables`, which must share a schema."""
        self._tables[name] = self._tables[tables[0]] | {
            "parts": [part for table in tables for part in self._parts(table)]
        }

    def add(self, table: IncrementalTable, rows: DataFrame) -> DataFrame:
        """Within a commit, append rows to a log or upsert one row per key. Return the written rows."""
        new_part = self._write(table.name, table.laid_out(rows))
        parts = self._parts(table.name) + ([new_part] if new_part["rows"] else [])
        self._tables[table.name] = {"schema": table.schema, "parts": parts}
        if len(parts) > MAX_PARTS:
            self._combine_newest_parts(table)
        return self._merged(table, [f"{self.folder}/{new_part['path']}"])

    def add_new(
        self, log: IncrementalTable, rows: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Within a commit, append and return the distinct rows whose key is not already in the log.

        This keeps writes idempotent across reruns, replayed batches and redelivered rows, however late they arrive.
        `keys` must include the log's order column, so that only the log ranges near `rows` need to be scanned.
        """
        new_rows = rows.select(log.columns).distinct()
        if self.row_count(log.name):
            new_rows = new_rows.join(
                prune_to_ranges(self.read(log), log.order, rows).select(keys),
                keys,
                "left_anti",
            )
        return self.add(log, new_rows)

    def retire(self, keep_versions: int) -> None:
        """Delete parts written by this instance that the latest `keep_versions` versions no longer reference.

        Data written by earlier runs is never deleted.
        """
        for path in [
            path
            for path, last in self._own_parts.items()
            if last <= self.version - max(keep_versions, 1)
        ]:
            files.remove_folder(self.spark, f"{self.folder}/{path}")
            del self._own_parts[path]

    def _combine_newest_parts(self, table: IncrementalTable) -> None:
        """Compact small recent parts into one, stopping at a part much larger than all newer parts combined."""
        parts = self._parts(table.name)
        start = len(parts) - 2
        while start > 0 and parts[start - 1]["rows"] <= 2 * sum(
            part["rows"] for part in parts[start:]
        ):
            start -= 1
        merged = self._merged(table, self.paths(table.name)[start:])
        clustered = (
            table.laid_out(merged) if table.bucketed else merged.orderBy(table.order)
        )
        parts[start:] = [self._write(table.name, clustered)]

    def _merged(
        self, table: IncrementalTable, paths: list[str], among: DataFrame | None = None
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, table.schema)
        df = self.spark.read.schema(f"{table.schema}, _bucket int").parquet(*paths)
        if among is not None:
            # Parts written before the table was bucketed have no `_bucket` column to prune on.
            if all(part.get("bucketed") for part in self._parts(table.name)):
                df = df.filter(table.holding(among))
            df = df.join(among.distinct(), among.columns, "left_semi")
        df = df.select(table.columns)
        return (
            table.merge(df).select(df.columns) if table.merge and len(paths) > 1 else df
        )

    def _write(self, name: str, rows: DataFrame) -> dict:
        path = f"{name}/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if name.endswith(".csv"):
            write_csv(rows, f"{self.folder}/{path}")
        else:
            rows.write.parquet(f"{self.folder}/{path}")
        self._own_parts[path] = self.version + 1
        return {
            "path": path,
            "rows": observation.get["rows"],
            "bucketed": "_bucket" in rows.columns,
        }

    def _parts(self, name: str) -> list[dict]:
        return self._tables[name]["parts"] if name in self._tables else []

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"


def latest_by(keys: list[str], order_column: str) -> Callable[[DataFrame], DataFrame]:
    """Return an `IncrementalTable.merge` function that keeps the row with the highest `order_column` per key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = F.struct(*(column for column in rows.columns if column not in keys))
        return (
            rows.groupBy(keys)
            .agg(F.max_by(values, order_column).alias("_latest"))
            .select(*keys, "_latest.*")
        )

    return merge


def sum_by(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Return an `IncrementalTable.merge` function that sums the non-key columns per key."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(keys).agg(
            *(
                F.sum(column).alias(column)
                for column in rows.columns
                if column not in keys
            )
        )

    return merge
