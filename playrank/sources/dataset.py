"""Readers for the tables and raw files in a job's input folder."""

import logging
from dataclasses import dataclass
from functools import cached_property, reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank import files
from playrank.operators.catalog import dedupe_artists
from playrank.plans.staging import stage
from playrank.session import allow_duplicate_json_keys, task_slots
from playrank.sources import records
from playrank.sources.records import CLEAN, PLAY_FIELDS, has_status, is_header
from playrank.sources.schemas import JSON_TABLES, SCHEMAS
from playrank.sources.store import Store
from playrank.sources.text_files import read_lines, read_records, read_unordered_lines

logger = logging.getLogger(__name__)

# Below this size per task slot, a table has too few Parquet row groups to keep every slot busy.
_SMALL_BYTES_PER_SLOT = 32 * 2**20


@dataclass(frozen=True)
class FileFormat:
    """Options for reading raw CSV files.

    Any line that matches its file's header is skipped, regardless of position. With `multi_line`, quoted fields in
    the play log and catalog may contain line breaks, but each file is read by a single task. Otherwise each line is
    one record, so malformed quoting affects only that line.
    """

    ratings_header: str | None = None
    artists_header: str | None = None
    multi_line: bool = False


class Dataset:
    """Locates and reads the inputs in a folder, which may be the output folder of an upstream job.

    A table is stored as `<name>.parquet`, either a single file or a folder. The play log, ratings, catalog and
    keyword text may be supplied as raw files instead. A job that needs only one raw file also accepts its path in
    place of the folder, in which case only the extension must match. Invalid lines in raw files are counted in the
    log and exposed through `rejections`; with `strict` they raise an error instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: FileFormat = FileFormat(),
        strict: bool = False,
    ):
        self.spark = spark
        self.file_format = file_format
        self.strict = strict
        self.folder = str(folder).rstrip("/")
        self.published = Store(spark, self.folder)
        self._rejected: dict[str, DataFrame] = {}

    def find(self, file_name: str) -> str | None:
        """Return the path of a raw or published file, or None if it does not exist."""
        if file_name in self.published:
            return self.published.paths(file_name)[0]
        if files.is_file(self.spark, self.folder):
            return (
                self.folder
                if PurePosixPath(self.folder).suffix == PurePosixPath(file_name).suffix
                else None
            )
        path = f"{self.folder}/{file_name}"
        return path if files.exists(self.spark, path) else None

    def has_table(self, name: str) -> bool:
        """Return whether the folder contains this table as Parquet."""
        return name in self.published or self.find(f"{name}.parquet") is not None

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a Parquet table. `spread` repartitions a small table across all task slots for expensive parsing."""
        if name in self.published:
            return self.published.read(name)
        path = f"{self.folder}/{name}.parquet"
        df = self.spark.read.schema(self._schema(name)).parquet(path)
        n_slots = task_slots(self.spark)
        if (
            spread
            and files.get_total_bytes(self.spark, path)
            < n_slots * _SMALL_BYTES_PER_SLOT
        ):
            return df.repartition(n_slots, df.columns[0])
        return df

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        reader = self.spark.readStream.schema(self._schema(name)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file source requires a directory or a glob; using a glob lets the path match a single file too.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def lines(self, file_name: str, header: str | None = None) -> DataFrame:
        """Read `seq` and `line` from a raw file, skipping `header`. Falls back to the `file_lines` table."""
        if path := self.find(file_name):
            lines = read_lines(self.spark, path)
        else:
            lines = self.table("file_lines").filter(F.col("file_name") == file_name)
        return lines.filter(~is_header(header)).select("seq", "line")

    def play_log(self) -> DataFrame:
        """Read the `play_log` table, falling back to the valid records of `plays.tsv`, then of `plays.csv`.

        CSV records are sequenced in line order, unless they provide `seq` as a fifth field.
        """
        return (
            self.table("play_log")
            if self.has_table("play_log")
            else self._delivered_plays
        )

    def ratings(self) -> DataFrame:
        """Read the `ratings` table, falling back to `ratings.csv`, which is parsed once and staged.

        Unparseable values are null, and rows that contain them retain the raw `line`.
        """
        if self.has_table("ratings"):
            return self.table("ratings")
        lines = read_unordered_lines(
            self.spark, self._require("ratings.csv", "ratings")
        )
        parsed = records.parse_rating_lines(
            lines.filter(~is_header(self.file_format.ratings_header))
        )
        return self._checked("ratings.csv", parsed, has_status(CLEAN)).select(
            "user_id", "artist_id", "rating", "line"
        )

    def artists(self) -> DataFrame:
        """Read the `artists` table, falling back to the last valid record per id in `artists.csv`."""
        if self.has_table("artists"):
            return self.table("artists").select("artist_id", "artist_name")
        lines = self._records("artists.csv", "artists", 2).filter(
            ~is_header(self.file_format.artists_header)
        )
        parsed = self._checked(
            "artists.csv", records.parse_artist_lines(lines), has_status(CLEAN)
        )
        return dedupe_artists(parsed.filter(has_status(CLEAN))).drop("n_lines")

    def rejections(self) -> dict[str, DataFrame]:
        """Return the `rejected_lines` table (`file_name, seq, line`) to publish, if any raw file was loaded."""
        if not self._rejected:
            return {}
        return {
            "rejected_lines": reduce(DataFrame.unionByName, self._rejected.values())
        }

    def keyword_text(self) -> DataFrame:
        """The `line` column of the `keyword_lines` table, or else the lines of `keywords.txt`."""
        if self.has_table("keyword_lines"):
            return self.table("keyword_lines", spread=True).select("line")
        return self.spark.read.schema("line string").text(
            self._require("keywords.txt", "keyword_lines")
        )

    def fingerprint(self, *file_names: str) -> str:
        """Hash the paths, sizes and modification times of the given inputs for change detection."""
        paths = [path for path in map(self.find, file_names) if path]
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return str(
            listing.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )

    @cached_property
    def _delivered_plays(self) -> DataFrame:
        if self.find("plays.tsv"):
            file_name = "plays.tsv"
            parsed = records.parse_play_lines(self.lines("plays.tsv"))
        else:
            file_name = "plays.csv"
            parsed = records.parse_play_records(
                self._records("plays.csv", "play_log", 5)
            )
        return (
            self._checked(file_name, parsed, F.col("ok"))
            .filter("ok")
            .select("seq", *PLAY_FIELDS)
        )

    def _records(self, file_name: str, table_name: str, n_fields: int) -> DataFrame:
        """Read `seq` and `line` for each CSV record. Files published by an upstream job have valid quoting."""
        path = self._require(file_name, table_name)
        if self.file_format.multi_line or file_name in self.published:
            return read_records(self.spark, path, n_fields)
        return self.lines(file_name)

    def _checked(
        self, file_name: str, parsed: DataFrame, is_valid: Column
    ) -> DataFrame:
        """Stage a file's parsed lines, then quarantine and report invalid ones. Only those retain their raw text."""
        staged = stage(
            parsed.withColumn("line", F.when(~is_valid, F.col("line"))),
            n_bad=F.count_if(~is_valid),
        )
        seq = (
            F.col("seq")
            if "seq" in parsed.columns
            else F.lit(None).cast("long").alias("seq")
        )
        self._rejected[file_name] = staged.rows.filter(~is_valid).select(
            F.lit(file_name).alias("file_name"), seq, "line"
        )
        if staged.measures["n_bad"]:
            if self.strict:
                records.fail_on_bad_rows(
                    self._rejected[file_name],
                    f"{file_name} has lines that cannot be used",
                )
            logger.warning(
                "%d of the %d lines of %s cannot be used",
                staged.measures["n_bad"],
                staged.count,
                file_name,
            )
        return staged.rows

    def _schema(self, name: str) -> str:
        if name in JSON_TABLES:
            allow_duplicate_json_keys(self.spark)
        return SCHEMAS[name]

    def _require(self, file_name: str, table_name: str) -> str:
        if path := self.find(file_name):
            return path
        raise FileNotFoundError(
            f"{self.folder} holds neither {table_name}.parquet nor {file_name}"
        )
