"""Headerless text and CSV file I/O, with parallel reads that preserve line order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playrank.functions.csv_text import format_record
from playrank.plans.joins import lookup_join
from playrank.plans.staging import materialize

# Embedded quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str, keep_returns: bool = False) -> DataFrame:
    """Read a UTF-8 file or folder as one row per line: `seq`, `file_name`, `line_no` and `line`.

    Lines are split on line feeds only. A trailing carriage return is stripped unless `keep_returns` is set.
    """
    lines = _number_in_file_order(_read_raw_lines(spark, path))
    return lines if keep_returns else _strip_carriage_returns(lines)


def read_unordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read only the `line` column of `read_lines`, avoiding the cost of line numbering."""
    return _strip_carriage_returns(_read_raw_lines(spark, path))


def read_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Read `seq` and `line` for each record of a multiline CSV. Each file is read by a single task.

    `line` is the record's first `n_fields` fields, serialized back to CSV. An unclosed quote consumes the following
    records, so use this only for files whose quoting is known to be valid.
    """
    fields = [f"field_{i}" for i in range(n_fields)]
    records = spark.read.csv(
        path,
        ", ".join(f"{field} string" for field in fields),
        multiLine=True,
        **CSV_DIALECT,
    )
    return _number_in_file_order(records).select(
        "seq", format_record(*map(F.col, fields)).alias("line")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of headerless CSV files, quoting fields only where needed."""
    df.write.csv(path, **CSV_DIALECT)


def _read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("line string").text(path, lineSep="\n")


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.withColumn(
        "line",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
    )


def _number_in_file_order(df: DataFrame) -> DataFrame:
    """Number rows directly from a file scan: `seq` from 0 across files in path order, `line_no` from 1 per file.

    File splits are processed in any order, but each is read sequentially. A row's number is therefore its position
    in its split plus the row counts of earlier splits. The cumulative sum runs over only one row per split.
    """
    with_metadata = materialize(
        df.select(
            "*",
            "_metadata.file_name",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    splits = with_metadata.groupBy("_file", "_split").agg(
        F.max("_id").alias("_last_id"), F.count("*").alias("_size")
    )
    offsets = splits.select(
        "_file",
        "_split",
        (
            F.sum("_size").over(Window.orderBy("_file", "_split")) - F.col("_last_id")
        ).alias("_overall"),
        (
            F.sum("_size").over(Window.partitionBy("_file").orderBy("_split"))
            - F.col("_last_id")
        ).alias("_in_file"),
    )
    return lookup_join(with_metadata, materialize(offsets), ["_file", "_split"]).select(
        (F.col("_id") + F.col("_overall") - 1).alias("seq"),
        "file_name",
        (F.col("_id") + F.col("_in_file")).alias("line_no"),
        *df.columns,
    )
