"""Parse raw input lines into typed rows. Invalid rows are flagged, never dropped."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.functions.csv_text import get_field_value, has_missing_field, split_record
from playrank.functions.numbers import parse_finite, parse_long
from playrank.functions.text import non_empty
from playrank.plans.staging import with_columns_evaluated_once

CLEAN = "clean"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"

PLAY_FIELDS = ("user_key", "artist_key", "artist_name", "plays")


class BadInputError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def fail_on_bad_rows(bad_rows: DataFrame, message: str) -> None:
    """Raise `BadInputError` with an example row if `bad_rows` is not empty."""
    if example := bad_rows.first():
        raise BadInputError(f"{message}, for example {example.asDict()}")


def split_play_lines(lines: DataFrame) -> DataFrame:
    """Add `fields`: the four tab-separated fields of a play export's `line`, or null if the field count differs."""
    fields = F.split("line", "\t")
    return with_columns_evaluated_once(
        lines, fields=F.when(F.size(fields) == len(PLAY_FIELDS), fields)
    )


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Add `ok` and the four play log columns. Empty fields, and all fields of an invalid line, are null."""
    return _cast_play_fields(split_play_lines(lines)).drop("fields")


def parse_play_records(lines: DataFrame) -> DataFrame:
    """Parse CSV plays like `parse_play_lines`. A valid record's fifth field overrides `seq` if it is an integer."""
    split = with_columns_evaluated_once(lines, _quoted=split_record(F.col("line")))
    values = F.array(
        *(get_field_value(F.col("_quoted"), i) for i in range(len(PLAY_FIELDS) + 1))
    )
    parsed = _cast_play_fields(
        with_columns_evaluated_once(
            split, fields=F.when(F.size("_quoted") >= len(PLAY_FIELDS), values)
        )
    )
    explicit_seq = F.when(F.col("ok"), parse_long(F.col("fields")[len(PLAY_FIELDS)]))
    return parsed.withColumn("seq", F.coalesce(explicit_seq, "seq")).drop(
        "_quoted", "fields"
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add `user_id`, `artist_id`, `rating` and `status` to the lines of a ratings CSV.

    A line with a missing or empty field is marked incomplete, even if its quoting is also malformed.
    """
    parsed = _parse_csv_lines(
        lines, user_id=parse_long, artist_id=parse_long, rating=parse_finite
    )
    is_incomplete = has_status(MALFORMED) & has_missing_field(F.col("line"), 3)
    return parsed.withColumn(
        "status", F.when(is_incomplete, INCOMPLETE).otherwise(F.col("status"))
    )


def parse_artist_lines(lines: DataFrame) -> DataFrame:
    """Add `artist_id`, `artist_name` and `status` to the lines of an artist CSV. Names are not normalized."""
    return _parse_csv_lines(lines, artist_id=parse_long, artist_name=non_empty)


def is_header(header: str | None) -> Column:
    """Return a predicate matching any `line` equal to `header`, regardless of its position in the file."""
    return F.lit(False) if header is None else F.col("line").eqNullSafe(header)


def has_status(status: str) -> Column:
    """Return a predicate matching parsed CSV lines with the given status."""
    return F.col("status") == status


def _cast_play_fields(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")
    parsed = with_columns_evaluated_once(lines, plays=parse_long(fields[3]))
    is_valid = fields.isNotNull() & ((fields[3] == "") | F.col("plays").isNotNull())
    string_columns = [
        F.when(is_valid, non_empty(fields[i])).alias(name)
        for i, name in enumerate(PLAY_FIELDS[:3])
    ]
    return parsed.select(*lines.columns, is_valid.alias("ok"), *string_columns, "plays")


def _parse_csv_lines(lines: DataFrame, **parsers) -> DataFrame:
    """Parse the leading fields of each `line` with `parsers`, which return null for invalid values.

    A line is incomplete if one of those fields is missing or empty, and malformed if its quoting is invalid or
    a field fails to parse.
    """
    split = with_columns_evaluated_once(lines, _fields=split_record(F.col("line")))
    raw_values = [get_field_value(F.col("_fields"), i) for i in range(len(parsers))]
    parsed = with_columns_evaluated_once(
        split,
        _has_gap=F.array_contains(F.array(*raw_values), ""),
        **{
            name: parse(raw_value)
            for (name, parse), raw_value in zip(parsers.items(), raw_values)
        },
    )
    status = (
        F.when(
            reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in parsers)),
            CLEAN,
        )
        .when(F.col("line").isNotNull() & F.col("_fields").isNull(), MALFORMED)
        .when(F.col("_has_gap"), INCOMPLETE)
        .otherwise(MALFORMED)
    )
    return parsed.select(*lines.columns, *parsers, status.alias("status"))
