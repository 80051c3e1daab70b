"""Assign a load status to each line of an incoming ratings or catalog file.

Parsed values are kept only for loaded lines, and raw text only for rejected lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.operators.ratings import RATING_COLUMNS
from playrank.plans.staging import materialize
from playrank.sources.records import (
    CLEAN,
    has_status,
    is_header,
    parse_artist_lines,
    parse_rating_lines,
)

HEADER = "header"
REJECTED = "rejected"
SUPERSEDED = "superseded"
LOADED = "loaded"

_ARTIST_COLUMNS = ["artist_id", "artist_name"]


def audit_rating_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """`seq, status, line, user_id, artist_id, rating` for each `seq, line`."""
    return _with_status(
        parse_rating_lines(lines), _line_load_status(header), RATING_COLUMNS
    )


def audit_artist_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Return `seq, status, line, artist_id, artist_name` for each input `seq, line`.

    The latest valid line for each artist id is loaded, and earlier valid lines are marked as superseded.
    """
    audited = materialize(
        _with_status(
            parse_artist_lines(lines), _line_load_status(header), _ARTIST_COLUMNS
        )
    )
    latest = (
        audited.filter(has_status(LOADED))
        .groupBy("artist_id")
        .agg(F.max("seq").alias("seq"))
    )
    # Join on `seq` rather than `artist_id` to avoid skew from ids with many lines.
    flagged = audited.join(
        latest.select("seq", F.lit(True).alias("is_last")), "seq", "left"
    )
    status = F.when(has_status(LOADED) & F.isnull("is_last"), SUPERSEDED).otherwise(
        F.col("status")
    )
    return _with_status(flagged, status, _ARTIST_COLUMNS)


def _line_load_status(header: str | None) -> Column:
    return (
        F.when(is_header(header), HEADER)
        .when(has_status(CLEAN), LOADED)
        .otherwise(REJECTED)
    )


def _with_status(
    lines: DataFrame, status: Column, value_columns: list[str]
) -> DataFrame:
    return lines.withColumn("status", status).select(
        "seq",
        "status",
        F.when(has_status(REJECTED), F.col("line")).alias("line"),
        *(
            F.when(has_status(LOADED), F.col(name)).alias(name)
            for name in value_columns
        ),
    )
