"""Parse and format per-user feedback logs: text with one `artist_id,rating` line per event, oldest first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.functions.json_text import json_list, json_row
from playrank.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, finite_or_null
from playrank.functions.text import strip
from playrank.plans.ordering import number_rows
from playrank.plans.staging import with_columns_evaluated_once

# Log files are named <prefix><user_id><suffix>.
FILE_PREFIX = "user_"
FILE_SUFFIX = "_new_ratings.file"

_LINE_PATTERN = rf"\A\s*+{INTEGER_PATTERN}\s*+,\s*+{DECIMAL_PATTERN}\s*+(?:,|\z)"


def get_latest_posts(posts: DataFrame, key: str = "user_id") -> DataFrame:
    """Return `post_id` and `body` of the latest non-empty post per user or file, since each post resends the whole log.

    Also supports streaming DataFrames, where Spark keeps one post per key in state.
    """
    latest_post = F.max(F.struct("post_id", "body")).alias("post")
    return (
        posts.filter(F.col("body") != "")
        .groupBy(key)
        .agg(latest_post)
        .select(key, "post.*")
    )


def split_bodies(posts: DataFrame) -> DataFrame:
    """Explode each `body` into one row per `line`, with a 1-based `line_no`."""
    other_columns = [column for column in posts.columns if column != "body"]
    lines = posts.select(
        *other_columns, F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", F.col("line_no") + 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `artist_id` and `rating` parsed from each `line`. Unparseable values are null."""
    return with_columns_evaluated_once(lines, _fields=_fields(F.col("line"))).select(
        *lines.columns, "_fields.*"
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have both an artist id and a rating."""
    return parsed.dropna(subset=["artist_id", "rating"]).drop("line")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, excluding empty lines such as the one after a trailing newline."""
    is_invalid = F.col("artist_id").isNull() | F.col("rating").isNull()
    return parsed.filter(is_invalid & (F.col("line") != "")).drop("artist_id", "rating")


def parse_latest_posts(posts: DataFrame) -> DataFrame:
    """Parse the lines of each user's latest post."""
    return parse_lines(split_bodies(get_latest_posts(posts)))


def parse_post_bodies(posts: DataFrame) -> DataFrame:
    """Parse each post's stripped body into arrays, so that post-level aggregates need no shuffle.

    `valid` is an array of `line_no, artist_id, rating` and `invalid` is an array of `line_no, line`.
    """

    def parse_line(line: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("line_no"),
            line.alias("line"),
            _fields(line).alias("fields"),
        )

    def is_valid(parsed: Column) -> Column:
        return parsed.fields.artist_id.isNotNull() & parsed.fields.rating.isNotNull()

    def flatten_fields(parsed: Column) -> Column:
        fields = (parsed.fields[name].alias(name) for name in ("artist_id", "rating"))
        return F.struct(parsed.line_no.alias("line_no"), *fields)

    stripped = posts.select(
        "post_id", "user_id", strip(F.col("body")).alias("body")
    ).filter(F.col("body") != "")
    return with_columns_evaluated_once(
        stripped, lines=F.transform(F.split("body", "\n"), parse_line)
    ).select(
        "post_id",
        "user_id",
        F.transform(F.filter("lines", is_valid), flatten_fields).alias("valid"),
        F.transform(
            F.filter("lines", lambda x: ~is_valid(x)), lambda x: x.dropFields("fields")
        ).alias("invalid"),
    )


def echo_posts(parsed: DataFrame) -> DataFrame:
    """Each parsed post's valid lines as `echo`, a JSON array of `[user_id, artist_id, rating]` in line order."""
    triples = F.transform(
        "valid", lambda line: json_row(F.col("user_id"), line.artist_id, line.rating)
    )
    return parsed.select("post_id", json_list(triples).alias("echo"))


def user_id_from_file_name(file_name: Column) -> Column:
    """Extract the user id from a log file name, or return null if the name does not match the pattern."""
    pattern = rf"\A\Q{FILE_PREFIX}\E([0-9]+)\Q{FILE_SUFFIX}\E\z"
    return F.regexp_extract(file_name, pattern, 1).try_cast("long")


def format_logs(feedback: DataFrame) -> DataFrame:
    """Format accepted feedback as per-user log lines: `user_id, line_no, file_name, line`."""
    numbered = number_rows(
        feedback.select("user_id", "seq", "artist_id", "rating"),
        ["seq"],
        "line_no",
        1,
        ["user_id"],
    )
    rating = F.regexp_replace(F.col("rating").cast("string"), r"\.0\z", "")
    return numbered.select(
        "user_id",
        "line_no",
        F.concat(
            F.lit(FILE_PREFIX), F.col("user_id").cast("string"), F.lit(FILE_SUFFIX)
        ).alias("file_name"),
        F.concat_ws(",", F.col("artist_id").cast("string"), rating).alias("line"),
    )


def _fields(line: Column) -> Column:
    """Parse a line's `artist_id` and `rating`. Failed casts are slow, so only lines matching the pattern are cast."""
    artist_id = F.substring_index(line, ",", 1).try_cast("long")
    rating = F.substring_index(F.substring_index(line, ",", 2), ",", -1).try_cast(
        "double"
    )
    return F.when(
        line.rlike(_LINE_PATTERN),
        F.struct(artist_id.alias("artist_id"), finite_or_null(rating).alias("rating")),
    )
