"""Jobs that convert raw play counts and rating files into the ratings that the recommender loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.functions.csv_text import format_record
from playrank.functions.text import hash_email
from playrank.operators.deliveries import (
    LOADED,
    REJECTED,
    audit_artist_lines,
    audit_rating_lines,
)
from playrank.operators.genres import PLACEHOLDER_GENRE
from playrank.operators.ids import build_id_dictionary, encode_ids, assign_new_ids
from playrank.operators.plays import Dictionaries, has_both_keys, scale_by_run_head
from playrank.operators.ratings import (
    RATING_COLUMNS,
    filter_invalid_ratings,
    filter_valid_ratings,
)
from playrank.plans.joins import lookup_join
from playrank.plans.staging import materialize, run_concurrently
from playrank.sources.dataset import Dataset, FileFormat
from playrank.sources.records import (
    CLEAN,
    MALFORMED,
    PLAY_FIELDS,
    fail_on_bad_rows,
    has_status,
    parse_play_lines,
    parse_rating_lines,
    split_play_lines,
)
from playrank.sources.store import IncrementalTable, Store

ID_DICTIONARY = IncrementalTable(
    "id_dictionary", "side string, source_key string, id long, is_new boolean", "id"
)


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    drop_empty_keys: bool = False,
    multi_line: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Convert the raw play log into the ratings file and the artist catalog that the recommender loads.

    User and artist ids are assigned in first-seen order, and each user's maximum play count is scaled to 10. Rows
    with an empty user key share one id, as do rows with an empty artist key, unless `drop_empty_keys` drops them.
    Writes `ratings.csv` and `artists.csv`, so `out_dir` can be the `data_dir` of the training jobs. Malformed lines in
    a raw log file go to `rejected_lines`; with `strict` they fail the job instead. With `multi_line`, quoted fields in
    `plays.csv` may contain line breaks.

    Returns `seq, user_id, artist_id, artist_name, rating` for each log row that can be rated, using the artist's
    last-seen name in the log.
    """
    data = Dataset(spark, data_dir, FileFormat(multi_line=multi_line), strict)
    log = data.play_log()
    if drop_empty_keys:
        log = log.filter(has_both_keys())
    dictionaries = Dictionaries.of(log)
    ratings = materialize(dictionaries.rate(log))
    tables = {
        "ratings.csv": ratings.select(RATING_COLUMNS),
        "artists.csv": dictionaries.catalog(),
    }
    Store(spark, out_dir).publish(tables | data.rejections())
    return ratings


def convert_play_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each line of the tab-separated export `plays.tsv` and convert the valid lines to CSV.

    Writes `plays.csv` with `seq` as the last column, so row order can be restored after a parallel write. Invalid
    lines are written unchanged to `quarantine`.

    Returns `seq, ok, user_key, artist_key, artist_name, plays, csv_line` for every line. `ok` is true if the line has
    four fields and its play count is an integer or empty.
    """
    parsed = materialize(parse_play_lines(Dataset(spark, data_dir).lines("plays.tsv")))
    Store(spark, out_dir).publish(
        {
            "plays.csv": parsed.filter("ok").select(*PLAY_FIELDS, "seq"),
            "quarantine": parsed.filter("NOT ok").select("seq", "line"),
        }
    )
    csv_line = F.when(F.col("ok"), format_record(*map(F.col, PLAY_FIELDS)))
    return parsed.select("seq", "ok", *PLAY_FIELDS, csv_line.alias("csv_line"))


def encode_play_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    multi_line: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Replace the play log's user and artist keys with dense integer ids in first-seen order.

    Writes `encoded_plays.csv` with `seq` as the last column. Raw log files are read as in `prepare_dataset`.

    Returns `seq, user_id, artist_id, artist_name, plays` for every log row.
    """
    data = Dataset(spark, data_dir, FileFormat(multi_line=multi_line), strict)
    log = data.play_log()
    dictionaries = run_concurrently(
        spark,
        lambda: build_id_dictionary(log, "user"),
        lambda: build_id_dictionary(log, "artist"),
    )
    fields = ["user_id", "artist_id", "artist_name", "plays"]
    encoded = materialize(encode_ids(log, *dictionaries).select("seq", *fields))
    Store(spark, out_dir).publish(
        {"encoded_plays.csv": encoded.select(*fields, "seq"), **data.rejections()}
    )
    return encoded


def scale_plays_by_run_head(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    multi_line: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Scale play counts to ratings, using the first row of each user's last run of consecutive rows as the baseline.

    The baseline is guaranteed to be the user's maximum only if the log is grouped and sorted; otherwise ratings may
    exceed 10. Writes `rated_plays.csv` with ratings rounded to two decimals and `seq` as the last column. Raw log
    files are read as in `prepare_dataset`.

    Returns `seq, user_key, artist_key, artist_name, baseline, rating` for every log row; the rating is null where
    it cannot be computed.
    """
    data = Dataset(spark, data_dir, FileFormat(multi_line=multi_line), strict)
    rated_plays = materialize(scale_by_run_head(data.play_log()))
    keys = ["user_key", "artist_key", "artist_name"]
    records = rated_plays.select(*keys, F.col("rating").cast("decimal(38,2)"), "seq")
    Store(spark, out_dir).publish({"rated_plays.csv": records, **data.rejections()})
    return rated_plays.select("seq", *keys, "baseline", "rating")


def extend_id_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign ids to new users and artists in a subsequent `plays.tsv` export, preserving existing ids.

    The first run initializes `id_dictionary` from the play log. Every run then appends only the keys missing from
    the stored table, flagged `is_new`, so re-ingesting the same export is idempotent.

    Returns `side, source_key, id, is_new` for every user key and artist key.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)

    def append_new_keys(log: DataFrame, is_new: bool) -> None:
        with store.commit():
            store.add(
                ID_DICTIONARY,
                assign_new_ids(log, store.read(ID_DICTIONARY)).withColumn(
                    "is_new", F.lit(is_new)
                ),
            )

    if ID_DICTIONARY.name not in store:
        append_new_keys(data.table("play_log"), is_new=False)
    export = split_play_lines(data.lines("plays.tsv")).dropna(subset="fields")
    append_new_keys(
        export.selectExpr("seq", "fields[0] AS user_key", "fields[1] AS artist_key"),
        is_new=True,
    )
    return store.read(ID_DICTIONARY)


def clean_ratings_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    header: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw `ratings.csv` into typed rows, dropping incomplete lines and quarantining malformed ones.

    Writes a clean `ratings.csv` and `quarantine`. With `strict`, a malformed line fails the job instead. A line that
    equals `header` is skipped.

    Returns `seq, user_id, artist_id, rating` for each clean line, including duplicates.
    """
    parsed = parse_rating_lines(Dataset(spark, data_dir).lines("ratings.csv", header))
    parsed = materialize(
        parsed.withColumn("line", F.when(has_status(MALFORMED), F.col("line")))
    )
    clean = parsed.filter(has_status(CLEAN))
    malformed = parsed.filter(has_status(MALFORMED)).select("seq", "line")
    if strict:
        fail_on_bad_rows(malformed, "ratings.csv has malformed lines")
    Store(spark, out_dir).publish(
        {"ratings.csv": clean.select(RATING_COLUMNS), "quarantine": malformed}
    )
    return clean.select("seq", *RATING_COLUMNS)


def load_delivered_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ratings_header: str | None = "user,artist,rating",
    artists_header: str | None = "artist,name",
    strict: bool = False,
) -> DataFrame:
    """Load the raw `ratings.csv` and `artists.csv` as one dataset for the recommender, with a status for every line.

    Publishes the tables `ratings` and `artists` together, the rejected lines unchanged in `quarantine`, and the number
    of lines per file and status in `line_counts`. With `strict`, a rejected line fails the job; a header never does.

    Returns `seq, file_name, status, user_id, artist_id, artist_name, rating` for every line. The status is 'header',
    'rejected', 'superseded' (by a later line with the same artist id) or 'loaded'. Only loaded lines have values.
    """
    data = Dataset(spark, data_dir)
    ratings, artists = run_concurrently(
        spark,
        lambda: materialize(
            audit_rating_lines(data.lines("ratings.csv"), ratings_header)
        ),
        lambda: materialize(
            audit_artist_lines(data.lines("artists.csv"), artists_header)
        ),
    )
    loaded = ratings.filter(has_status(LOADED))
    catalog = artists.filter(has_status(LOADED)).select("artist_id", "artist_name")

    def union_with_artists(rating_lines: DataFrame) -> DataFrame:
        artist_lines = artists.withColumn("file_name", F.lit("artists.csv"))
        return artist_lines.unionByName(
            rating_lines.withColumn("file_name", F.lit("ratings.csv")), True
        )

    rejected = (
        union_with_artists(ratings)
        .filter(has_status(REJECTED))
        .select("file_name", "seq", "line")
    )
    if strict:
        fail_on_bad_rows(rejected, "the delivery has lines that cannot be loaded")
    counts = (
        union_with_artists(ratings)
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("n_lines"))
    )
    tables = {
        "ratings": loaded.select(RATING_COLUMNS),
        "artists": catalog,
        "quarantine": rejected,
        "line_counts": counts,
    }
    Store(spark, out_dir).publish(tables)

    enriched = lookup_join(loaded, catalog, "artist_id", "left")
    lines = union_with_artists(
        enriched.unionByName(
            ratings.filter(~has_status(LOADED)), allowMissingColumns=True
        )
    )
    return lines.select(
        "seq", "file_name", "status", "user_id", "artist_id", "artist_name", "rating"
    )


def tag_ratings_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ratings with a placeholder genre column.

    Writes valid rows to `tagged_ratings.csv`, and rows with a missing or non-finite value to `quarantine`.

    Returns `user_id, artist_id, rating, genre` for each valid row.
    """
    ratings = Dataset(spark, data_dir).ratings()
    tagged = filter_valid_ratings(ratings).withColumn("genre", F.lit(PLACEHOLDER_GENRE))
    Store(spark, out_dir).publish(
        {"tagged_ratings.csv": tagged, "quarantine": filter_invalid_ratings(ratings)}
    )
    return tagged


def hash_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each line of `emails.txt` into the user key that the play log uses.

    Returns `seq, user_key` for every line. Lines are not normalized, so hashes are case- and whitespace-sensitive.
    """
    return (
        Dataset(spark, data_dir)
        .lines("emails.txt")
        .select("seq", hash_email(F.col("line")).alias("user_key"))
    )
