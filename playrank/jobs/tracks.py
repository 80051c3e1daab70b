"""Jobs that process stored API responses from the music service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.defaults import MIN_RATINGS, PLAYER_URL
from playrank.operators.ratings import get_eligible_artists, filter_valid_ratings
from playrank.operators.tracks import (
    flatten_lookups,
    next_lookups,
    parse_lookups,
    resolve_tracks,
)
from playrank.sources.dataset import Dataset
from playrank.sources.store import Store


def flatten_lookup_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the stored JSON responses into rows of search hits, top tracks, albums and album tracks.

    Responses that are malformed or missing the expected array are written to `quarantine`.

    Returns `reply_id, list_pos, endpoint, lookup_key, entry_id`, one row per array element in each response.
    """
    parsed = parse_lookups(
        Dataset(spark, data_dir).table("lookup_replies", spread=True)
    )
    Store(spark, out_dir).publish(
        {"quarantine": parsed.dropna(subset="problem").drop("entries")}
    )
    return flatten_lookups(parsed)


def resolve_artist_tracks(
    spark: SparkSession, data_dir: str, *, url_prefix: str = PLAYER_URL
) -> DataFrame:
    """Resolve each searched artist name to a playable track and its embedded player URL.

    Returns `artist_name, service_artist_id, track_id, via, url`. The track is the first hit's first top track,
    falling back to the first track of its first album, or null if neither exists.
    """
    return resolve_tracks(
        Dataset(spark, data_dir).table("lookup_replies", spread=True), url_prefix
    )


def lookups_to_fetch(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """List the next music service API calls needed to resolve a track for every eligible artist.

    Calls are deduplicated. Each includes the number of artists that depend on it and their total rating count, so
    the most popular can be fetched first.

    Returns `endpoint, lookup_key, n_artists, n_ratings`.
    """
    data = Dataset(spark, data_dir)
    artists = data.artists().join(
        get_eligible_artists(filter_valid_ratings(data.ratings()), min_ratings),
        "artist_id",
    )
    return (
        next_lookups(artists, data.table("lookup_replies", spread=True))
        .groupBy("endpoint", "lookup_key")
        .agg(F.count("*").alias("n_artists"), F.sum("n_ratings").alias("n_ratings"))
    )
