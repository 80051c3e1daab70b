"""Assign dense integer ids to the play log's string keys, in order of first appearance.

Keys are matched exactly. Null and the empty string are treated as the same key, which gets an id like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.functions.text import null_to_empty
from playrank.plans.joins import is_broadcastable, packed_lookup_join
from playrank.plans.ordering import number_rows

SIDES = ("user", "artist")


def build_id_dictionary(log: DataFrame, side: str, *extra_aggs: Column) -> DataFrame:
    """Map each user's or artist's `<side>_key` to a `<side>_id`, with any extra aggregates of its rows."""
    key = null_to_empty(F.col(f"{side}_key")).alias(f"{side}_key")
    first_seen = log.groupBy(key).agg(F.min("seq").alias("first_seq"), *extra_aggs)
    return number_rows(first_seen, ["first_seq"], f"{side}_id", start=0).drop(
        "first_seq"
    )


def encode_ids(log: DataFrame, users: DataFrame, artists: DataFrame) -> DataFrame:
    """Replace the user and artist keys in each log row with the other columns of their dictionaries.

    A broadcastable artist dictionary is joined first, which keeps artist keys out of any shuffle. Otherwise it is
    joined last, which avoids shuffling the artist names that it adds to the log.
    """
    keyed = log.withColumns(
        {f"{side}_key": null_to_empty(F.col(f"{side}_key")) for side in SIDES}
    )
    encoded = keyed
    lookups = [(users, "user_key"), (artists, "artist_key")]
    for dictionary, join_key in (
        reversed(lookups) if is_broadcastable(artists) else lookups
    ):
        encoded = packed_lookup_join(encoded, dictionary, join_key, source=keyed).drop(
            join_key
        )
    return encoded


def assign_new_ids(log: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Assign ids to keys missing from `existing_ids`, continuing after each side's highest id.

    Both `existing_ids` and the result have the columns `side, source_key, id`.
    """
    key_structs = F.array(
        *(
            F.struct(
                F.lit(side).alias("side"),
                null_to_empty(F.col(f"{side}_key")).alias("source_key"),
            )
            for side in SIDES
        )
    )
    first_seen = (
        log.select("seq", F.inline(key_structs))
        .groupBy("side", "source_key")
        .agg(F.min("seq").alias("seq"))
    )
    new_keys = first_seen.join(existing_ids, ["side", "source_key"], "left_anti")
    next_ids = existing_ids.groupBy("side").agg((F.max("id") + 1).alias("next_id"))
    return (
        number_rows(new_keys, ["seq"], "place", start=0, within=["side"])
        .join(F.broadcast(next_ids), "side", "left")
        .select(
            "side",
            "source_key",
            (F.col("place") + F.coalesce("next_id", F.lit(0))).alias("id"),
        )
    )
