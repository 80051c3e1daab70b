"""Artist catalog operations: deduplication, upserts and name-to-id lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.text import loose_name, non_empty
from playrank.plans.joins import lookup_join


def dedupe_artists(artists: DataFrame) -> DataFrame:
    """Deduplicate by `artist_id`, keeping the name with the highest `seq` and the row count as `n_lines`."""
    return artists.groupBy("artist_id").agg(
        F.max_by("artist_name", "seq").alias("artist_name"),
        F.count("*").alias("n_lines"),
    )


def upsert_artists(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert artist names into the catalog, adding each row's `old_name` and the `action` taken."""
    existing = catalog.select(
        "artist_id",
        F.col("artist_name").alias("old_name"),
        F.lit(True).alias("was_listed"),
    )
    new_name = F.col("artist_name")
    action = (
        F.when(F.col("was_listed").isNull(), "inserted")
        .when(new_name.isNotNull() & ~new_name.eqNullSafe(F.col("old_name")), "updated")
        .otherwise("unchanged")
    )
    return existing.join(updates, "artist_id", "full").select(
        "artist_id",
        F.coalesce(new_name, "old_name").alias("artist_name"),
        "old_name",
        action.alias("action"),
    )


def build_name_lookup(catalog: DataFrame) -> DataFrame:
    """Map each non-null `artist_name` to the lowest `artist_id` with that name."""
    named_artists = catalog.filter(F.col("artist_name").isNotNull())
    return named_artists.groupBy("artist_name").agg(
        F.min("artist_id").alias("artist_id")
    )


def build_normalized_name_lookup(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extend `build_name_lookup` with the `names` that match only after normalization, flagged as `recovered`."""
    exact = build_name_lookup(catalog)
    unmatched = (
        names.select("artist_name")
        .dropna()
        .distinct()
        .join(exact, "artist_name", "left_anti")
    )
    recovered = (
        match_normalized_names(unmatched, catalog)
        .filter(F.col("n_matches") > 0)
        .select(exact.columns)
    )
    return exact.withColumn("recovered", F.lit(False)).unionByName(
        recovered.withColumn("recovered", F.lit(True))
    )


def match_normalized_names(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `n_matches` and the lowest matching `artist_id`, ignoring differences in case, accents and spacing."""
    normalized_name = non_empty(loose_name(F.col("artist_name"))).alias("loose")
    name_lookup = (
        catalog.select("artist_id", normalized_name)
        .groupBy("loose")
        .agg(F.count("*").alias("n_matches"), F.min("artist_id").alias("artist_id"))
    )
    return lookup_join(
        names.select("*", normalized_name), name_lookup, "loose", "left"
    ).select(
        *names.columns,
        F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
        "artist_id"
    )
