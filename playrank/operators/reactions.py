"""Convert likes and dislikes from the player to ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.defaults import DISLIKE_RATING, LIKE_RATING
from playrank.operators.catalog import build_normalized_name_lookup, build_name_lookup
from playrank.operators.ratings import PAIR_KEYS
from playrank.plans.joins import salted_lookup_join
from playrank.plans.staging import materialize

ACCEPTED = "accepted"


def is_login() -> Column:
    """Return whether a request is a login."""
    return F.col("kind") == "start"


def is_reaction() -> Column:
    """Return whether a request is a reaction to an artist."""
    return F.col("kind") == "react"


def reaction_to_rating(liked: Column) -> Column:
    """Map a like or dislike to its rating, or to null if `liked` is null."""
    return F.when(liked, LIKE_RATING).when(~liked, DISLIKE_RATING)


def resolve_reactions(
    reactions: DataFrame, catalog: DataFrame, normalize_names: bool = False
) -> DataFrame:
    """Add `artist_id`, `recovered`, `rating` and `status` to each reaction. Duplicate requests are kept.

    With `normalize_names`, an unknown name is `recovered` if it differs only in case, accents or surrounding spaces.
    """
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("artist_id").isNull(), "unknown_artist")
        .when(F.col("liked").isNull(), "no_verdict")
        .otherwise(ACCEPTED)
    )
    reaction_events = reactions.filter(is_reaction())
    if normalize_names:
        name_lookup = materialize(
            build_normalized_name_lookup(reaction_events, catalog)
        )
    else:
        name_lookup = build_name_lookup(catalog).withColumn("recovered", F.lit(False))
    resolved = salted_lookup_join(reaction_events, name_lookup, "artist_name", "left")
    return resolved.withColumns(
        {"rating": reaction_to_rating(F.col("liked")), "status": status}
    )


def get_accepted_reactions(reactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """`seq, ts, user_id, artist_id, liked, rating`, once per verdict that has a user and a known artist."""
    valid_reactions = reactions.filter(
        is_reaction() & F.col("user_id").isNotNull() & F.col("liked").isNotNull()
    )
    return (
        salted_lookup_join(valid_reactions, build_name_lookup(catalog), "artist_name")
        .select("seq", "ts", *PAIR_KEYS, "liked")
        .dropDuplicates(["seq"])
        .withColumn("rating", reaction_to_rating(F.col("liked")))
    )


def get_latest_feedback(feedback: DataFrame) -> DataFrame:
    """Return the latest `rating` and `seq`, and the total `n_reactions`, per user and artist.

    The input may be individual reactions or earlier results of this function, in any order, so it also serves as the
    upsert: a late-arriving reaction is counted but never overwrites a newer rating.
    """
    weight = F.col("n_reactions") if "n_reactions" in feedback.columns else F.lit(1)
    return feedback.groupBy(PAIR_KEYS).agg(
        F.max_by("rating", "seq").alias("rating"),
        F.max("seq").alias("seq"),
        F.sum(weight).alias("n_reactions"),
    )


def recovery_report(feedback: DataFrame) -> DataFrame:
    """Return the latest `rating` and `seq`, `n_recovered`, and the name recovery `action` per user and artist."""
    n_recovered = F.count_if("recovered")
    action = F.when(n_recovered == F.count("*"), "inserted").when(
        F.max_by("recovered", "seq"), "updated"
    )
    return feedback.groupBy(PAIR_KEYS).agg(
        F.max_by("rating", "seq").alias("rating"),
        F.max("seq").alias("seq"),
        n_recovered.alias("n_recovered"),
        action.otherwise("unchanged").alias("action"),
    )


def reaction_counts() -> list[Column]:
    """Return the aggregate expressions for `n_likes` and `n_dislikes`."""
    return [
        F.count_if(F.col("liked")).alias("n_likes"),
        F.count_if(~F.col("liked")).alias("n_dislikes"),
    ]
