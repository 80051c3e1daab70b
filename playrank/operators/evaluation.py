"""Model evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.operators.ratings import PAIR_KEYS
from playrank.plans.ordering import number_rows


def split_holdout(ratings: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and holdout sets.

    All rows of a user-artist pair are held out when the sum of its ids is a multiple of `folds`.
    """
    # Take the modulo of each id first, because their sum could overflow.
    is_holdout = (F.col("user_id") % folds + F.col("artist_id") % folds) % folds == 0
    return ratings.filter(~is_holdout), ratings.filter(is_holdout)


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def count_hits_per_user(
    liked_pairs: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Compute each user's hit count, recall and best hit rank. `liked_pairs` must be distinct."""
    return (
        liked_pairs.join(recommendations, PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_liked"),
            F.count("rank").alias("n_hits"),
            (F.count("rank") / F.count("*")).alias("recall"),
            F.min("rank").alias("first_hit_rank"),
        )
    )


def compute_like_auc(scored: DataFrame) -> float | None:
    """Compute the ROC AUC of likes versus dislikes, counting ties as half. Return None if either class is missing.

    Uses the Mann-Whitney statistic, which ranks by `score` instead of comparing pairs. `seq` must be unique.
    """
    ranked = number_rows(
        scored.select("score", "seq", "liked").dropna(), ["score", "seq"], "place"
    )
    per_score = ranked.groupBy("score").agg(
        F.avg("place").alias("place"),
        F.count_if("liked").alias("likes"),
        F.count("*").alias("n"),
    )
    like_rank_sum, n_likes, n = per_score.agg(
        F.sum(F.col("place") * F.col("likes")), F.sum("likes"), F.sum("n")
    ).first()
    if not n_likes or n_likes == n:
        return None
    return (like_rank_sum - n_likes * (n_likes + 1) / 2) / (n_likes * (n - n_likes))
