"""Reviewer reports built from the curated current tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    struct,
)

from reviewloom.functions.measures import ratio
from reviewloom.functions.times import months_apart, utc_day, utc_month
from reviewloom.marts.current import with_product_attributes
from reviewloom.operators.joins import repeated_join
from reviewloom.sources.scratch import materialize, materialize_with_metrics


def reviewer_profiles(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each reviewer's activity, average rating, helpful votes and favourite category."""
    user_reviews = reviews.dropna(subset="user_id")
    activity = user_reviews.groupBy("user_id").agg(
        count("*").alias("reviews"),
        count_if("verified").alias("verified_reviews"),
        count_distinct("parent_asin").alias("products"),
        avg("rating").alias("avg_rating"),
        F.sum("helpful_vote").alias("helpful_votes"),
        F.min("reviewed_at").alias("first_review_at"),
        F.max("reviewed_at").alias("last_review_at"),
    )
    return activity.join(_longest_review_gaps(user_reviews), "user_id", "left").join(
        _favourite_categories(products, user_reviews), "user_id", "left"
    )


def _longest_review_gaps(reviews: DataFrame) -> DataFrame:
    days = (
        reviews.select("user_id", utc_day("reviewed_at").alias("day"))
        .dropna()
        .distinct()
    )
    previous_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    gaps = days.withColumn("pause", datediff("day", previous_day))
    return gaps.groupBy("user_id").agg(F.max("pause").alias("longest_pause_days"))


def _favourite_categories(products: DataFrame, reviews: DataFrame) -> DataFrame:
    categorised = with_product_attributes(
        reviews.select("user_id", "parent_asin"), products, "main_category"
    )
    counts = (
        categorised.dropna(subset="main_category")
        .groupBy("user_id", "main_category")
        .count()
    )
    favourite = F.min(struct((-col("count")).alias("rank"), "main_category"))[
        "main_category"
    ]
    return counts.groupBy("user_id").agg(favourite.alias("favourite_category"))


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by first review month."""
    months = (
        reviews.select("user_id", utc_month("reviewed_at").alias("month"))
        .dropna()
        .distinct()
    )
    activity = (
        months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month", months_apart("month", "cohort_month").alias("months_since")
        )
        .agg(count("*").alias("active_reviewers"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    size = F.max("active_reviewers").over(Window.partitionBy("cohort_month"))
    return activity.withColumns(
        {"cohort_size": size, "retention": col("active_reviewers") / size}
    )


def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, damping: int = 5
) -> DataFrame:
    """Return product ratings adjusted for reviewer bias.

    A rating is modelled as the global mean plus a product bias plus a user bias (Koren, 2009).
    The biases are fitted by alternating least squares, each regularized as if it had `damping`
    additional ratings with zero residual.
    """
    pairs, metrics = materialize_with_metrics(
        reviews.dropna(subset=["user_id", "parent_asin", "rating"])
        .groupBy("user_id", "parent_asin")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("stars")),
        mean=ratio(F.sum("stars"), F.sum("ratings")),
    )
    global_mean = lit(metrics["mean"]).cast("double")
    residual = col("stars") - col("ratings") * (global_mean + col("offset"))
    bias = F.sum(residual) / (F.sum("ratings") + damping)

    def fit_biases(df: DataFrame, key: str) -> DataFrame:
        """Fit a bias per `key`, holding the other side's biases (the `offset` column) fixed."""
        return df.groupBy(key).agg(bias.alias("offset"))

    product_biases = fit_biases(pairs.withColumn("offset", lit(0.0)), "parent_asin")
    with (
        repeated_join(pairs, ["parent_asin"]) as join_on_product,
        repeated_join(pairs, ["user_id"]) as join_on_user,
    ):
        for _ in range(iterations - 1):
            user_biases = fit_biases(join_on_product(product_biases), "user_id")
            product_biases = materialize(
                fit_biases(join_on_user(user_biases), "parent_asin")
            )
    unadjusted = pairs.groupBy("parent_asin").agg(
        F.sum("ratings").alias("ratings"),
        ratio(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
    )
    adjusted = (global_mean + col("offset")).alias("adjusted_rating")
    return unadjusted.join(product_biases, "parent_asin").select(
        *unadjusted.columns, adjusted
    )
