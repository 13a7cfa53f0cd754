"""The composite key used to identify and deduplicate reviews, as the feed has no review ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last

from reviewloom.marts.staging import clean_text_column, stage_reviews
from reviewloom.operators.ranking import top_k

REVIEW_KEY = ["user_id", "parent_asin", "timestamp_ms"]


def filter_keyed_reviews(reviews: DataFrame) -> DataFrame:
    """Stage the rows that have a complete `REVIEW_KEY`, keeping their `run_date`."""
    keyed_reviews = reviews.filter(_has_review_key())
    staged = stage_reviews(
        keyed_reviews, clean_text_column("user_id"), "timestamp_ms", "run_date"
    )
    return staged.select(*REVIEW_KEY, "run_date", "rating", "helpful_vote", "text")


def deduplicate_reviews(keyed_reviews: DataFrame) -> DataFrame:
    """Keep the latest row per `REVIEW_KEY`, breaking ties by most votes, then highest rating.

    Expects the output of `filter_keyed_reviews`.
    """
    order_by = [
        desc("run_date"),
        desc("helpful_vote"),
        desc_nulls_last("rating"),
        asc_nulls_last("text"),
    ]
    return top_k(keyed_reviews, REVIEW_KEY, order_by, k=1).drop("position")


def unidentified(reviews: DataFrame) -> DataFrame:
    """Return the rows with an incomplete `REVIEW_KEY`, unmodified."""
    return reviews.filter(~_has_review_key())


def _has_review_key() -> Column:
    return (
        clean_text_column("user_id").isNotNull()
        & clean_text_column("parent_asin").isNotNull()
        & col("timestamp_ms").isNotNull()
    )
