"""Rule-based scoring of potentially paid or fake reviews, with the signals behind each score.

There are no fake-review labels, so no model is trained. Each signal has a fixed weight, the
probability that it alone indicates a fake, and signals are combined as independent evidence
(noisy OR). The score prioritises the moderation queue; it is not a calibrated probability.
"""

from functools import partial
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    when,
    xxhash64,
)

from reviewloom.analytics.networks import find_coordinated_reviewers
from reviewloom.analytics.trends import review_bursts
from reviewloom.functions.cleaning import MAX_STARS, MIN_STARS
from reviewloom.functions.text import words
from reviewloom.functions.times import utc_day
from reviewloom.marts.current import with_product_attributes
from reviewloom.operators.sizing import repartition_if_small
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize

SIGNAL_WEIGHTS = {
    "acts_in_concert": 0.6,
    "during_burst": 0.35,
    "copied_text": 0.3,
    "rapid_series": 0.15,
    "one_seller_only": 0.15,
    "unverified": 0.15,
    "against_consensus": 0.1,
    "extreme_but_terse": 0.05,
}

# Shorter texts, such as "Love it", are often legitimate duplicates.
_MIN_COPIED_TEXT_WORDS = 10
_SHORT_REVIEW_WORDS = 3
_RAPID_PRODUCTS_PER_DAY = 5
_MIN_SINGLE_SELLER_PRODUCTS = 3
_RATING_DEVIATION_THRESHOLD = 2.5


def suspicion_scores(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each review with a `suspicion_score` from 0 to 1 and the signals it triggered."""
    output_cols = ["parent_asin", "user_id", "reviewed_at", "rating", "verified"]
    word_count = coalesce(array_size("words"), lit(0))
    tokenized = repartition_if_small(reviews.select(*output_cols, "text")).withColumn(
        "words", words("text")
    )
    features_df = tokenized.select(
        *output_cols,
        utc_day("reviewed_at").alias("review_day"),
        (word_count <= _SHORT_REVIEW_WORDS).alias("terse"),
        when(word_count >= _MIN_COPIED_TEXT_WORDS, xxhash64("words")).alias("wording"),
    )
    enriched = materialize(
        with_product_attributes(features_df, products, "seller", "average_rating")
    )

    is_extreme = col("rating").isin(MIN_STARS, MAX_STARS)
    rating_deviation = F.abs(col("rating") - col("average_rating"))
    flagged = enriched.withColumns(
        {
            "unverified": ~col("verified"),
            "against_consensus": is_extreme
            & (rating_deviation >= _RATING_DEVIATION_THRESHOLD),
            "extreme_but_terse": is_extreme & col("terse"),
        }
    )
    for signal_df in run_concurrently(
        enriched.sparkSession, partial(_flagged_keys, enriched), _GROUP_SIGNALS
    ):
        flagged = flagged.join(signal_df, signal_df.columns[:-1], "left")

    complements = [
        when(col(signal), 1 - weight).otherwise(1.0)
        for signal, weight in SIGNAL_WEIGHTS.items()
    ]
    score = (1 - prod(complements)).alias("suspicion_score")
    reasons = concat_ws(", ", *(when(col(signal), signal) for signal in SIGNAL_WEIGHTS))
    return flagged.select(*output_cols, score, reasons.alias("signs"))


def _flagged_keys(rows: DataFrame, sign: str) -> DataFrame:
    """Return the keys that trigger a signal, with its flag as the last column.

    The result is materialised so that Spark plans the join using its actual size.
    """
    return materialize(_GROUP_SIGNALS[sign](rows).withColumn(sign, lit(True)))


def _find_coordinated_accounts(rows: DataFrame) -> DataFrame:
    return (
        find_coordinated_reviewers(rows)
        .partner_counts()
        .select(col("item").alias("user_id"))
    )


def _find_single_seller_accounts(rows: DataFrame) -> DataFrame:
    return (
        rows.dropna(subset=["user_id", "seller"])
        .groupBy("user_id")
        .agg(
            count_distinct("parent_asin").alias("products"),
            (F.min("seller") == F.max("seller")).alias("one_seller"),
        )
        .filter(col("one_seller") & (col("products") >= _MIN_SINGLE_SELLER_PRODUCTS))
        .select("user_id")
    )


def _find_burst_days(rows: DataFrame) -> DataFrame:
    return review_bursts(rows).select("parent_asin", "review_day")


def _find_high_activity_days(rows: DataFrame) -> DataFrame:
    return _groups_with_min_distinct(
        rows, ["user_id", "review_day"], "parent_asin", _RAPID_PRODUCTS_PER_DAY
    )


def _find_duplicate_texts(rows: DataFrame) -> DataFrame:
    return _groups_with_min_distinct(rows, ["wording"], "user_id", 2)


def _groups_with_min_distinct(
    rows: DataFrame, group_cols: list[str], distinct_col: str, min_count: int
) -> DataFrame:
    counts = (
        rows.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(count_distinct(distinct_col).alias("values"))
    )
    return counts.filter(col("values") >= min_count).select(*group_cols)


# Signals computed across multiple reviews, mapped to the functions that find the flagged keys.
# Adjacent entries use different join keys: Spark does not split a skewed key between consecutive
# joins on that key.
_GROUP_SIGNALS = {
    "acts_in_concert": _find_coordinated_accounts,
    "during_burst": _find_burst_days,
    "one_seller_only": _find_single_seller_accounts,
    "copied_text": _find_duplicate_texts,
    "rapid_series": _find_high_activity_days,
}
