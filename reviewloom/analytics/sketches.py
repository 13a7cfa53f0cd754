"""Approximate aggregations using bounded-size sketches that are merged before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from reviewloom.analytics.trends import day_ordered_window
from reviewloom.functions.measures import sentiment
from reviewloom.functions.text import phrases, words
from reviewloom.functions.times import utc_day
from reviewloom.marts.current import with_product_attributes
from reviewloom.marts.staging import clean_text_column, stage_products, stage_reviews
from reviewloom.operators.sizing import repartition_if_small

PERCENTILES = (25, 50, 75, 90, 99)

# 2**14 registers: a standard error of 0.8% in at most 16 KiB, and far less for small sets.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# The count error is at most 3.5 / 16,384 of the total, where 16,384 is the sketch's map size.
_TRACKED_PHRASES = 10_000
# Number of intermediate groups for merging per-task phrase sketches before the final merge.
_MERGE_GROUPS = 256


def estimate_seller_reviewers(products: DataFrame, all_reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per current seller, with review row and reviewed product counts.

    Covers all loads. Reviewer sketches are built per product before the join, so the product count
    is exact.
    """
    product_sketches = (
        all_reviews.select(
            clean_text_column("parent_asin"), clean_text_column("user_id")
        )
        .groupBy("parent_asin")
        .agg(count("*").alias("rows"), _accounts_sketch())
    )
    return (
        product_sketches.join(
            products.select("parent_asin", "seller"), "parent_asin", "left"
        )
        .groupBy("seller")
        .agg(
            F.sum("rows").alias("review_rows"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("approx_reviewers"),
            count("parent_asin").alias("approx_products"),
        )
    )


def build_daily_reviewer_sketches(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the review count and an HLL sketch of reviewers (`accounts`) per category and day."""
    user_reviews = reviews.dropna(subset=["user_id", "reviewed_at"]).select(
        "parent_asin", "user_id", utc_day("reviewed_at").alias("review_day")
    )
    grouped = with_product_attributes(user_reviews, products, "main_category").groupBy(
        "main_category", "review_day"
    )
    return grouped.agg(count("*").alias("reviews"), _accounts_sketch())


def estimate_rolling_reviewers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, 30-day and cumulative distinct reviewers per category from daily sketches."""

    def estimate_reviewers_since(start: int) -> Column:
        window = day_ordered_window("main_category").rangeBetween(
            start, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("accounts").over(window))

    return daily_sketches.withColumns(
        {
            "approx_day": hll_sketch_estimate("accounts"),
            "approx_30_days": estimate_reviewers_since(-29),
            "approx_to_date": estimate_reviewers_since(Window.unboundedPreceding),
        }
    ).drop("accounts")


def quantiles_per_load(all_reviews: DataFrame, meta_data: DataFrame) -> DataFrame:
    """Estimate the `PERCENTILES` of review length, helpful votes and price for each load."""
    review_values = stage_reviews(all_reviews, "run_date").select(
        "run_date", length("text").alias("text_length"), "helpful_vote"
    )
    price_values = stage_products(meta_data, "run_date").select("run_date", "price")
    return _quantiles(review_values).union(_quantiles(price_values))


def _quantiles(df: DataFrame) -> DataFrame:
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        col("value").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    summaries = (
        df.unpivot("run_date", None, "measure", "value")
        .dropna()
        .groupBy("run_date", "measure")
        .agg(count("*").alias("value_count"), quantiles.alias("found"))
    )
    by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), "found"))
    return summaries.select(
        "*", by_percentile.alias("percentile", "approx_value")
    ).select("run_date", "measure", "percentile", "value_count", "approx_value")


def frequent_phrases(reviews: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find bigrams with an estimated relative frequency of at least `min_share` per sentiment.

    A single pass builds a frequent-items sketch per task. Only sketches are shuffled, not phrases.
    """
    texts = reviews.select(sentiment(col("rating")).alias("sentiment"), "text").dropna()
    max_tracked = lit(_TRACKED_PHRASES)
    partial_sketches = (
        repartition_if_small(texts)
        .select(
            "sentiment",
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
            words("text").alias("words"),
        )
        .withColumn("phrase", explode(phrases(col("words"))))
        .groupBy("sentiment", "merge_group")
        .agg(
            count("*").alias("phrases"),
            call_function("approx_top_k_accumulate", col("phrase"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("sentiment").agg(
        F.sum("phrases").alias("total_phrases"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    return merged_sketches.select(
        "sentiment", inline(estimates).alias("phrase", "approx_count"), "total_phrases"
    ).filter(col("approx_count") >= min_share * col("total_phrases"))


def _accounts_sketch() -> Column:
    return hll_sketch_agg("user_id", _HLL_PRECISION).alias("accounts")
