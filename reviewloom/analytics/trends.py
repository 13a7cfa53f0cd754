"""Time-series reports on reviews, built from the curated current tables.

Reviews are aggregated by day or month before any window function runs, so the date range bounds
the size of every window partition.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from reviewloom.functions.measures import ratio
from reviewloom.functions.times import utc_day, utc_month
from reviewloom.marts.current import with_product_attributes
from reviewloom.operators.joins import salted_join
from reviewloom.operators.ranking import running_totals
from reviewloom.sources.scratch import materialize

SUMMARY_WINDOW_DAYS = 30


def day_ordered_window(key: str) -> WindowSpec:
    """Partition by `key` and order by `review_day` as epoch days, so range frames count days."""
    return Window.partitionBy(key).orderBy(unix_date("review_day"))


def monthly_trend(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute monthly reviews, reviewers, rating and growth per category, with gaps filled."""
    dated_reviews = reviews.dropna(subset="reviewed_at").select(
        "parent_asin",
        "user_id",
        "rating",
        utc_month("reviewed_at").alias("active_month"),
    )
    grouped = with_product_attributes(dated_reviews, products, "main_category").groupBy(
        "main_category", "active_month"
    )
    monthly_stats = grouped.agg(
        count("*").alias("reviews"),
        count_distinct("user_id").alias("reviewers"),
        avg("rating").alias("avg_rating"),
    )
    category_window = Window.partitionBy("main_category")
    gap_end = add_months(
        lead("active_month").over(category_window.orderBy("active_month")), -1
    )
    month_range = sequence("active_month", "until", expr("INTERVAL 1 MONTH"))
    is_active = col("review_month") == col("active_month")
    gap_filled = (
        monthly_stats.withColumn("until", coalesce(gap_end, "active_month"))
        .withColumn("review_month", explode(month_range))
        .select(
            "main_category",
            "review_month",
            *(
                when(is_active, col(c)).otherwise(0).alias(c)
                for c in ("reviews", "reviewers")
            ),
            when(is_active, col("avg_rating")).alias("avg_rating"),
        )
    )
    month_window = category_window.orderBy("review_month")
    return gap_filled.withColumns(
        {
            "month_ratio": ratio("reviews", lag("reviews", 1).over(month_window)),
            "year_ratio": ratio("reviews", lag("reviews", 12).over(month_window)),
        }
    )


def window_summary(
    products: DataFrame, reviews: DataFrame, days: int = SUMMARY_WINDOW_DAYS
) -> DataFrame:
    """Rank products by review count gain in the `days` before the load versus the prior period."""
    age_days = datediff("run_date", utc_day("reviewed_at"))
    is_recent = age_days.between(1, days)
    is_previous = age_days.between(days + 1, 2 * days)
    summary = materialize(
        reviews.dropna(subset="parent_asin")
        .groupBy("parent_asin")
        .agg(
            count_if(is_recent).alias("reviews"),
            count_if(is_previous).alias("previous_reviews"),
            avg(when(is_recent, col("rating"))).alias("avg_rating"),
            avg(when(is_previous, col("rating"))).alias("previous_avg_rating"),
            count("*").alias("all_time_reviews"),
        )
        .filter(col("reviews") + col("previous_reviews") > 0)
    )
    gains = summary.withColumn("gain", col("reviews") - col("previous_reviews"))
    # Products with equal gains share a rank, so only the distinct gains are sorted.
    tie_count = col("count")
    ranked = running_totals(
        gains.groupBy("gain").count(), [], [desc("gain")], {"products": tie_count}
    )
    ranks = ranked.select(
        "gain", (col("products_so_far") - tie_count + 1).alias("trend_rank")
    )
    return (
        salted_join(gains, ranks, ["gain"])
        .join(products.select("parent_asin", "title"), "parent_asin", "left")
        .select("parent_asin", "title", *summary.columns[1:], "trend_rank")
    )


def rating_timeline(reviews: DataFrame) -> DataFrame:
    """Compute each product's cumulative and 30-day moving average rating on days with ratings."""
    daily_stats = (
        reviews.dropna(subset=["parent_asin", "reviewed_at", "rating"])
        .groupBy("parent_asin", utc_day("reviewed_at").alias("review_day"))
        .agg(count("*").alias("day_ratings"), F.sum("rating").alias("stars"))
    )
    measures = {}
    for suffix, start in {"to_date": Window.unboundedPreceding, "30_days": -29}.items():
        window = day_ordered_window("parent_asin").rangeBetween(
            start, Window.currentRow
        )
        rating_count = F.sum("day_ratings").over(window)
        measures[f"ratings_{suffix}"] = rating_count
        measures[f"avg_{suffix}"] = F.sum("stars").over(window) / rating_count
    return daily_stats.withColumns(measures).drop("stars")


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, baseline_days: int = 30
) -> DataFrame:
    """Find days when a product's review count reached `factor` times its trailing daily average."""
    daily_stats = (
        reviews.dropna(subset=["parent_asin", "reviewed_at"])
        .groupBy("parent_asin", utc_day("reviewed_at").alias("review_day"))
        .agg(
            count("*").alias("reviews"),
            count_distinct("user_id").alias("reviewers"),
            count_if(~col("verified")).alias("unverified_reviews"),
            avg("rating").alias("avg_rating"),
        )
    )
    baseline_window = day_ordered_window("parent_asin").rangeBetween(-baseline_days, -1)
    review_count = col("reviews")
    prior_count = col("prior_reviews")
    return daily_stats.select(
        "parent_asin",
        "review_day",
        review_count,
        coalesce(F.sum(review_count).over(baseline_window), lit(0)).alias(
            "prior_reviews"
        ),
        "reviewers",
        "unverified_reviews",
        "avg_rating",
    ).filter(
        (review_count >= min_reviews)
        & (review_count * baseline_days >= prior_count * factor)
    )
