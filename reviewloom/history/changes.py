"""Change data capture (CDC) between consecutive snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, max_by, stack, struct, when

from reviewloom.functions.times import day_start_millis
from reviewloom.history.identity import REVIEW_KEY, filter_keyed_reviews
from reviewloom.marts.current import deduplicate_products
from reviewloom.marts.staging import stage_products
from reviewloom.operators.loads import load_calendar


def review_changes(reviews: DataFrame) -> DataFrame:
    """Return the reviews added, removed, rerated or revoted in each load since the previous one.

    Each row is the new side of its own load's comparison and the old side of the next, so all
    dates are compared in a single aggregation. An added review is flagged `late` if it was written
    before the previous load date.
    """
    date_pairs = stack(lit(2), "previous_date", "run_date", "run_date", "next_date")
    comparisons = load_calendar(reviews).select(
        "run_date", date_pairs.alias("old_date", "new_date")
    )
    joined = filter_keyed_reviews(reviews).join(comparisons.dropna(), "run_date")
    is_new = col("run_date") == col("new_date")
    snapshot_diff = joined.groupBy("old_date", "new_date", *REVIEW_KEY).agg(
        F.max(when(~is_new, col("rating"))).alias("old_rating"),
        F.max(when(is_new, col("rating"))).alias("new_rating"),
        F.max(when(~is_new, col("helpful_vote"))).alias("old_votes"),
        F.max(when(is_new, col("helpful_vote"))).alias("new_votes"),
    )
    # Staged votes are never null, so a null means the review is missing from that snapshot.
    is_added = col("old_votes").isNull()
    change_type = (
        when(is_added, "added")
        .when(col("new_votes").isNull(), "removed")
        .when(~col("old_rating").eqNullSafe(col("new_rating")), "rerated")
        .when(col("old_votes") != col("new_votes"), "revoted")
    )
    return snapshot_diff.select(
        col("new_date").alias("run_date"),
        *REVIEW_KEY,
        change_type.alias("change_type"),
        "old_rating",
        "new_rating",
        "old_votes",
        "new_votes",
        (is_added & (col("timestamp_ms") < day_start_millis(col("old_date")))).alias(
            "late"
        ),
    ).dropna(subset="change_type")


def product_history(meta_data: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's title, seller and price.

    Consecutive loads with equal values form one version. `valid_to` is the next load date
    (exclusive), so periods never overlap. A product's absence from a load closes its version even
    if it reappears with the same values.
    """
    tracked_cols = ["title", "seller", "price"]
    staged = stage_products(meta_data, "run_date").select(
        "run_date", "parent_asin", *tracked_cols
    )
    snapshots = deduplicate_products(staged, "run_date").join(
        load_calendar(meta_data), "run_date"
    )

    # After deduplication a product has one row per load, regardless of its number of listings.
    product_window = Window.partitionBy("parent_asin").orderBy("run_date")
    expected_next = struct(col("next_date").alias("run_date"), *tracked_cols)
    is_new_version = (
        ~lag(expected_next)
        .over(product_window)
        .eqNullSafe(struct("run_date", *tracked_cols))
    )
    versions = snapshots.withColumn("starts", is_new_version).withColumn(
        "version", count_if("starts").over(product_window).cast("int")
    )
    periods = versions.groupBy("parent_asin", "version", *tracked_cols).agg(
        F.min("run_date").alias("valid_from"),
        max_by("next_date", "run_date").alias("valid_to"),
    )
    is_current = col("valid_to").isNull().alias("is_current")
    return periods.select(
        "parent_asin", "version", "valid_from", "valid_to", is_current, *tracked_cols
    )
