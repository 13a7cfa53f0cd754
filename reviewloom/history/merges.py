"""Incremental merges that update stored tables one load at a time instead of rebuilding them.

An interrupted job leaves the previous table version current. For dated loads, the version is the
date of the last merged load, so a job resumes at the right load and skips any already merged.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64

from reviewloom.history.identity import (
    REVIEW_KEY,
    filter_keyed_reviews,
    deduplicate_reviews,
    unidentified,
)
from reviewloom.ingest.records import parse_valid_records
from reviewloom.marts import facts
from reviewloom.marts.current import deduplicate_products
from reviewloom.marts.staging import stage_products, stage_reviews, staging_input_schema
from reviewloom.operators.joins import null_safe_join
from reviewloom.operators.loads import load_dates
from reviewloom.sources.feeds import META_DATA
from reviewloom.sources.snapshots import write_snapshots
from reviewloom.sources.versioned import DELETED_COLUMN, VersionedTable

PRODUCT_KEY = ["parent_asin"]
PRODUCT_VALUES = ["average_rating", "number_of_ratings", "price", "seller", "title"]


def stage_product_feed(lines: DataFrame) -> DataFrame:
    """Parse and stage the valid lines of a product feed, deduplicated to one row per product."""
    return deduplicate_products(
        stage_products(parse_valid_records(lines, staging_input_schema(META_DATA)))
    )


def merge_products(table: VersionedTable, products: DataFrame) -> None:
    """Upsert products by key and record each one's `merge_action`. Nothing is deleted.

    `products` must have one row per key, which overwrites all of that key's values, even with null.
    """
    source = products.select(*PRODUCT_KEY, struct(*PRODUCT_VALUES).alias("new"))
    version = table.version
    target = products.limit(0) if version is None else table.read()
    joined = target.select(*PRODUCT_KEY, struct(*PRODUCT_VALUES).alias("old")).join(
        source, PRODUCT_KEY, "full"
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    value_cols = [coalesce(new, old)[name].alias(name) for name in PRODUCT_VALUES]
    merged = joined.select(*PRODUCT_KEY, *value_cols, action.alias("merge_action"))
    table.replace(merged, (version or 0) + 1)


def merge_reviews(
    table: VersionedTable, reviews: DataFrame, quarantine_path: str
) -> None:
    """Merge pending loads into the table, oldest first, keeping one row per review.

    Reviews missing from the latest load are soft-deleted with the `removed` flag. Rows with an
    incomplete key are written to `quarantine_path`, partitioned by load date.
    """
    high_water_mark = table.version or 0
    pending_dates = [
        day for day in load_dates(reviews) if day.toordinal() > high_water_mark
    ]
    write_snapshots(
        unidentified(reviews.filter(col("run_date").isin(pending_dates))),
        quarantine_path,
    )
    for run_date in pending_dates:
        source = _to_target_schema(reviews.filter(col("run_date") == run_date))
        merged = source if table.version is None else _merge_load(table.read(), source)
        table.replace(merged, run_date.toordinal())
    if table.version is None:
        table.replace(_to_target_schema(reviews), 0)


def _to_target_schema(snapshot: DataFrame) -> DataFrame:
    audit_cols = {"first_seen": col("run_date"), "last_seen": col("run_date")}
    reviews = deduplicate_reviews(filter_keyed_reviews(snapshot))
    return reviews.withColumns({**audit_cols, "removed": lit(False)}).drop("run_date")


def _merge_load(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge one load into `target`. Keys are unique on both sides, so the join has no skew."""
    joined = target.alias("old").join(source.alias("new"), REVIEW_KEY, "full")
    is_removed = col("new.last_seen").isNull()
    value_cols = [
        when(is_removed, col(f"old.{name}")).otherwise(col(f"new.{name}")).alias(name)
        for name in ("rating", "helpful_vote", "text")
    ]
    return joined.select(
        *REVIEW_KEY,
        *value_cols,
        coalesce("old.first_seen", "new.first_seen").alias("first_seen"),
        coalesce("new.last_seen", "old.last_seen").alias("last_seen"),
        is_removed.alias("removed"),
    )


def refresh_product_mart(
    table: VersionedTable, reviews: DataFrame, meta_data: DataFrame, run_date: date
) -> None:
    """Incrementally refresh a stored single-load `fact_product_reviews` to the `run_date` load.

    Only keys whose staged reviews or listings differ between the two loads are rewritten, with
    `refreshed_on` set to `run_date`. Keys with no remaining reviews are deleted.
    """
    staged_reviews = stage_reviews(reviews, "run_date")
    staged_products = stage_products(meta_data, "run_date").dropna(subset=PRODUCT_KEY)
    is_new = col("run_date") == run_date
    totals = facts.listing_totals(
        staged_reviews.filter(is_new),
        facts.aggregate_listings(staged_products.filter(is_new)),
    )
    mart = facts.product_reviews(totals).withColumn("refreshed_on", lit(run_date))
    if (version := table.version) is None:
        table.replace(mart, run_date.toordinal())
    elif version < run_date.toordinal():
        dates = date.fromordinal(version), run_date
        changed_keys = [
            _changed_keys(staged, *dates)
            for staged in (staged_reviews, staged_products)
        ]
        changes = null_safe_join(
            DataFrame.union(*changed_keys).distinct(), mart, PRODUCT_KEY, "left"
        )
        table.upsert(
            changes.withColumn(DELETED_COLUMN, isnull("refreshed_on")),
            run_date.toordinal(),
        )


def _changed_keys(staged: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the keys whose multisets of rows differ between two load dates.

    Each key is compared by row count and the sum of its 64-bit row hashes. The sums are partially
    aggregated map-side, so no review text is shuffled and hot keys add no extra cost.
    """
    value_cols = staged.drop("run_date", *PRODUCT_KEY).columns
    # xxhash64 skips nulls, so add null flags to distinguish ("a", null) from (null, "a").
    row_hash = xxhash64(*value_cols, *map(isnull, value_cols)).cast("decimal(20,0)")
    sign = when(col("run_date") == new_date, 1).otherwise(-1)
    deltas = (
        staged.filter(col("run_date").isin(old_date, new_date))
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum(sign).alias("rows"), F.sum(sign * row_hash).alias("hashes"))
    )
    return deltas.filter((col("rows") != 0) | (col("hashes") != 0)).select(*PRODUCT_KEY)
