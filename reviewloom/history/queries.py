"""Change logs, histories and merges as named queries over a data folder.

Queries that store a table take its location as an argument and default to a new shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewloom.history import changes, merges
from reviewloom.history.identity import REVIEW_KEY
from reviewloom.marts.queries import current_products
from reviewloom.operators.loads import load_dates
from reviewloom.sources.datasets import read_feed_lines, read_meta_data, read_reviews
from reviewloom.sources.feeds import META_DATA
from reviewloom.sources.scratch import new_scratch_folder
from reviewloom.sources.versioned import VersionedTable
from reviewloom.sources.warehouse import Warehouse

_BEFORE_ANY_LOAD = date(1970, 1, 1)


def review_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of added, removed, rerated and revoted reviews from full snapshots."""
    return changes.review_changes(read_reviews(spark, data_dir))


def product_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each product's title, seller and price."""
    history = changes.product_history(read_meta_data(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).store("product_history", history)


def upsert_products(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert the next product feed into a stored table initialised from the current products."""
    table = VersionedTable(
        spark, path or new_scratch_folder(spark, "products"), merges.PRODUCT_KEY
    )
    if table.version is None:
        merges.merge_products(table, current_products(spark, data_dir))
    source = merges.stage_product_feed(read_feed_lines(spark, data_dir, META_DATA))
    merges.merge_products(table, source)
    return table.read()


def upsert_reviews(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert the snapshots in date order into a stored table with one row per review."""
    root = path or new_scratch_folder(spark, "reviews")
    table = VersionedTable(spark, f"{root}/table", REVIEW_KEY)
    merges.merge_reviews(table, read_reviews(spark, data_dir), f"{root}/quarantine")
    return table.read()


def incremental_product_reviews(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Refresh a stored product mart for only the products that changed in the latest load.

    If the mart does not exist yet, it is first built from the previous load.
    """
    reviews = read_reviews(spark, data_dir)
    meta_data = read_meta_data(spark, data_dir)
    table = VersionedTable(
        spark, path or new_scratch_folder(spark, "product_mart"), merges.PRODUCT_KEY
    )
    dates = load_dates(reviews.select("run_date").union(meta_data.select("run_date")))
    latest_dates = dates[-2:] or [_BEFORE_ANY_LOAD]
    for run_date in latest_dates:
        merges.refresh_product_mart(table, reviews, meta_data, run_date)
    is_refreshed = col("refreshed_on") == latest_dates[-1]
    return table.read().withColumn("refreshed", is_refreshed).drop("refreshed_on")
