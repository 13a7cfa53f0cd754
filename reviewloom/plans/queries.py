"""Named queries that run the conversion and transformation jobs on a data directory.

Each query writes its result and returns the data read back from storage. If no lake or warehouse
is passed, a new one is created in the session's shared scratch folder.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, desc

from reviewloom.ingest.profile import profile_undeclared_fields
from reviewloom.ingest.queries import for_both_feeds
from reviewloom.marts.staging import publish_views
from reviewloom.plans import build
from reviewloom.plans.load import Lake, convert_feed
from reviewloom.sources.datasets import read_feed_lines, read_meta_data, read_reviews
from reviewloom.sources.feeds import META_DATA, REVIEWS, Feed
from reviewloom.sources.snapshots import read_snapshots
from reviewloom.sources.warehouse import Warehouse

# Default run date for storing a data directory's next delivery.
DELIVERY_DATE = date(2025, 2, 3)


def jsonl_to_parquet_reviews(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Write the review feed as a dated snapshot with all fields, and return its main columns."""
    scalar_columns = [
        name for name in REVIEWS.record_schema().names if name != "images"
    ]
    snapshot_df = _convert_and_read(spark, data_dir, REVIEWS, lake, run_date)
    return snapshot_df.select(
        "run_date", *scalar_columns, array_size("images").alias("image_count")
    )


def jsonl_to_parquet_meta(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Write the product feed as a dated snapshot with all fields, and return its main columns."""
    return _convert_and_read(spark, data_dir, META_DATA, lake, run_date).select(
        "run_date",
        "parent_asin",
        "title",
        "store",
        "price",
        "average_rating",
        "rating_number",
        "main_category",
        "categories",
        "details.color",
        "details.color__dup_1",
        array_size("images").alias("image_count"),
    )


def undeclared_field_stats(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_date: date = DELIVERY_DATE,
) -> DataFrame:
    """Store both feeds and profile their undeclared numeric and boolean fields."""
    lake = lake or Lake.scratch(spark)

    def profile_feed(feed: Feed) -> DataFrame:
        snapshot_df = _convert_and_read(spark, data_dir, feed, lake, run_date)
        return profile_undeclared_fields(snapshot_df, feed.record_schema())

    return for_both_feeds(spark, profile_feed)


def build_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all eight marts and return the row count and control total of each."""
    return build.control_totals(
        _build(spark, data_dir, warehouse, build.MART_CONTROL_COLUMNS)
    )


def backfill_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_dates: Collection[date] | None = None,
) -> DataFrame:
    """Backfill all eight marts as of each load, and return the seller mart."""
    source_dfs = read_reviews(spark, data_dir), read_meta_data(spark, data_dir)
    marts = build.backfill_marts(
        *source_dfs, warehouse or Warehouse.scratch(spark), run_dates
    )
    sellers_df = marts["fact_seller_reviews"]
    return sellers_df.select("run_date", *sellers_df.drop("run_date").columns)


def materialize_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    name: str = "joined_product_data",
    sql: str = "SELECT * FROM int_joined_product_data",
) -> DataFrame:
    """Materialize a SQL query over the three views as a table. Defaults to the joined view."""
    publish_views(read_reviews(spark, data_dir), read_meta_data(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).store(name, spark.sql(sql))


def fact_helpful_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return helpful votes per product and title."""
    return _build_one(spark, data_dir, warehouse, "fact_helpful_products")


def fact_product_overall(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one summary row per product with its review count, mean rating and extremes."""
    return _build_one(spark, data_dir, warehouse, "fact_product_overall")


def fact_product_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return text review count, mean rating, votes and price per product and title, fewest reviews first."""
    mart_df = _build_one(spark, data_dir, warehouse, "fact_product_reviews")
    return mart_df.orderBy("number_of_reviews")


def fact_product_sentiment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count positive, neutral and negative reviews per product and title, based on star rating."""
    return _build_one(spark, data_dir, warehouse, "fact_product_sentiment")


def fact_rating_distribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the distribution of products by rounded mean rating, lowest rating first."""
    mart_names = ["fact_product_reviews", "fact_rating_distribution"]
    return _build(spark, data_dir, warehouse, mart_names)[mart_names[-1]].orderBy(
        "rating"
    )


def fact_review_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the share of reviews without text and the mean helpfulness per product."""
    return _build_one(spark, data_dir, warehouse, "fact_review_quality")


def fact_seller_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return review count, mean rating and shares of extreme reviews per seller, most reviews first."""
    mart_df = _build_one(spark, data_dir, warehouse, "fact_seller_reviews")
    return mart_df.orderBy(desc("total_reviews"))


def fact_top_helpful_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ten most helpful reviews for each product title."""
    return _build_one(spark, data_dir, warehouse, "fact_top_helpful_reviews")


def _convert_and_read(
    spark: SparkSession, data_dir: str, feed: Feed, lake: Lake | None, run_date: date
) -> DataFrame:
    lake = lake or Lake.scratch(spark)
    lake.raw_zone.write(feed, read_feed_lines(spark, data_dir, feed))
    convert_feed(lake, feed, run_date)
    return read_snapshots(spark, lake.table_path(feed)).filter(
        col("run_date") == run_date
    )


def _build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    mart_names: Collection[str],
) -> dict[str, DataFrame]:
    source_dfs = read_reviews(spark, data_dir), read_meta_data(spark, data_dir)
    return build.build_marts(
        *source_dfs, warehouse or Warehouse.scratch(spark), mart_names
    )


def _build_one(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, mart_name: str
) -> DataFrame:
    return _build(spark, data_dir, warehouse, [mart_name])[mart_name]
