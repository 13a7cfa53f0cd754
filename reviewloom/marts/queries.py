"""Named queries that build the views, rankings and curated tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.marts import current, facts, rankings, staging
from reviewloom.sources.datasets import (
    read_for_latest_load,
    read_meta_data,
    read_reviews,
)
from reviewloom.sources.feeds import META_DATA, REVIEWS

# Which sellers get bad reviews on products that the catalogue rates highly?
BAD_REVIEWS_OF_WELL_RATED_PRODUCTS = """
    SELECT
        seller,
        count(*) AS reviews,
        count_if(user_rating <= 2) AS bad_reviews,
        count(DISTINCT if(user_rating <= 2, parent_asin, NULL)) AS products_affected,
        sum(if(user_rating <= 2, number_of_helpful_votes, 0)) AS bad_review_votes
    FROM int_joined_product_data
    WHERE seller IS NOT NULL AND average_rating >= 4
    GROUP BY seller
    HAVING bad_reviews > 0
"""


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the reviews staging view: four cleaned columns, all rows."""
    return staging.publish_view(
        staging.stage_reviews(read_reviews(spark, data_dir)), "stg_reviews"
    )


def stg_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the products staging view: six cleaned columns, all rows."""
    return staging.publish_view(
        staging.stage_products(read_meta_data(spark, data_dir)), "stg_meta"
    )


def int_joined_product_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the joined view: every staged review with its product's attributes."""
    views = staging.publish_views(
        read_reviews(spark, data_dir), read_meta_data(spark, data_dir)
    )
    return views["int_joined_product_data"]


def materialize_view(
    spark: SparkSession, data_dir: str, sql: str = BAD_REVIEWS_OF_WELL_RATED_PRODUCTS
) -> DataFrame:
    """Publish the three views and run an ad hoc SQL query against them."""
    staging.publish_views(
        read_reviews(spark, data_dir), read_meta_data(spark, data_dir)
    )
    return spark.sql(sql)


def rank_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reviews for each title by helpfulness, for pagination on a product page."""
    return rankings.rank_reviews(*_staged(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best-selling products' share of all reviews."""
    reviews, products = _staged(spark, data_dir)
    totals = facts.listing_totals(reviews, facts.aggregate_listings(products))
    return rankings.share_of_total(facts.product_overall(totals))


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews from the latest load only, avoiding duplicates across snapshots."""
    return current.current_reviews(read_for_latest_load(spark, data_dir, REVIEWS))


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per product in the current catalogue."""
    return current.current_products(read_for_latest_load(spark, data_dir, META_DATA))


def read_current_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the current products and current reviews, the inputs to most reports."""
    return current_products(spark, data_dir), current_reviews(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        staging.stage_reviews(read_reviews(spark, data_dir)),
        staging.stage_products(read_meta_data(spark, data_dir)),
    )
