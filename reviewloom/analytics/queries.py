"""Named queries that run the analytics reports on a data directory.

Queries that write a table accept a warehouse, defaulting to a new one in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.analytics import (
    audience,
    catalog,
    cube,
    networks,
    pricing,
    sellers,
    sketches,
    trends,
    wording,
)
from reviewloom.marts.queries import (
    current_products,
    current_reviews,
    read_current_tables,
)
from reviewloom.sources.datasets import (
    read_for_latest_load,
    read_meta_data,
    read_reviews,
)
from reviewloom.sources.feeds import META_DATA
from reviewloom.sources.warehouse import Warehouse


def flatten_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the nested product snapshots and store them for dashboard tools."""
    flattened = catalog.flatten_products(read_meta_data(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).store("flat_products", flattened)


def attribute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and ratings by colour, material, size and department."""
    reviews = current_reviews(spark, data_dir)
    return catalog.attribute_ratings(
        read_for_latest_load(spark, data_dir, META_DATA), reviews
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up products, prices and reviews to every level of the category tree."""
    return catalog.category_rollup(*read_current_tables(spark, data_dir))


def catalog_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue's advertised ratings with the ingested reviews."""
    return catalog.rating_gap(*read_current_tables(spark, data_dir))


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category, ranked by Bayesian average rating."""
    return catalog.top_products(*read_current_tables(spark, data_dir))


def variant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings across each product's variants to find poorly rated sizes or colours."""
    return catalog.variant_ratings(current_reviews(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's product and reviewer counts, median price and top product share."""
    return sellers.seller_scorecard(*read_current_tables(spark, data_dir))


def seller_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a seller's reviews across rows of the seller mart."""
    return sellers.find_name_variants(*read_current_tables(spark, data_dir))


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution per category and price band."""
    return pricing.ratings_by_price_band(*read_current_tables(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per load and category, such as amounts entered in cents."""
    return pricing.price_outliers(read_meta_data(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like price index per category across consecutive loads."""
    return pricing.price_index(read_meta_data(spark, data_dir))


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a product's review volume and rating before and after each price change."""
    reviews = current_reviews(spark, data_dir)
    return pricing.price_change_effects(read_meta_data(spark, data_dir), reviews)


def price_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with the price as of its date and the current price."""
    reviews = current_reviews(spark, data_dir)
    return pricing.price_at_review(read_meta_data(spark, data_dir), reviews)


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume, reviewer count, rating and growth per category and month."""
    return trends.monthly_trend(*read_current_tables(spark, data_dir))


def product_window_summary(
    spark: SparkSession,
    data_dir: str,
    summary_window_days: int = trends.SUMMARY_WINDOW_DAYS,
) -> DataFrame:
    """Rank trending products by comparing the latest and preceding windows of equal length."""
    return trends.window_summary(
        *read_current_tables(spark, data_dir), summary_window_days
    )


def product_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cumulative and 30-day rolling mean rating by day."""
    return trends.rating_timeline(current_reviews(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily review spikes per product, which may indicate paid reviews or review bombing."""
    return trends.review_bursts(current_reviews(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store review measures for every combination of category, year, rating and verification."""
    cube_df = cube.dashboard_cube(*read_current_tables(spark, data_dir))
    return (warehouse or Warehouse.scratch(spark)).store("dashboard_cube", cube_df)


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's activity, average rating, helpful votes and favourite category."""
    return audience.reviewer_profiles(*read_current_tables(spark, data_dir))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by first review month."""
    return audience.reviewer_cohorts(current_reviews(spark, data_dir))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for reviewer bias."""
    return audience.bias_adjusted_ratings(current_reviews(spark, data_dir))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten related products by shared reviewers."""
    return networks.co_reviewed_products(current_reviews(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component in the bought-together graph."""
    return networks.product_families(read_for_latest_load(spark, data_dir, META_DATA))


def product_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the bought-together graph."""
    return networks.compute_pagerank(read_for_latest_load(spark, data_dir, META_DATA))


def review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of reviewers with matching extreme ratings for the same products and days."""
    return networks.review_rings(current_reviews(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that distinguish negative from positive reviews in each category."""
    return wording.complaint_terms(*read_current_tables(spark, data_dir))


def relisted_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products relisted under near-duplicate titles, whose reviews are split in the marts."""
    return wording.find_near_duplicate_titles(current_products(spark, data_dir))


def approx_seller_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's distinct reviewers and reviewed products across all loads."""
    products = current_products(spark, data_dir)
    return sketches.estimate_seller_reviewers(products, read_reviews(spark, data_dir))


def approx_rolling_reviewers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily HLL sketches per category and merge them to estimate rolling reviewer counts."""
    daily_sketches = sketches.build_daily_reviewer_sketches(
        *read_current_tables(spark, data_dir)
    )
    stored = (warehouse or Warehouse.scratch(spark)).store(
        "daily_audiences", daily_sketches
    )
    return sketches.estimate_rolling_reviewers(stored)


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of review length, helpful votes and price per load to monitor drift."""
    return sketches.quantiles_per_load(
        read_reviews(spark, data_dir), read_meta_data(spark, data_dir)
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in positive, neutral and negative reviews."""
    return sketches.frequent_phrases(current_reviews(spark, data_dir))
