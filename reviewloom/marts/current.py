"""Curated review and product tables for analysts, built from the latest load only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    lit,
    nullif,
)

from reviewloom.functions.cleaning import clean_text, clean_text_list
from reviewloom.functions.measures import total
from reviewloom.functions.times import parse_review_timestamp
from reviewloom.marts.staging import clean_text_column, stage_products, stage_reviews
from reviewloom.operators.joins import salted_join
from reviewloom.operators.loads import latest_load

PATH_SEPARATOR = " > "


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Return every review in the latest load, with its author and review timestamp.

    `reviewed_at` is null if the source timestamp is implausible or later than the load.
    """
    staged = stage_reviews(
        latest_load(reviews),
        "run_date",
        clean_text_column("asin"),
        clean_text_column("user_id"),
        parse_review_timestamp(col("timestamp_ms"), col("run_date")).alias(
            "reviewed_at"
        ),
        clean_text(col("title")).alias("review_title"),
        coalesce("verified_purchase", lit(False)).alias("verified"),
        coalesce(array_size("images"), lit(0)).alias("image_count"),
    )
    return staged.select(
        "run_date",
        "parent_asin",
        "asin",
        "user_id",
        "reviewed_at",
        "rating",
        "helpful_vote",
        "review_title",
        "text",
        "verified",
        "image_count",
    )


def current_products(meta_data: DataFrame) -> DataFrame:
    """Return exactly one row per product in the latest load."""
    category_path = array_join(clean_text_list(col("categories")), PATH_SEPARATOR)
    staged = stage_products(
        latest_load(meta_data),
        clean_text_column("main_category"),
        nullif(category_path, lit("")).alias("category_path"),
    )
    return deduplicate_products(staged)


def deduplicate_products(staged: DataFrame, *by: str) -> DataFrame:
    """Deduplicate listings to one row per non-null product key, taking the max of each column."""
    keys = [*by, "parent_asin"]
    attributes = [
        F.max(name).alias(name) for name in staged.columns if name not in keys
    ]
    return staged.dropna(subset="parent_asin").groupBy(*keys).agg(*attributes)


def with_product_attributes(
    rows: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Add attributes from `current_products` to each row; null where the product is unknown."""
    return salted_join(
        rows, products.select("parent_asin", *attributes), ["parent_asin"], "left"
    )


def with_review_totals(
    rows: DataFrame, reviews: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add per-product `reviews`, `rated` and `stars` totals, plus any extra aggregates, to each row.

    Reviews are aggregated before the join. Products without reviews get zeros.
    """
    aggs = {"reviews": count("*"), "rated": count("rating"), "stars": total("rating")}
    aggs.update(extra_aggs)
    product_totals = reviews.groupBy("parent_asin").agg(
        *(c.alias(n) for n, c in aggs.items())
    )
    return rows.join(product_totals, "parent_asin", "left").fillna(0, list(aggs))
