"""Seller reports built from the curated current tables."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    regexp_replace,
    struct,
    when,
)

from reviewloom.functions.measures import mean_rating, ratio, sum_columns
from reviewloom.marts.current import with_product_attributes, with_review_totals
from reviewloom.operators.joins import salted_join
from reviewloom.operators.ranking import exact_quantiles
from reviewloom.sources.scratch import materialize


def seller_scorecard(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each seller's product and reviewer counts, median price and top product share.

    `top_product_share` is the most reviewed product's fraction of the seller's reviews.
    """
    listings = materialize(
        products.select("parent_asin", "seller", "price").dropna(subset="seller")
    )
    has_reviews = col("reviews") > 0
    sort_key = struct((-col("reviews")).alias("rank"), "parent_asin")
    by_seller = with_review_totals(listings, reviews).groupBy("seller")
    seller_metrics = by_seller.agg(
        count("*").alias("products"),
        count_if(has_reviews).alias("reviewed_products"),
        F.sum("reviews").alias("reviews"),
        mean_rating(),
        F.min(when(has_reviews, sort_key))["parent_asin"].alias("top_product"),
        ratio(F.max("reviews"), F.sum("reviews")).alias("top_product_share"),
    )
    medians = exact_quantiles(
        listings, ["seller"], "price", {"median_price": Fraction(1, 2)}
    )
    reviewers = with_product_attributes(
        reviews.select("parent_asin", "user_id").dropna(), listings, "seller"
    )
    reviewer_counts = reviewers.groupBy("seller").agg(
        count_distinct("user_id").alias("reviewers")
    )
    return (
        seller_metrics.join(medians, "seller", "left")
        .join(reviewer_counts, "seller", "left")
        .fillna({"reviewers": 0})
        .select(
            "seller",
            "products",
            "reviewed_products",
            "median_price",
            "reviews",
            "reviewers",
            "avg_rating",
            "top_product",
            "top_product_share",
        )
    )


def find_name_variants(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find seller names that differ only in case, spacing or punctuation.

    The seller mart has a separate row for each variant. `preferred_name` is the spelling used on
    the most products, with ties broken by name in ascending order.
    """
    normalized_name = regexp_replace(lower("seller"), r"[^\p{L}\p{M}\p{N}]+", "")
    sellers = materialize(
        with_review_totals(products, reviews)
        .groupBy("seller")
        .agg(count("*").alias("products"), *sum_columns("reviews"))
        .withColumn("bare_name", normalized_name)
        .filter(col("bare_name") != "")
    )
    sort_key = struct((-col("products")).alias("rank"), "seller")
    preferred_names = sellers.groupBy("bare_name").agg(
        F.min(sort_key)["seller"].alias("preferred_name"), count("*").alias("spellings")
    )
    variants = salted_join(
        sellers, preferred_names.filter(col("spellings") > 1), ["bare_name"]
    )
    return variants.select(
        "seller", "preferred_name", "spellings", "products", "reviews"
    )
