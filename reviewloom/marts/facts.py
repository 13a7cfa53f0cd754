"""The eight reporting tables.

They are defined in terms of the joined view, but none is computed from it. With n snapshots that
view contains each review up to n * n times, and a best seller's reviews would all be shuffled to
one task. Instead, each side is pre-aggregated per product, and a product's review totals are
multiplied by its listing count (eager aggregation; Yan and Larson, VLDB 1995). Only the top helpful
reviews table shuffles review text, and at most ten reviews per product and task.

`by` lists additional grouping columns present in both inputs, such as `run_date`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    map_from_arrays,
    sequence,
)

from reviewloom.functions import measures
from reviewloom.functions.cleaning import MAX_STARS, MIN_STARS
from reviewloom.functions.measures import mean_rating, percentage
from reviewloom.marts.staging import JOINED_VIEW_ALIASES
from reviewloom.operators.ranking import top_k

TOP_REVIEWS = 10
SELLER_MEASURES = ("reviews", "textless", "five_star", "one_star", "rated", "stars")


def aggregate_listings(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group staged products by key, title and seller, with the row count (`copies`) and max price."""
    return (
        products.withColumnsRenamed(JOINED_VIEW_ALIASES)
        .groupBy(*by, "parent_asin", "product_title", "seller")
        .agg(count("*").alias("copies"), F.max("price").alias("price"))
    )


def join_listings(
    df: DataFrame, listings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join the output of `aggregate_listings`; `copies` defaults to 1 for unmatched rows."""
    return df.join(listings, [*by, "parent_asin"], "left").fillna({"copies": 1})


def listing_totals(
    reviews: DataFrame, listings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the joined view's additive measures per product, title and seller.

    Seven marts are rollups of this result.
    """
    rating = col("rating")
    additive_measures = {
        "reviews": count("*"),
        "textless": count_if(col("text").isNull()),
        "votes": F.sum("helpful_vote"),
        "rated": count(rating),
        "stars": F.sum(rating),
        "five_star": count_if(rating == 5),
        "one_star": count_if(rating == 1),
        "positive": count_if(measures.is_positive(rating)),
        "neutral": count_if(measures.is_neutral(rating)),
        "negative": count_if(measures.is_negative(rating)),
    }
    product_totals = reviews.groupBy(*by, "parent_asin").agg(
        *(measure.alias(name) for name, measure in additive_measures.items()),
        F.max("helpful_vote").alias("max_votes"),
    )
    scaled_measures = {name: col(name) * col("copies") for name in additive_measures}
    return (
        join_listings(product_totals, listings, by)
        .withColumns(scaled_measures)
        .drop("copies")
    )


def helpful_products(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate helpful votes per product and title."""
    return totals.groupBy(*by, "parent_asin", "product_title").agg(
        F.sum("votes").alias("total_helpful_votes"),
        _mean_per_review("votes").alias("avg_helpful_votes"),
        F.max("max_votes").alias("max_helpful_votes"),
    )


def product_overall(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one summary row per product, with the max title, seller and price of its listings."""
    return totals.groupBy(*by, "parent_asin").agg(
        *(F.max(name).alias(name) for name in ("product_title", "seller", "price")),
        F.sum("reviews").alias("total_reviews"),
        mean_rating("avg_user_rating"),
        F.sum("five_star").alias("five_star_reviews"),
        F.sum("one_star").alias("one_star_reviews"),
        F.sum("textless").alias("reviews_without_message"),
    )


def product_reviews(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate review count, rating, votes and price per product and title.

    Only the count excludes reviews without text. `current_price` is the highest listed price.
    """
    return totals.groupBy(*by, "parent_asin", "product_title").agg(
        (F.sum("reviews") - F.sum("textless")).alias("number_of_reviews"),
        mean_rating(),
        F.sum("votes").alias("total_helpful_votes"),
        F.max("price").alias("current_price"),
    )


def product_sentiment(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count reviews by rating-based sentiment per product and title.

    Unrated reviews count only in the denominator.
    """
    return totals.groupBy(*by, "parent_asin", "product_title").agg(
        *(
            F.sum(name).alias(f"{name}_reviews")
            for name in ("positive", "neutral", "negative")
        ),
        percentage(F.sum("positive"), F.sum("reviews")).alias("pct_positive_reviews"),
    )


def review_quality(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of reviews without text and the mean helpful votes per product."""
    return totals.groupBy(*by, "parent_asin").agg(
        F.sum("reviews").alias("total_reviews"),
        F.sum("textless").alias("reviews_without_text"),
        percentage(F.sum("textless"), F.sum("reviews")).alias(
            "pct_reviews_without_text"
        ),
        _mean_per_review("votes").alias("avg_helpful_votes"),
    )


def seller_reviews(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate review counts and ratings per seller. Here `pct_` columns range from 0 to 1."""
    return seller_reviews_with_sums(totals, by).drop(*SELLER_MEASURES)


def seller_reviews_with_sums(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `seller_reviews` plus the `SELLER_MEASURES`, so the result can be re-aggregated."""
    count_sources = {
        "reviews_without_message": "textless",
        "five_star_reviews": "five_star",
        "one_star_reviews": "one_star",
    }
    return totals.groupBy(*by, "seller").agg(
        F.sum("reviews").alias("total_reviews"),
        *(F.sum(source).alias(name) for name, source in count_sources.items()),
        mean_rating(),
        *(
            _mean_per_review(source).alias(f"pct_{name}")
            for name, source in count_sources.items()
        ),
        *measures.sum_columns(*SELLER_MEASURES),
    )


def rating_distribution(product_mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a histogram of `product_reviews` rows by rounded mean rating, omitting empty buckets."""
    ratings = [float(stars) for stars in range(MIN_STARS, MAX_STARS + 1)]
    bucket_counts = [count_if(F.round("avg_rating") == stars) for stars in ratings]
    histogram = product_mart.groupBy(*by).agg(
        map_from_arrays(lit(ratings), array(*bucket_counts)).alias("buckets"),
        count("avg_rating").alias("rated"),
    )
    product_count = col("number_of_products")
    return (
        histogram.select(
            *by, "rated", explode("buckets").alias("rating", "number_of_products")
        )
        .filter(product_count > 0)
        .withColumn("pct_of_products", percentage(product_count, col("rated")))
        .drop("rated")
    )


def helpfulness_order() -> list[Column]:
    """Return the sort order: helpful votes descending, then deterministic tie-breakers."""
    return [
        desc("number_of_helpful_votes"),
        asc_nulls_last("review_message"),
        desc_nulls_last("user_rating"),
    ]


def top_helpful_reviews(
    reviews: DataFrame,
    listings: DataFrame,
    by: Sequence[str] = (),
    k: int = TOP_REVIEWS,
) -> DataFrame:
    """Return the `k` most helpful joined rows per title. Products sharing a title rank together.

    A review outside its product's top `k` cannot be in its title's top `k`, and no row can appear
    more than `k` times, so only those candidates are joined.
    """
    renamed = reviews.withColumnsRenamed(JOINED_VIEW_ALIASES)
    candidates = top_k(renamed, [*by, "parent_asin"], helpfulness_order(), k)
    copy_indices = sequence(lit(1), least("copies", lit(k)))
    joined = join_listings(candidates, listings, by).withColumn(
        "place", explode(copy_indices)
    )
    order = [*helpfulness_order(), asc_nulls_last("seller")]
    return top_k(joined, [*by, "product_title"], order, k).select(
        *by,
        "review_message",
        "user_rating",
        "number_of_helpful_votes",
        "seller",
        "product_title",
    )


def _mean_per_review(column: str) -> Column:
    return F.sum(column) / F.sum("reviews")
