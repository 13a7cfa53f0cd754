"""Text analysis of reviews and titles, built from the curated current tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_if,
    explode,
    lower,
)

from reviewloom.functions.measures import quotient_sort_key, is_negative, is_neutral
from reviewloom.functions.text import title_words, words
from reviewloom.marts.current import with_product_attributes
from reviewloom.operators.ranking import top_k
from reviewloom.operators.similarity import similar_pairs
from reviewloom.operators.sizing import repartition_if_small
from reviewloom.sources.scratch import materialize


def complaint_terms(
    products: DataFrame, reviews: DataFrame, min_reviews: int = 5, k: int = 20
) -> DataFrame:
    """Return the `k` terms per category that best distinguish negative from positive reviews.

    `lift` is the share of negative reviews containing the term divided by the share of positive
    reviews containing it, each with add-one smoothing.
    """
    rating = col("rating")
    neg_count = col("negative_reviews")
    pos_count = col("positive_reviews")
    labeled_reviews = reviews.filter(
        col("text").isNotNull() & ~is_neutral(rating)
    ).select("parent_asin", is_negative(rating).alias("negative"), "text")
    # Append an empty sentinel term to every review; its counts are the category totals.
    terms = array_append(array_distinct(words("text")), "")
    is_total = col("term") == ""
    term_counts = (
        with_product_attributes(
            repartition_if_small(labeled_reviews), products, "main_category"
        )
        .withColumn("term", explode(terms))
        .groupBy("main_category", "term")
        .agg(
            count_if("negative").alias("negative_reviews"),
            count_if(~col("negative")).alias("positive_reviews"),
        )
        .filter(neg_count >= min_reviews)
    )
    order_by = [
        is_total.desc(),
        quotient_sort_key(neg_count + 1, pos_count + 1).desc(),
        neg_count.desc(),
        "term",
    ]
    category_window = Window.partitionBy("main_category")
    neg_share = (neg_count + 1) / (F.max(neg_count).over(category_window) + 2)
    pos_share = (pos_count + 1) / (F.max(pos_count).over(category_window) + 2)
    return (
        top_k(term_counts, ["main_category"], order_by, k + 1)
        .select(
            "main_category",
            (col("position") - 1).alias("position"),
            "term",
            neg_count,
            pos_count,
            (neg_share / pos_share).alias("lift"),
        )
        .filter(~is_total)
    )


def find_near_duplicate_titles(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of titles with similar token sets, with the product count for each title."""
    titled_products = products.dropna(subset="title")
    titles = materialize(titled_products.groupBy(lower("title").alias("title")).count())
    # Titles compress well, so their on-disk size is not a safe estimate for a broadcast join.
    title_counts = titles.hint("shuffle_merge")
    return (
        similar_pairs(titles, "title", title_words, threshold)
        .toDF("title_a", "title_b", "similarity")
        .join(title_counts.toDF("title_a", "products_a"), "title_a")
        .join(title_counts.toDF("title_b", "products_b"), "title_b")
        .select("title_a", "title_b", "similarity", "products_a", "products_b")
    )
