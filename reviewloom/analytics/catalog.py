"""Reports on products, their variants and their categories.

Unless named `meta_data`, the inputs are the curated `current_products` and `current_reviews`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    lower,
    posexplode_outer,
    sequence,
    split,
    to_json,
    when,
)

from reviewloom.functions.cleaning import clean_text
from reviewloom.functions.measures import (
    quotient_sort_key,
    is_negative,
    mean_rating,
    ratio,
    sum_columns,
)
from reviewloom.marts.current import PATH_SEPARATOR, with_review_totals
from reviewloom.marts.staging import clean_text_column
from reviewloom.operators.joins import salted_join
from reviewloom.operators.loads import latest_load
from reviewloom.operators.ranking import top_k
from reviewloom.sources.scratch import materialize

RATED_ATTRIBUTES = ("color", "material", "size", "department")


def flatten_products(meta_data: DataFrame) -> DataFrame:
    """Flatten listings to one row per image, with a column per detail and categories as JSON.

    A listing without images keeps one row. Values are not cleaned.
    """
    detail_fields = meta_data.schema["details"].dataType.names
    image_fields = meta_data.schema["images"].dataType.elementType.names
    return meta_data.select(
        "*", posexplode_outer("images").alias("index", "image")
    ).select(
        "run_date",
        "parent_asin",
        "title",
        (col("index") + 1).alias("image_position"),
        *(col("image")[name].alias(f"image_{name}") for name in image_fields),
        *(col("details")[name].alias(f"details_{name}") for name in detail_fields),
        to_json("categories").alias("categories_json"),
    )


def attribute_ratings(meta_data: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate products and reviews by colour, material, size and department, ignoring case."""
    values = [
        lower(clean_text(col("details")[name])).alias(name) for name in RATED_ATTRIBUTES
    ]
    product_attributes = (
        latest_load(meta_data)
        .select(clean_text_column("parent_asin"), *values)
        .unpivot("parent_asin", None, "attribute", "attribute_value")
        .dropna()
        .distinct()
    )
    negative_count = count_if(is_negative(col("rating")))
    return (
        with_review_totals(product_attributes, reviews, negative_reviews=negative_count)
        .groupBy("attribute", "attribute_value")
        .agg(
            count("*").alias("products"),
            *sum_columns("reviews", "negative_reviews"),
            mean_rating(),
        )
    )


def category_rollup(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll up products, prices and reviews to every category tree node, including the root."""
    sum_cols = ["products", "priced", "prices", "reviews", "rated", "stars"]
    by_path = with_review_totals(products, reviews).groupBy("category_path")
    path_totals = by_path.agg(
        count("*").alias("products"),
        count("price").alias("priced"),
        F.sum("price").alias("prices"),
        *sum_columns("reviews", "rated", "stars"),
    )
    segments = split("category_path", PATH_SEPARATOR)
    depth = col("depth")

    def get_path_prefix(length: Column) -> Column:
        return when(
            length >= 0, concat_ws(PATH_SEPARATOR, F.slice(segments, 1, length))
        )

    depths = sequence(lit(0), coalesce(array_size(segments), lit(0)))
    nodes = materialize(
        path_totals.withColumn("depth", explode(depths))
        .groupBy(
            depth,
            get_path_prefix(depth).alias("node_path"),
            get_path_prefix(depth - 1).alias("parent_path"),
        )
        .agg(*sum_columns(*sum_cols))
    )
    parents = nodes.select(
        (depth + 1).alias("depth"),
        col("node_path").alias("parent_path"),
        col("reviews").alias("parent_reviews"),
    )
    return salted_join(nodes, parents, ["depth", "parent_path"], "left").select(
        "depth",
        "node_path",
        "products",
        ratio(col("prices").cast("double"), "priced").alias("avg_price"),
        "reviews",
        ratio("stars", "rated").alias("avg_rating"),
        ratio("reviews", "parent_reviews").alias("share_of_parent"),
    )


def rating_gap(
    products: DataFrame,
    reviews: DataFrame,
    min_reviews: int = 5,
    tolerance: float = 0.5,
) -> DataFrame:
    """Compare each product's advertised rating and rating count with the ingested reviews."""
    rated_count, gap = col("rated"), col("gap")
    exact_mean = ratio(col("stars").cast("decimal(20,0)"), rated_count)
    verdict = (
        when(gap.isNull() | (rated_count < min_reviews), "unknown")
        .when(gap >= tolerance, "overstated")
        .when(gap <= -tolerance, "understated")
        .otherwise("consistent")
    )
    return (
        with_review_totals(products, reviews)
        .withColumn("review_rating", exact_mean.cast("decimal(3,2)"))
        .withColumn(
            "gap", (col("average_rating") - col("review_rating")).cast("decimal(3,2)")
        )
        .select(
            "parent_asin",
            "average_rating",
            "number_of_ratings",
            rated_count.alias("rated_reviews"),
            "review_rating",
            gap,
            verdict.alias("verdict"),
            coalesce(rated_count > col("number_of_ratings"), lit(False)).alias(
                "count_conflict"
            ),
        )
    )


def top_products(
    products: DataFrame, reviews: DataFrame, k: int = 10, prior_reviews: int = 10
) -> DataFrame:
    """Return the top `k` products per category, ranked by Bayesian average rating.

    Each product gets `prior_reviews` pseudo-reviews at its category's mean, which limits the effect
    of small samples on the ranking.
    """
    product_info = products.select("parent_asin", "main_category", "title")
    rated_products = materialize(
        with_review_totals(product_info, reviews).filter(col("rated") > 0)
    )
    category_totals = rated_products.groupBy("main_category").agg(
        F.sum("rated").cast("decimal(15,0)").alias("all_rated"),
        F.sum("stars").alias("all_stars"),
    )
    # Scale the weighted rating by the category's rating count to keep the numerator an integer.
    scaled_stars = col("stars") * col("all_rated") + prior_reviews * col("all_stars")
    weight = col("rated") + prior_reviews
    sort_keys = [
        quotient_sort_key(scaled_stars, weight).desc(),
        desc("rated"),
        "parent_asin",
    ]
    with_totals = salted_join(
        rated_products, category_totals, ["main_category"], nulls_match=True
    )
    return top_k(with_totals, ["main_category"], sort_keys, k).select(
        "main_category",
        "position",
        "parent_asin",
        "title",
        col("rated").alias("rated_reviews"),
        ratio("stars", "rated").alias("avg_rating"),
        (scaled_stars.cast("double") / (weight * col("all_rated"))).alias(
            "weighted_rating"
        ),
    )


def variant_ratings(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compare each variant's mean rating with that of the product's other variants.

    A product-level mean can mask a poorly rated size or colour. Both sides of the comparison must
    have at least `min_reviews` rated reviews.
    """
    variant_totals = materialize(
        reviews.dropna(subset=["parent_asin", "asin", "rating"])
        .groupBy("parent_asin", "asin")
        .agg(count("*").alias("rated_reviews"), F.sum("rating").alias("stars"))
    )
    product_totals = variant_totals.groupBy("parent_asin").agg(
        F.sum("rated_reviews").alias("all_rated"), F.sum("stars").alias("all_stars")
    )
    other_count = col("all_rated") - col("rated_reviews")
    variant_mean = ratio("stars", "rated_reviews")
    other_mean = ratio(col("all_stars") - col("stars"), other_count)
    return (
        salted_join(variant_totals, product_totals, ["parent_asin"])
        .filter(least("rated_reviews", other_count) >= min_reviews)
        .select(
            "parent_asin",
            "asin",
            "rated_reviews",
            variant_mean.alias("avg_rating"),
            other_count.alias("other_reviews"),
            other_mean.alias("other_avg_rating"),
            (variant_mean - other_mean).alias("gap"),
        )
    )
