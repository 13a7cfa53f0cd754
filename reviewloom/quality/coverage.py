"""Per-snapshot checks of the join keys between reviews and products.

Both tables are counted per key in one aggregation, so no check needs a row-level join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from reviewloom.functions.measures import total
from reviewloom.marts.staging import stage_products, stage_reviews


def data_tests(reviews: DataFrame, meta_data: DataFrame) -> DataFrame:
    """Run all six tests per snapshot, even if some fail, and return checked and failing row counts."""
    is_null_key = col("parent_asin").isNull()
    review_rows = col("review_rows")
    product_rows = col("product_rows")
    test_definitions = {
        "review_key_present": (review_rows, when(is_null_key, review_rows)),
        "rating_present": (review_rows, col("unrated_rows")),
        "review_has_product": (
            review_rows,
            when(~is_null_key & (product_rows == 0), review_rows),
        ),
        "product_key_present": (product_rows, when(is_null_key, product_rows)),
        "product_key_unique": (
            product_rows,
            when(~is_null_key & (product_rows > 1), product_rows),
        ),
        "price_positive": (product_rows, col("free_rows")),
    }
    result_structs = [
        struct(
            lit(name).alias("test_name"),
            total(checked_rows).alias("checked_rows"),
            total(failing_rows).alias("failing_rows"),
        )
        for name, (checked_rows, failing_rows) in test_definitions.items()
    ]
    by_date = _count_rows_per_key(reviews, meta_data).groupBy("run_date")
    results_df = by_date.agg(array(*result_structs).alias("tests")).select(
        "run_date", inline("tests")
    )
    return results_df.withColumn("passed", col("failing_rows") == 0)


def join_findings(reviews: DataFrame, meta_data: DataFrame) -> DataFrame:
    """Return each snapshot's join keys with orphaned reviews, unreviewed products or fan-out.

    For an orphaned key, `listed_later` is the next date on which it appears in the product table.
    """
    review_rows = col("review_rows")
    product_rows = col("product_rows")
    is_orphan = product_rows == 0
    # Each window partition has one row per snapshot, however many reviews the key has.
    key_window = Window.partitionBy("parent_asin").orderBy(desc("run_date"))
    next_listing_date = F.min(when(~is_orphan, col("run_date"))).over(key_window)
    finding = (
        when(is_orphan, "orphan")
        .when(review_rows == 0, "unreviewed")
        .when(product_rows > 1, "fan_out")
    )
    key_counts_df = _count_rows_per_key(reviews, meta_data).dropna(subset="parent_asin")
    return key_counts_df.select(
        "run_date",
        "parent_asin",
        finding.alias("finding"),
        review_rows,
        product_rows,
        (review_rows * greatest(product_rows, lit(1))).alias("joined_rows"),
        when(is_orphan, next_listing_date).alias("listed_later"),
    ).dropna(subset="finding")


def _count_rows_per_key(reviews: DataFrame, meta_data: DataFrame) -> DataFrame:
    key_columns = ["run_date", "parent_asin"]
    review_flags_df = stage_reviews(reviews, "run_date").select(
        *key_columns, col("rating").isNull().alias("unrated")
    )
    product_flags_df = stage_products(meta_data, "run_date").select(
        *key_columns, col("price").eqNullSafe(0).alias("free")
    )
    return (
        review_flags_df.unionByName(product_flags_df, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            count("unrated").alias("review_rows"),
            count_if("unrated").alias("unrated_rows"),
            count("free").alias("product_rows"),
            count_if("free").alias("free_rows"),
        )
    )
