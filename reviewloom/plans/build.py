"""The transformation job: stage both source tables and write the marts."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit

from reviewloom.functions.measures import total
from reviewloom.marts import facts
from reviewloom.marts.staging import publish_views, stage_products, stage_reviews
from reviewloom.operators.loads import load_dates
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize
from reviewloom.sources.warehouse import Release, Warehouse

# Maps each mart to the column that is summed for its control total.
MART_CONTROL_COLUMNS = {
    "fact_helpful_products": "total_helpful_votes",
    "fact_product_overall": "total_reviews",
    "fact_product_reviews": "number_of_reviews",
    "fact_product_sentiment": "positive_reviews",
    "fact_rating_distribution": "number_of_products",
    "fact_review_quality": "reviews_without_text",
    "fact_seller_reviews": "total_reviews",
    "fact_top_helpful_reviews": "number_of_helpful_votes",
}
_PRODUCT_REVIEWS_MART = "fact_product_reviews"
_DISTRIBUTION_MART = "fact_rating_distribution"
TOP_REVIEWS_MART = "fact_top_helpful_reviews"
_ROLLUP_BUILDERS = {
    "fact_helpful_products": facts.helpful_products,
    "fact_product_overall": facts.product_overall,
    "fact_product_reviews": facts.product_reviews,
    "fact_product_sentiment": facts.product_sentiment,
    "fact_review_quality": facts.review_quality,
    "fact_seller_reviews": facts.seller_reviews,
}


def build_marts(
    reviews: DataFrame,
    meta_data: DataFrame,
    warehouse: Warehouse,
    mart_names: Collection[str] = tuple(MART_CONTROL_COLUMNS),
) -> dict[str, DataFrame]:
    """Publish the three views, then fully rebuild the selected marts and return the stored tables.

    The marts are published together after all writes succeed, so a failed build changes none of
    them. Unselected marts are left untouched. The rating distribution is always derived from the
    stored `fact_product_reviews`, which is rebuilt first if it is also selected.
    """
    if unknown_marts := set(mart_names).difference(MART_CONTROL_COLUMNS):
        raise ValueError(
            f"unknown marts {sorted(unknown_marts)}; choose from {list(MART_CONTROL_COLUMNS)}"
        )
    return _stage_release(reviews, meta_data, warehouse, mart_names).publish()


def release_marts(
    reviews: DataFrame,
    meta_data: DataFrame,
    warehouse: Warehouse,
    max_removed_share: float = 1.0,
) -> DataFrame:
    """Rebuild all marts and diff them against the published versions before publishing.

    Return each mart's control totals and unchanged, removed and added row counts; an update counts
    as a removal and an addition. Publish nothing if any mart exceeds `max_removed_share`.
    """
    release = _stage_release(reviews, meta_data, warehouse, MART_CONTROL_COLUMNS)
    diffs = (
        _diff_mart(name, release.published(name), release.read(name))
        for name in MART_CONTROL_COLUMNS
    )
    report_df = materialize(reduce(DataFrame.unionByName, diffs))
    for diff in report_df.collect():
        if diff.removed_rows > max_removed_share * (
            diff.removed_rows + diff.unchanged_rows
        ):
            raise ValueError(f"not released, since too many rows would go: {diff}")
    release.publish()
    return report_df


def backfill_marts(
    reviews: DataFrame,
    meta_data: DataFrame,
    warehouse: Warehouse,
    run_dates: Collection[date] | None = None,
) -> dict[str, DataFrame]:
    """Backfill the marts as of each load, partitioned by `run_date`.

    Each date is built only from its own snapshots, but all dates share one pass over the input.
    Only the `run_dates` partitions are overwritten; the default is every date that has reviews.
    """
    dates = load_dates(reviews) if run_dates is None else list(run_dates)
    date_filter = col("run_date").isin(dates)
    group_columns = ["run_date"]
    store_mart = partial(warehouse.store_dates, run_dates=dates)
    staged_dfs = stage_reviews(
        reviews.filter(date_filter), *group_columns
    ), stage_products(meta_data.filter(date_filter), *group_columns)
    return _store_marts(
        *staged_dfs,
        MART_CONTROL_COLUMNS,
        store_mart,
        lambda name: warehouse.table(name).filter(date_filter),
        group_columns,
    )


def control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart with its `row_count` and `control_total`, for reconciling builds."""
    summary_dfs = (
        mart.agg(
            lit(name).alias("mart"),
            count("*").alias("row_count"),
            total(MART_CONTROL_COLUMNS[name]).alias("control_total"),
        )
        for name, mart in marts.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def _stage_release(
    reviews: DataFrame,
    meta_data: DataFrame,
    warehouse: Warehouse,
    mart_names: Collection[str],
) -> Release:
    views = publish_views(reviews, meta_data)
    release = warehouse.release()
    _store_marts(
        views["stg_reviews"], views["stg_meta"], mart_names, release.stage, release.read
    )
    return release


def _diff_mart(name: str, old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Summarise the diff between two builds of a mart, matching identical rows one to one."""
    old_df = new_df.limit(0) if old_df is None else old_df
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    old_count = col("before")
    new_count = col("after")
    matched_count = least(old_count, new_count)
    return (
        combined_df.groupBy(combined_df.drop("is_new").columns)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .agg(
            lit(name).alias("mart"),
            total(old_count * col(MART_CONTROL_COLUMNS[name])).alias("old_total"),
            total(new_count * col(MART_CONTROL_COLUMNS[name])).alias("new_total"),
            total(matched_count).alias("unchanged_rows"),
            total(old_count - matched_count).alias("removed_rows"),
            total(new_count - matched_count).alias("added_rows"),
        )
    )


def _store_marts(
    reviews: DataFrame,
    products: DataFrame,
    mart_names: Collection[str],
    store_mart: Callable[[str, DataFrame], DataFrame],
    read_mart: Callable[[str], DataFrame],
    group_columns: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Store the selected marts. Ranking and rollups run concurrently, each scanning reviews once."""
    spark, listings_df = reviews.sparkSession, facts.aggregate_listings(
        products, group_columns
    )
    rollup_names = [name for name in _ROLLUP_BUILDERS if name in mart_names]
    if TOP_REVIEWS_MART in mart_names and len(rollup_names) > 1 and not group_columns:
        # Both jobs join the listings, which shrink when aggregated across loads. Null keys never match.
        listings_df = materialize(listings_df.filter(col("parent_asin").isNotNull()))

    def store_ranking() -> dict[str, DataFrame]:
        if TOP_REVIEWS_MART not in mart_names:
            return {}
        return {
            TOP_REVIEWS_MART: store_mart(
                TOP_REVIEWS_MART,
                facts.top_helpful_reviews(reviews, listings_df, group_columns),
            )
        }

    def store_rollups() -> dict[str, DataFrame]:
        totals_df = facts.listing_totals(reviews, listings_df, group_columns)
        if len(rollup_names) > 1:
            totals_df = materialize(totals_df)
        rollup_dfs = run_concurrently(
            spark,
            lambda name: store_mart(
                name, _ROLLUP_BUILDERS[name](totals_df, group_columns)
            ),
            rollup_names,
        )
        stored_marts = dict(zip(rollup_names, rollup_dfs))
        if _DISTRIBUTION_MART in mart_names:
            distribution_df = facts.rating_distribution(
                read_mart(_PRODUCT_REVIEWS_MART), group_columns
            )
            stored_marts[_DISTRIBUTION_MART] = store_mart(
                _DISTRIBUTION_MART, distribution_df
            )
        return stored_marts

    ranking_marts, rollup_marts = run_concurrently(
        spark, call, [store_ranking, store_rollups]
    )
    return rollup_marts | ranking_marts
