"""Named queries that run the audits and data quality tests on a data directory."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewloom.functions import cleaning
from reviewloom.marts.staging import RULES
from reviewloom.quality import completeness, coverage
from reviewloom.quality.rules import audit_rules, changed_values
from reviewloom.sources.datasets import (
    read_all_columns,
    read_meta_data,
    read_reviews,
    read_table,
)
from reviewloom.sources.feeds import FEEDS, Feed


def staging_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each of the ten staging rules kept, changed or discarded per snapshot."""
    return _union_feed_results(
        {
            feed: audit_rules(read_table(spark, data_dir, feed), RULES[feed])
            for feed in RULES
        }
    )


def staging_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each snapshot for non-null keys, unique products, valid values and referential integrity."""
    return coverage.data_tests(
        read_reviews(spark, data_dir), read_meta_data(spark, data_dir)
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned, unreviewed and duplicate product keys per snapshot."""
    return coverage.join_findings(
        read_reviews(spark, data_dir), read_meta_data(spark, data_dir)
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's non-null rate per snapshot, to detect fields a feed stopped sending."""
    feed_dfs = {feed: read_all_columns(spark, data_dir, feed) for feed in FEEDS}
    return _union_feed_results(
        {feed: completeness.column_completeness(df) for feed, df in feed_dfs.items()}
    )


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys, review texts, sellers and titles that staging trims or nulls, with counts."""
    return _changes_by_cleaner(cleaning.clean_text, spark, data_dir)


def cleaned_helpful_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and negative vote values that staging sets to 0, with counts."""
    return _changes_by_cleaner(cleaning.clean_helpful_votes, spark, data_dir)


def cleaned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star ratings that staging rounds or discards, with counts."""
    return _changes_by_cleaner(cleaning.clean_rating, spark, data_dir)


def cleaned_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average product ratings that staging rounds or discards, with counts."""
    return _changes_by_cleaner(cleaning.clean_average_rating, spark, data_dir)


def cleaned_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rating counts that staging defaults or discards, with their frequencies."""
    return _changes_by_cleaner(cleaning.clean_rating_count, spark, data_dir)


def cleaned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that staging rounds or discards, with counts."""
    return _changes_by_cleaner(cleaning.clean_price, spark, data_dir)


def _changes_by_cleaner(
    cleaner: Callable[[Column], Column], spark: SparkSession, data_dir: str
) -> DataFrame:
    return _union_feed_results(
        {
            feed: changed_values(read_table(spark, data_dir, feed), rules)
            for feed in RULES
            if (rules := [rule for rule in RULES[feed] if rule.clean is cleaner])
        }
    )


def _union_feed_results(results: dict[Feed, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(feed.name).alias("table_name"), "*")
        for feed, df in results.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
