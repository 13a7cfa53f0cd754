"""Import snapshots written by an external tool.

Snapshots are copied into the lake because such tools infer a separate schema for each date, and
Parquet columns can't be read as a different type. The source files are never modified.
"""

import logging
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from reviewloom.plans.load import Lake
from reviewloom.session import run_concurrently
from reviewloom.sources import snapshots
from reviewloom.sources.feeds import FEEDS, Feed
from reviewloom.sources.literals import literal_table

logger = logging.getLogger(__name__)


def import_lake(source_root: str, lake: Lake) -> None:
    """Copy and register the `source_root/<feed>/run_date=...` partitions missing from the lake.

    Columns are matched by name, and an all-null column takes its type from the other partitions.
    The job fails if a partition has no readable files or is incompatible with the table schema.
    The external tool must not write during the import, since it leaves no completion markers.
    """
    run_concurrently(
        lake.spark,
        lambda feed: _import_feed(f"{source_root}/{feed.name}", lake, feed),
        FEEDS,
    )
    run_concurrently(lake.spark, lake.register, FEEDS)


def _import_feed(source_path: str, lake: Lake, feed: Feed) -> None:
    spark = lake.spark
    target_path = lake.table_path(feed)
    existing_dates = snapshots.list_complete_dates(spark, target_path)
    new_snapshots = {
        run_date: spark.read.parquet(
            snapshots.snapshot_folder(source_path, run_date), mergeSchema=True
        )
        for run_date in snapshots.list_folder_dates(spark, source_path)
        if run_date not in existing_dates
    }
    target_schema = (
        snapshots.table_schema(spark, target_path, existing_dates)
        if existing_dates
        else feed.table_schema()
    )
    schemas = [target_schema, *(df.schema for df in new_snapshots.values())]
    non_string_columns = {
        f.name for schema in schemas for f in schema if f.dataType != StringType()
    }
    new_snapshots = {
        run_date: _drop_untyped_columns(df, non_string_columns, run_date)
        for run_date, df in new_snapshots.items()
    }
    template_df = _union_all(
        [literal_table(spark, [], target_schema.toDDL()), *new_snapshots.values()]
    ).limit(0)
    if not _is_schema_superset(template_df.schema, target_schema):
        raise ValueError(
            f"the types of {source_path} don't fit {target_schema.toDDL()}"
        )

    run_concurrently(
        spark,
        lambda run_date: lake.write_snapshot(
            feed, _union_all([template_df, new_snapshots[run_date]]), run_date
        ),
        new_snapshots,
    )
    logger.info("adopted %d dates of %s", len(new_snapshots), source_path)


def _drop_untyped_columns(
    df: DataFrame, non_string_columns: set[str], run_date: date
) -> DataFrame:
    """Drop all-null columns that were inferred as strings but have another type elsewhere."""
    untyped_columns = [
        f.name
        for f in df.schema
        if f.dataType == StringType() and f.name in non_string_columns
    ]
    if (
        untyped_columns
        and not df.filter(coalesce(*untyped_columns).isNotNull()).isEmpty()
    ):
        raise ValueError(
            f"can't adopt {run_date}: there is text in one of the columns {untyped_columns}"
        )
    return df.drop(*untyped_columns)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_schema_superset(actual: DataType, expected: DataType) -> bool:
    """Return whether `actual` matches `expected`, allowing additional fields."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        return all(
            _is_schema_superset(actual[field.name].dataType, field.dataType)
            for field in expected
        )
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _is_schema_superset(actual.elementType, expected.elementType)
    return actual == expected
