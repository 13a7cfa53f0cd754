"""Read the input tables for the named queries from a data directory.

Previously loaded snapshots come from the Parquet tables `reviews.parquet` and `meta_data.parquet`
or, if the directory is a data lake root, from the lake's complete snapshots. Raw lines for the next
delivery are in `review_feed.parquet` and `meta_feed.parquet`, which only the feed queries need.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators.sizing import repartition_if_small
from reviewloom.sources import files
from reviewloom.sources.feeds import META_DATA, REVIEWS, Feed
from reviewloom.sources.snapshots import list_complete_dates, read_snapshots

_LINE_TABLES = {REVIEWS: "review_feed", META_DATA: "meta_feed"}
_LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"


def get_snapshots_path(lake_root: str, feed: Feed) -> str:
    """Return the path to a feed's snapshots in the lake."""
    return f"{lake_root}/snapshots/{feed.name}"


def read_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all snapshots of a feed using its declared schema."""
    table_path = _table_path(data_dir, feed)
    if files.exists(spark, table_path):
        return spark.read.schema(feed.table_schema()).parquet(table_path)
    return read_snapshots(
        spark, get_snapshots_path(data_dir, feed), feed.table_schema()
    )


def read_all_columns(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all snapshots of a feed using the file schema, including undeclared columns."""
    table_path = _table_path(data_dir, feed)
    if files.exists(spark, table_path):
        return spark.read.parquet(table_path)
    return read_snapshots(spark, get_snapshots_path(data_dir, feed))


def read_for_latest_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed like `read_table`, for jobs that filter to the latest load.

    For a lake, only the latest non-empty snapshot is read. Finding that date by scanning the full
    table would open every file from every earlier load.
    """
    if not files.exists(spark, _table_path(data_dir, feed)):
        path = get_snapshots_path(data_dir, feed)
        for run_date in reversed(list_complete_dates(spark, path)):
            snapshot_df = read_snapshots(spark, path, feed.table_schema(), [run_date])
            if not snapshot_df.isEmpty():
                return snapshot_df
    return read_table(spark, data_dir, feed)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all review snapshots."""
    return read_table(spark, data_dir, REVIEWS)


def read_meta_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all product listing snapshots."""
    return read_table(spark, data_dir, META_DATA)


def read_feed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read `line_id`, `file_name` and `raw_line` for every line in a feed's next delivery."""
    lines_df = spark.read.schema(_LINE_SCHEMA).parquet(
        f"{data_dir}/{_LINE_TABLES[feed]}.parquet"
    )
    return repartition_if_small(lines_df)


def _table_path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.name}.parquet"
