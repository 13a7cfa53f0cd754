"""Erase user data from the lake and its downstream marts."""

import json
import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, sha2, split

from reviewloom.ingest.documents import Line, extract_records
from reviewloom.ingest.parsing import flat_map_lines
from reviewloom.ingest.raw_zone import RawZone
from reviewloom.marts.staging import clean_text_column
from reviewloom.operators.loads import load_dates
from reviewloom.plans.build import TOP_REVIEWS_MART, build_marts
from reviewloom.plans.load import Lake
from reviewloom.session import run_concurrently
from reviewloom.sources import catalog, files, snapshots
from reviewloom.sources.feeds import FEEDS, REVIEWS
from reviewloom.sources.rewrites import staging_folder, commit_rewrites
from reviewloom.sources.scratch import materialize
from reviewloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def erase_reviewers(
    lake: Lake, warehouse: Warehouse, reviewers: DataFrame
) -> DataFrame:
    """Delete every review whose `user_id` is in `reviewers`, then rebuild the marts.

    Return this run's `erased_rows` count per `run_date` and product. Snapshots with no matching
    reviews are left untouched. If interrupted, rerun the job; it first commits the pending snapshot
    rewrite. Source deliveries outside the lake and streaming tables are not covered.
    """
    spark, path = lake.spark, lake.table_path(REVIEWS)
    non_null_reviewers_df = reviewers.filter(col("user_id").isNotNull())
    # Drop blank IDs after materializing, or Spark pushes the filter and cleaning down to every source row.
    accounts_df = (
        materialize(
            non_null_reviewers_df.select(clean_text_column("user_id")).distinct()
        )
        .dropna()
        .toDF("account")
    )
    join_condition = clean_text_column("user_id") == col("account")
    commit_rewrites(spark, path)
    if snapshots.list_folder_dates(spark, path) != snapshots.list_complete_dates(
        spark, path
    ):
        raise FileNotFoundError(
            f"a stopped load has left reviews in {path}; run it again first"
        )
    run_concurrently(spark, lake.register, FEEDS)

    matched_reviews_df = lake.scan(REVIEWS).join(accounts_df, join_condition, "semi")
    by_product = matched_reviews_df.groupBy(
        "run_date", clean_text_column("parent_asin")
    )
    erased_counts_df = materialize(by_product.agg(count("*").alias("erased_rows")))

    def stage_rewrite(run_date: date) -> None:
        snapshot_df = spark.read.parquet(snapshots.snapshot_folder(path, run_date))
        snapshots.write_snapshot(
            snapshot_df.join(accounts_df, join_condition, "anti"),
            staging_folder(path),
            run_date,
        )

    affected_dates = load_dates(erased_counts_df)
    run_concurrently(spark, stage_rewrite, affected_dates)
    catalog.drop_partitions(spark, lake.table_name(REVIEWS), affected_dates)
    commit_rewrites(spark, path)
    lake.register(REVIEWS)
    _erase_from_raw_zone(lake, accounts_df)

    marts = build_marts(*map(lake.scan, FEEDS), warehouse)
    # The warehouse retains the previous build, and this mart contains review text. Replace that
    # build with an empty one that is never published.
    warehouse.release().stage(TOP_REVIEWS_MART, marts[TOP_REVIEWS_MART].limit(0))
    logger.info(
        "erased reviews from %d snapshots of %s", len(affected_dates), lake.root
    )
    return erased_counts_df


def _erase_from_raw_zone(lake: Lake, accounts_df: DataFrame) -> None:
    """Delete the accounts' records and any rejected lines that contain one of their IDs in quotes."""
    raw_zone = lake.raw_zone
    commit_rewrites(lake.spark, raw_zone.root)
    if not files.exists(lake.spark, f"{raw_zone.root}/{REVIEWS.name}"):
        return
    lines_df = raw_zone.documents(REVIEWS).toDF("raw_line")
    records_df = flat_map_lines(
        lines_df, _records_with_author, "document string, user_id string", raw_keys=True
    )
    documents_df = records_df.join(
        accounts_df, clean_text_column("user_id") == col("account"), "anti"
    )
    rejects_df = raw_zone.rejects(REVIEWS).withColumn("line", sha2("raw_line", 256))
    tokens_df = rejects_df.select(
        "line", explode(split("raw_line", "[\"']")).alias("user_id")
    )
    matched_lines_df = tokens_df.join(
        accounts_df, clean_text_column("user_id") == col("account"), "semi"
    )
    retained_df = documents_df.unionByName(
        rejects_df.join(matched_lines_df, "line", "anti"), allowMissingColumns=True
    )
    RawZone(lake.spark, staging_folder(raw_zone.root)).store(REVIEWS, retained_df)
    commit_rewrites(lake.spark, raw_zone.root)


def _records_with_author(line: Line) -> Iterator[tuple]:
    for record in extract_records(line.value) or [line.value]:
        user_id = record.get("user_id") if isinstance(record, dict) else None
        yield json.dumps(record), None if user_id is None else str(user_id)
