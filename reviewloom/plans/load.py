"""The load job: ingest gzipped feeds into the raw zone, then write and register dated snapshots."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reviewloom.ingest.lines import trace_record_lineage
from reviewloom.ingest.queries import for_both_feeds
from reviewloom.ingest.raw_zone import RawZone
from reviewloom.ingest.records import apply_declared_schema
from reviewloom.marts.staging import join_product_data, stage_products, stage_reviews
from reviewloom.plans.build import build_marts
from reviewloom.session import run_concurrently
from reviewloom.sources import catalog, snapshots
from reviewloom.sources.datasets import get_snapshots_path
from reviewloom.sources.deliveries import read_lines
from reviewloom.sources.feeds import FEEDS, META_DATA, REVIEWS, Feed
from reviewloom.sources.receipts import close_receipt, compute_receipt, write_once
from reviewloom.sources.scratch import new_scratch_folder
from reviewloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """A data lake with a raw zone at `root/raw` and tables `database.<feed>` at `root/snapshots/<feed>`."""

    spark: SparkSession
    root: str
    database: str = "lake"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake with its own database in the session's shared scratch folder."""
        root = new_scratch_folder(spark, "lake")
        return cls(spark, root, root.rpartition("/")[2])

    @property
    def raw_zone(self) -> RawZone:
        """The raw zone, which holds the normalised lines of the latest delivery."""
        return RawZone(self.spark, f"{self.root}/raw")

    def table_name(self, feed: Feed) -> str:
        """Return the qualified name of the feed's catalog table."""
        return f"{self.database}.{feed.name}"

    def table_path(self, feed: Feed) -> str:
        """Return the root path of the feed's snapshots."""
        return get_snapshots_path(self.root, feed)

    def write_snapshot(self, feed: Feed, df: DataFrame, run_date: date) -> None:
        """Overwrite one date partition. It is hidden from table readers until `register` is called."""
        catalog.drop_partitions(self.spark, self.table_name(feed), [run_date])
        snapshots.write_snapshot(df, self.table_path(feed), run_date)

    def import_history(self, feed: Feed, history_df: DataFrame) -> None:
        """Write and register historical snapshots from a DataFrame with a `run_date` column."""
        snapshots.write_snapshots(history_df, self.table_path(feed))
        self.register(feed)

    def register(self, feed: Feed) -> None:
        """Sync the feed's catalog table with its completed snapshots."""
        catalog.register_snapshot_table(
            self.spark,
            self.table_name(feed),
            self.table_path(feed),
            feed.table_schema(),
        )

    def scan(self, feed: Feed, as_of: date | None = None) -> DataFrame:
        """Read all registered snapshots, or only the latest one on or before `as_of`."""
        return catalog.scan_snapshots(self.spark, self.table_name(feed), as_of)


def ingest_feeds(
    deliveries: Mapping[Feed, str],
    raw_zone: RawZone,
    receipts: Mapping[Feed, str] | None = None,
) -> None:
    """Validate and normalise the gzip files of each delivery into the raw zone.

    Feeds already ingested by an interrupted load with the same `receipts` are skipped.
    """

    def ingest(feed: Feed) -> None:
        rejected_count = raw_zone.write(
            feed, read_lines(raw_zone.spark, deliveries[feed])
        )
        if rejected_count:
            logger.warning(
                "%d lines of %s are quarantined in %s",
                rejected_count,
                feed.name,
                raw_zone.root,
            )

    def ingest_once(feed: Feed) -> None:
        folder = _raw_folder(raw_zone, feed)
        receipt = (receipts or {}).get(feed)
        write_once(raw_zone.spark, folder, receipt, lambda: ingest(feed))

    run_concurrently(raw_zone.spark, ingest_once, deliveries)


def store_feed_lineage(
    deliveries: Mapping[Feed, str], warehouse: Warehouse
) -> DataFrame:
    """Write the source file and line number of every record and rejected line to `feed_lineage`."""
    spark = warehouse.spark
    lineage_df = for_both_feeds(
        spark,
        lambda feed: trace_record_lineage(
            read_lines(spark, deliveries[feed], numbered=True)
        ),
    )
    return warehouse.store("feed_lineage", lineage_df)


def convert_feed(lake: Lake, feed: Feed, run_date: date | None = None) -> None:
    """Write a feed's raw-zone documents as the snapshot for `run_date`, which defaults to today."""
    records_df = apply_declared_schema(
        lake.raw_zone.documents(feed), feed.record_schema()
    )
    run_date = run_date or snapshots.today()
    snapshots.require_owned_snapshots(lake.spark, lake.table_path(feed))
    snapshots.claim_date(lake.spark, lake.table_path(feed), run_date)
    lake.write_snapshot(feed, records_df, run_date)


def convert_and_catalog(
    lake: Lake,
    feeds: Collection[Feed],
    run_date: date,
    receipts: Mapping[Feed, str] | None = None,
) -> None:
    """Convert the feeds and, once all have succeeded, register the new partitions in the catalog.

    Snapshots already completed by an interrupted load with the same `receipts` are not rewritten.
    """

    def convert_once(feed: Feed) -> None:
        folder = _snapshot_folder(lake, feed, run_date)
        receipt = (receipts or {}).get(feed)
        write_once(
            lake.spark, folder, receipt, lambda: convert_feed(lake, feed, run_date)
        )

    run_concurrently(lake.spark, convert_once, feeds)
    run_concurrently(lake.spark, lake.register, feeds)
    logger.info("loaded %s into %s", run_date, lake.root)


def load_feeds(
    deliveries: Mapping[Feed, str], lake: Lake, run_date: date | None = None
) -> date:
    """Ingest, convert and register the deliveries under one run date, and return that date.

    Each stage starts only after the previous one succeeds for every feed, so the catalog never
    exposes a partial snapshot. To resume an interrupted load, rerun it with the same date; completed
    work is reused for feeds whose files are unchanged. Rerunning a completed load reprocesses it.
    """
    run_date = run_date or snapshots.today()
    receipts = {
        feed: compute_receipt(lake.spark, location, run_date.isoformat(), feed.fields)
        for feed, location in deliveries.items()
    }
    ingest_feeds(deliveries, lake.raw_zone, receipts)
    convert_and_catalog(lake, deliveries, run_date, receipts)
    for feed, receipt in receipts.items():
        close_receipt(lake.spark, _snapshot_folder(lake, feed, run_date), receipt)
        close_receipt(lake.spark, _raw_folder(lake.raw_zone, feed), receipt)
    return run_date


def feeds_to_marts(
    deliveries: Mapping[Feed, str], lake: Lake, run_date: date | None = None
) -> dict[str, DataFrame]:
    """Load both feeds, then build all marts into `root/marts` from the date just loaded.

    Every load is a full reload, so including earlier snapshots would double-count reviews.
    """
    run_date = load_feeds(deliveries, lake, run_date)
    warehouse = Warehouse(lake.spark, f"{lake.root}/marts", lake.database)
    return build_marts(*(lake.scan(feed, run_date) for feed in FEEDS), warehouse)


def read_joined_as_of(lake: Lake, as_of: date) -> DataFrame:
    """Return the joined view as of the given date, reading one snapshot of each table."""
    reviews = stage_reviews(lake.scan(REVIEWS, as_of), "run_date")
    return join_product_data(reviews, stage_products(lake.scan(META_DATA, as_of)))


def _raw_folder(raw_zone: RawZone, feed: Feed) -> str:
    return f"{raw_zone.root}/{feed.name}"


def _snapshot_folder(lake: Lake, feed: Feed, run_date: date) -> str:
    return snapshots.snapshot_folder(lake.table_path(feed), run_date)
