"""Named queries that validate and profile the incoming delivery in a data folder.

Queries that write output accept a location, which defaults to a new shared scratch folder.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reviewloom.ingest import conformance, details, keys, lines, profile
from reviewloom.ingest.raw_zone import RawZone
from reviewloom.marts.staging import staging_input_schema
from reviewloom.operators.loads import latest_load
from reviewloom.session import run_concurrently
from reviewloom.sources.datasets import read_all_columns, read_feed_lines
from reviewloom.sources.feeds import FEEDS, META_DATA, Feed
from reviewloom.sources.scratch import new_scratch_folder


def for_both_feeds(spark: SparkSession, job: Callable[[Feed], DataFrame]) -> DataFrame:
    """Run `job` on both feeds concurrently and union the results, prepending a `feed` column."""
    results = run_concurrently(spark, job, FEEDS)
    tagged = (
        df.select(lit(feed.name).alias("feed"), "*") for feed, df in zip(FEEDS, results)
    )
    return reduce(DataFrame.unionByName, tagged)


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line as a key-normalised document with its file name. Writes no output."""
    return for_both_feeds(
        spark, lambda feed: _read_valid_documents(spark, data_dir, feed)
    )


def write_jsonl(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Write both feeds to the raw zone and return their line and byte counts by status."""
    zone = RawZone(spark, raw_root or new_scratch_folder(spark, "raw"))

    def write_feed(feed: Feed) -> DataFrame:
        zone.write(feed, read_feed_lines(spark, data_dir, feed))
        return zone.summary(feed)

    return for_both_feeds(spark, write_feed)


def drop_invalid_json(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Write valid lines to the raw zone, and quarantine and return the invalid ones."""
    zone = RawZone(spark, raw_root or new_scratch_folder(spark, "raw"))

    def quarantine_invalid_lines(feed: Feed) -> DataFrame:
        zone.write(feed, read_feed_lines(spark, data_dir, feed))
        return zone.rejects(feed)

    return for_both_feeds(spark, quarantine_invalid_lines)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key dictionary, which maps each raw key to its normalised column name."""
    return for_both_feeds(
        spark, lambda feed: keys.key_dictionary(read_feed_lines(spark, data_dir, feed))
    )


def suffix_colliding_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that get a suffix because they collide with an earlier key in the same object."""
    return for_both_feeds(
        spark,
        lambda feed: keys.find_colliding_keys(read_feed_lines(spark, data_dir, feed)),
    )


def read_json_inferred(
    spark: SparkSession, data_dir: str, raw_root: str | None = None
) -> DataFrame:
    """Write each feed to the raw zone and infer its nested schema, returning one row per field."""
    zone = RawZone(spark, raw_root or new_scratch_folder(spark, "raw"))

    def infer_schema(feed: Feed) -> DataFrame:
        zone.write(feed, read_feed_lines(spark, data_dir, feed))
        return profile.infer_fields(zone.documents(feed))

    return for_both_feeds(spark, infer_schema)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new fields, missing fields and type changes in a delivery before it is loaded.

    The baseline is the declared schema plus all fields in the folder's latest snapshot.
    """

    def detect_drift(feed: Feed) -> DataFrame:
        latest_snapshot = latest_load(read_all_columns(spark, data_dir, feed))
        documents = _read_valid_documents(spark, data_dir, feed)
        return profile.detect_schema_drift(
            documents, feed.record_schema(), latest_snapshot
        )

    return for_both_feeds(spark, detect_drift)


def read_json_declared(
    spark: SparkSession,
    data_dir: str,
    declared_schemas: Mapping[str, StructType] | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Write conforming and mistyped records separately, and report conformance counts per field.

    `declared_schemas` maps feed names to schemas and defaults to the staging input schemas.
    Existing output in `output_root` is never overwritten.
    """
    root = output_root or new_scratch_folder(spark, "checked")

    def validate_feed(feed: Feed) -> DataFrame:
        schema = (declared_schemas or {}).get(feed.name) or staging_input_schema(feed)
        validated = conformance.validate_records(
            _read_valid_documents(spark, data_dir, feed), schema
        )
        stored = conformance.write_validated_records(validated, f"{root}/{feed.name}")
        return conformance.conformance_report(stored)

    return for_both_feeds(spark, validate_feed)


def flatten_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product feed's free-form details into a long-format attribute table."""
    return details.product_attributes(read_feed_lines(spark, data_dir, META_DATA))


def _read_valid_documents(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    parsed = lines.normalize_documents(read_feed_lines(spark, data_dir, feed))
    return parsed.filter(col("reason").isNull()).select("file_name", "document")
