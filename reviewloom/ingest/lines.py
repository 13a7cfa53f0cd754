"""Validate feed lines and normalise their JSON keys."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, make_valid_utf8

from reviewloom.functions.cleaning import clean_text
from reviewloom.ingest.documents import (
    BLANK,
    OBJECT,
    OTHER,
    REJECTED,
    Line,
    extract_records,
)
from reviewloom.ingest.parsing import flat_map_lines

REJECT_SCHEMA = "raw_line binary, reason string"


def normalize_documents(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a normalised `document` or a rejected row.

    A valid line contains exactly one JSON value. Keys are normalised at every depth, values and
    order are preserved, and the output is ASCII. Rejected rows have a `reason` and the `raw_line`.
    This is not idempotent: a second pass would turn the suffix `__dup_1` into `_dup_1`.
    """
    schema = f"document string, {REJECT_SCHEMA}"
    return decode_raw_line(
        flat_map_lines(lines, _document_or_reject, schema, ["file_name"])
    )


def decode_raw_line(parsed: DataFrame) -> DataFrame:
    """Decode the `raw_line` of rejected rows to a string, replacing invalid UTF-8 sequences."""
    return parsed.withColumn(
        "raw_line", make_valid_utf8(col("raw_line").cast("string"))
    )


def audit_feed_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind: blank, rejected, JSON object or other JSON value."""
    classified = flat_map_lines(
        lines, _kind_and_length, "kind string, length int", keep=["file_name"]
    )
    return classified.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *(
            count_if(col("kind") == kind).alias(f"{kind}_lines")
            for kind in (BLANK, REJECTED, OBJECT, OTHER)
        ),
        F.max("length").alias("longest_line"),
    )


def trace_record_lineage(numbered_lines: DataFrame) -> DataFrame:
    """Return the source location and `outcome` of each record and each other non-blank line.

    Records are numbered from 1 within a line and include their product key. Lines with the outcome
    `rejected` or `other` have `record_no` 0.
    """
    schema = "record_no int, outcome string, parent_asin string"
    lineage = flat_map_lines(
        numbered_lines, _extract_outcomes, schema, keep=["file_name", "line_no"]
    )
    return lineage.withColumn("parent_asin", clean_text(col("parent_asin")))


def _extract_outcomes(line: Line) -> Iterator[tuple]:
    if not (records := extract_records(line.value)) and line.kind != BLANK:
        yield 0, line.kind, None
    for record_no, record in enumerate(records or (), start=1):
        parent_asin = record.get("parent_asin")
        yield record_no, "record", parent_asin if isinstance(parent_asin, str) else None


def _document_or_reject(line: Line) -> Iterator[tuple]:
    if line.kind == REJECTED:
        yield None, line.raw, line.reason
    elif line.kind != BLANK:
        yield json.dumps(line.value), None, None


def _kind_and_length(line: Line) -> Iterator[tuple]:
    yield line.kind, line.length
