"""Flatten the product feed's free-form `details` to long format, avoiding many sparse columns."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewloom.functions.cleaning import clean_text
from reviewloom.ingest.documents import Line, walk_json, extract_records
from reviewloom.ingest.parsing import flat_map_lines

_ATTRIBUTE_SCHEMA = (
    "record_no int, attribute string, parent_asin string, "
    "text_value string, number_value string, flag_value boolean"
)


def product_attributes(lines: DataFrame) -> DataFrame:
    """Return one row per non-null scalar at any depth in each record's `details` object.

    `attribute` is the scalar's path, such as `sales_rank.shoes` or `care_symbols[1]`. Exactly one
    of the three value columns is populated, depending on the scalar's JSON type.
    """
    return flat_map_lines(
        lines, _extract_attributes, _ATTRIBUTE_SCHEMA, keep=["line_id"]
    ).withColumns(
        {
            "parent_asin": clean_text(col("parent_asin")),
            # Numbers are passed as strings because JSON integers can overflow any fixed-width type.
            "number_value": col("number_value").cast("double"),
        }
    )


def _extract_attributes(line: Line) -> Iterator[tuple]:
    for record_no, record in enumerate(extract_records(line.value) or (), start=1):
        details = record.get("details")
        parent_asin = record.get("parent_asin")
        if not isinstance(details, dict):
            continue
        for path, value in walk_json(details, "", indexed=True):
            row_prefix = (
                record_no,
                path[1:],
                parent_asin if isinstance(parent_asin, str) else None,
            )
            if isinstance(value, str):
                yield *row_prefix, value, None, None
            elif isinstance(value, bool):
                yield *row_prefix, None, None, value
            elif isinstance(value, (int, float)):
                yield *row_prefix, None, repr(value), None
