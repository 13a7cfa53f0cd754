"""The values of stored snapshots as they were delivered, whether they are declared or not."""

import sys
from collections.abc import Iterator, Sequence
from decimal import Decimal
from math import isfinite
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, VariantVal

from reviewloom.ingest import documents
from reviewloom.ingest.documents import TYPE_NAMES, field_values
from reviewloom.ingest.records import CORRUPT_RECORD_COLUMN, UNDECLARED_COLUMN
from reviewloom.session import register_modules_by_value

# A variant is nested a thousand levels at most, and reading one level takes a few calls.
_RECURSION_LIMIT = 5_000


def stored_values(table: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A row for every value at any depth, after its record's `keep` columns.

    It has the value's `path` and `json_type`, and as `number` the value of a finite number or flag.
    """
    register_modules_by_value(__name__, documents.__name__)
    described = StructType.fromDDL("path string, json_type string, number double")
    columns = table.drop(*keep, UNDECLARED_COLUMN, CORRUPT_RECORD_COLUMN).columns
    rest = (
        col(UNDECLARED_COLUMN)
        if UNDECLARED_COLUMN in table.columns
        else lit(None).cast("variant")
    )
    output = StructType([*(table.schema[name] for name in keep), *described])
    types = to_arrow_schema(described).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
        for batch in batches:
            records = zip(
                batch.select(columns).to_pylist(), batch[UNDECLARED_COLUMN].to_pylist()
            )
            rows = [
                (origin, path, *_type_and_number(value))
                for origin, (known, rest) in enumerate(records)
                for path, value in field_values(
                    _delivered(known, _variant_to_dict(rest))
                )
            ]
            if rows:
                origins, *found = zip(*rows)
                kept = batch.select(keep).take(list(origins)).columns
                yield pa.record_batch(
                    [*kept, *map(pa.array, found, types)], names=output.names
                )

    return table.select(*keep, *columns, rest.alias(UNDECLARED_COLUMN)).mapInArrow(
        run, output
    )


def _variant_to_dict(variant: dict | None) -> dict:
    value = variant and VariantVal(variant["value"], variant["metadata"]).toPython()
    return value if isinstance(value, dict) else {}


def _delivered(known: Any, rest: Any) -> Any:
    """Put what was left over back in its place among the declared fields."""
    if isinstance(known, dict) and isinstance(rest, dict):
        return known | {
            name: _delivered(known.get(name), value) for name, value in rest.items()
        }
    if isinstance(known, list) and isinstance(rest, list):
        return list(map(_delivered, known, rest))
    return known if rest is None else rest


def _type_and_number(value: Any) -> tuple[str | None, float | None]:
    if isinstance(value, Decimal):
        value = int(value) if value.as_tuple().exponent >= 0 else float(value)
    is_number = isinstance(value, (int, float)) and isfinite(value)
    return TYPE_NAMES.get(type(value)), float(value) if is_number else None
