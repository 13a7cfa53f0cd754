"""Parse normalised documents into typed records.

An object produces one record, and an array of objects produces one per element. Any other document
produces one record with all fields null. Scalars are cast to their declared type, or to null if
they cannot be parsed. String fields store non-string values as JSON text.
"""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, from_json, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from reviewloom.functions.json_text import parse_scalar
from reviewloom.ingest.documents import BLANK, REJECTED, Line, extract_records
from reviewloom.ingest.lines import REJECT_SCHEMA, decode_raw_line
from reviewloom.ingest.parsing import Extractor, flat_map_lines

UNDECLARED_COLUMN = "_undeclared"
CORRUPT_RECORD_COLUMN = "_corrupt_record"

# The JSON form of a declared type: a Python type, a list with one element shape, or a dict of
# field shapes.
Shape = type | list | dict

_SCALAR_SHAPES = {BooleanType: bool, IntegralType: int, FractionalType: float}


def apply_declared_schema(documents: DataFrame, schema: StructType) -> DataFrame:
    """Parse each `document` into records matching `schema`, plus two columns for rescued data.

    `UNDECLARED_COLUMN` is a variant holding extra fields at any depth and values with mismatched
    types, with their original nesting and types. This keeps the output schema stable as a feed adds
    keys and avoids schema inference. `CORRUPT_RECORD_COLUMN` holds the text of any document that
    cannot be read as records.
    """
    string_schema = (
        _with_text_scalars(schema)
        .add(UNDECLARED_COLUMN, "string")
        .add(CORRUPT_RECORD_COLUMN, "string")
    )
    lines = documents.select(col("document").alias("raw_line"))
    raw_records = flat_map_lines(
        lines,
        _make_record_splitter(_to_shape(schema)),
        string_schema.toDDL(),
        raw_keys=True,
    )
    return raw_records.withColumns(
        {
            **_parse_scalar_columns(schema),
            UNDECLARED_COLUMN: _parse_variant(col(UNDECLARED_COLUMN)),
        }
    )


def parse_records(lines: DataFrame, scalar_schema: StructType) -> DataFrame:
    """Parse each record's top-level `scalar_schema` fields directly from feed lines in one pass.

    Every row includes its `file_name`. A rejected line produces a row with `raw_line` and `reason`.
    """
    schema = ", ".join(
        [*(f"{name} string" for name in scalar_schema.names), REJECT_SCHEMA]
    )
    raw_records = flat_map_lines(
        lines, _make_field_extractor(scalar_schema.names), schema, keep=["file_name"]
    )
    return decode_raw_line(raw_records).withColumns(
        _parse_scalar_columns(scalar_schema)
    )


def parse_valid_records(lines: DataFrame, scalar_schema: StructType) -> DataFrame:
    """Like `parse_records`, but without the rejected lines."""
    return (
        parse_records(lines, scalar_schema)
        .filter(col("reason").isNull())
        .drop("raw_line", "reason")
    )


def _parse_scalar_columns(schema: StructType) -> dict[str, Column]:
    return {
        field.name: parse_scalar(col(field.name), field.dataType) for field in schema
    }


def _parse_variant(text: Column) -> Column:
    """Parse JSON to a variant, accepting NaN unlike `parse_json`. Overly nested JSON stays text."""
    wrapped = concat(lit('{"value": '), text, lit("}"))
    return coalesce(from_json(wrapped, "value variant")["value"], text.cast("variant"))


def _with_text_scalars(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, _with_text_scalars(f.dataType)) for f in data_type
        ]
        return StructType(fields)
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_text_scalars(data_type.elementType))
    return StringType()


def _to_shape(data_type: DataType) -> Shape:
    if isinstance(data_type, StructType):
        return {field.name: _to_shape(field.dataType) for field in data_type}
    if isinstance(data_type, ArrayType):
        return [_to_shape(data_type.elementType)]
    return next(
        (
            s
            for spark_type, s in _SCALAR_SHAPES.items()
            if isinstance(data_type, spark_type)
        ),
        str,
    )


def _make_record_splitter(shape: dict[str, Shape]) -> Extractor:
    def extract(line: Line) -> Iterator[tuple]:
        if (records := extract_records(line.value)) is None:
            yield *[None] * len(shape), None, line.raw or json.dumps(line.value)
        for record in records or ():
            declared, undeclared = _split_by_shape(record, shape)
            yield *map(declared.get, shape), undeclared and json.dumps(undeclared), None

    return extract


def _split_by_shape(value: Any, shape: Shape) -> tuple[Any, Any]:
    """Split a value into its declared part (scalars as text) and any extra or mistyped data."""
    value_type = type(value)
    if value_type is shape or (value_type is int and shape is float):
        return value if value_type is str else str(value).lower(), None
    if type(shape) is type:
        return _as_text(value), value
    if value_type is not type(shape):
        return None, value
    if value_type is list:
        parts = [_split_by_shape(element, shape[0]) for element in value]
        extras = [undeclared for _, undeclared in parts]
        return [declared for declared, _ in parts], (
            extras if extras.count(None) < len(extras) else None
        )
    declared, undeclared = {}, {}
    for name, child in value.items():
        if name in shape:
            declared[name], child = _split_by_shape(child, shape[name])
        if child is not None or name not in shape:
            undeclared[name] = child
    return declared, undeclared or None


def _make_field_extractor(names: list[str]) -> Extractor:
    def extract(line: Line) -> Iterator[tuple]:
        if line.kind == REJECTED:
            yield *[None] * len(names), line.raw, line.reason
        elif line.kind != BLANK:
            records = extract_records(line.value)
            for record in [{}] if records is None else records:
                yield *[_as_text(record.get(name)) for name in names], None, None

    return extract


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
