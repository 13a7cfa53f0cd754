"""Apply an extractor function to parsed feed lines, one Arrow batch at a time."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom.ingest import documents
from reviewloom.ingest.documents import Line
from reviewloom.session import register_modules_by_value

Extractor = Callable[[Line], Iterable[tuple]]


def flat_map_lines(
    lines: DataFrame,
    extract: Extractor,
    schema: str,
    keep: Sequence[str] = (),
    raw_keys: bool = False,
) -> DataFrame:
    """Return one row per tuple `extract` yields for a `raw_line`, prefixed by its `keep` columns.

    `extract` receives documents with normalised keys unless `raw_keys` is set.
    """
    extracted_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(extracted_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows = [], []
            for source_index, line in enumerate(_parse_batch(batch, raw_keys)):
                for row in extract(line):
                    source_indices.append(source_index)
                    rows.append(row)
            if rows:
                passthrough = batch.select(keep).take(source_indices).columns
                columns = [*passthrough, *_to_arrow_columns(rows, arrow_schema)]
                yield pa.record_batch(columns, names=[*keep, *arrow_schema.names])

    output_schema = StructType(
        [*(lines.schema[name] for name in keep), *extracted_schema]
    )
    return _prepare_task_input(lines, keep, extract).mapInArrow(
        process_batches, output_schema
    )


def count_in_lines(
    lines: DataFrame, extract: Extractor, schema: str, raw_keys: bool = False
) -> DataFrame:
    """Count the `occurrences` of each distinct tuple that `extract` yields across all lines.

    Each batch is pre-aggregated in Python to reduce the number of rows sent to the JVM.
    """
    output_schema = StructType.fromDDL(f"{schema}, occurrences bigint")
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for line in _parse_batch(batch, raw_keys):
                counts.update(extract(line))
            if rows := [(*row, count) for row, count in counts.items()]:
                yield pa.record_batch(
                    _to_arrow_columns(rows, arrow_schema), schema=arrow_schema
                )

    partial_counts = _prepare_task_input(lines, (), extract).mapInArrow(
        process_batches, output_schema
    )
    return partial_counts.groupBy(*output_schema.names[:-1]).agg(
        F.sum("occurrences").alias("occurrences")
    )


def _prepare_task_input(
    lines: DataFrame, keep: Sequence[str], extract: Extractor
) -> DataFrame:
    register_modules_by_value(__name__, documents.__name__, extract.__module__)
    # Cast to binary so that invalid UTF-8 reaches the parser instead of failing the batch.
    return lines.select(*keep, col("raw_line").cast("binary").alias("_bytes"))


def _parse_batch(batch: pa.RecordBatch, raw_keys: bool) -> Iterator[Line]:
    decoder = json.JSONDecoder(
        object_hook=None if raw_keys else documents.with_stored_keys
    )
    return (documents.parse_line(raw, decoder) for raw in batch["_bytes"].to_pylist())


def _to_arrow_columns(rows: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [
        _to_arrow_array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, arrow_type)
    except UnicodeEncodeError:
        return pa.array(_replace_lone_surrogates(list(values)), arrow_type)


def _replace_lone_surrogates(value: object) -> object:
    """Replace lone surrogates with "?", as Spark does. JSON allows them, but UTF-8 does not."""
    if isinstance(value, list):
        return [_replace_lone_surrogates(element) for element in value]
    if isinstance(value, dict):
        return {name: _replace_lone_surrogates(child) for name, child in value.items()}
    return value.encode(errors="replace") if isinstance(value, str) else value
