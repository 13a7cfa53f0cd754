"""Helpers for running vectorized functions over a task's texts in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom.llm.arrays import chunk_by_size
from reviewloom.session import register_modules_by_value

SLICE_BYTES = 2**19

# Result columns, each a list, a NumPy array or an Arrow array.
Columns = Sequence[Sequence]


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to slices of `df` with about `SLICE_BYTES` of `text` each and return its rows.

    Longer texts are never split, and null texts are passed as empty strings.
    """
    register_modules_by_value(__package__)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slices(batch["text"], SLICE_BYTES):
                yield from (
                    _to_record_batch(result, schema)
                    for result in func(batch[row_slice])
                )

    return df.withColumn("text", _sanitize_text("text")).mapInArrow(
        map_batches, schema_ddl
    )


def make_text_udf(
    func: Callable[..., Columns], schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that maps text columns to a struct described by `schema_ddl`."""
    register_modules_by_value(__package__)
    result_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def text_udf(*texts: pa.Array) -> pa.Array:
        results = (
            func(*(text[row_slice] for text in texts))
            for row_slice in _slices(texts[0], slice_bytes)
        )
        return pa.concat_arrays(
            [_to_record_batch(result, schema).to_struct_array() for result in results]
        )

    return lambda *texts: text_udf(*map(_sanitize_text, texts))


def column_ddl(df: DataFrame, column: str) -> str:
    """Return a column's name and type as a DDL string."""
    return f"{column} {df.schema[column].dataType.simpleString()}"


def _sanitize_text(text: Column | str) -> Column:
    return coalesce(make_valid_utf8(text), lit(""))


def _slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
