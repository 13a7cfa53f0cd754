"""Build small DataFrames from literal values."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
