"""Column completeness metrics across loads."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    struct,
)
from pyspark.sql.types import StructType

from reviewloom.ingest.records import UNDECLARED_COLUMN
from reviewloom.ingest.stored import stored_values
from reviewloom.sources.scratch import materialize


def column_completeness(df: DataFrame, drift_threshold: float = 0.1) -> DataFrame:
    """Return the non-null rate per snapshot and field, along with the previous load's rate.

    A feed that drops or renames a key still loads without error but leaves the field all null.
    `shifted` flags rates that changed by more than `drift_threshold`. Nested struct fields, such
    as `details.color`, and undeclared fields are included.
    """
    field_names = list(_field_names(df.drop("run_date", UNDECLARED_COLUMN).schema))
    non_null_counts = array(*(count(name) for name in field_names))
    date_counts_df = materialize(
        df.groupBy("run_date").agg(
            count("*").alias("row_count"), non_null_counts.alias("counts")
        )
    )
    exploded_counts = explode(map_from_arrays(lit(field_names), "counts")).alias(
        "column_name", "filled_rows"
    )
    field_counts_df = date_counts_df.select("run_date", "row_count", exploded_counts)
    if UNDECLARED_COLUMN in df.columns:
        field_counts_df = field_counts_df.unionByName(
            _count_undeclared_fields(df, field_names, date_counts_df)
        )

    fill_rate = col("filled_rows") / col("row_count")
    previous_fill_rate = lag(fill_rate).over(
        Window.partitionBy("column_name").orderBy("run_date")
    )
    return field_counts_df.select(
        "run_date",
        "column_name",
        "row_count",
        "filled_rows",
        fill_rate.alias("filled_share"),
        previous_fill_rate.alias("previous_share"),
        coalesce(
            F.abs(fill_rate - previous_fill_rate) > drift_threshold, lit(False)
        ).alias("shifted"),
    )


def _field_names(schema: StructType) -> Iterator[str]:
    for field in schema:
        yield field.name
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{nested_name}"
                for nested_name in _field_names(field.dataType)
            )


def _count_undeclared_fields(
    df: DataFrame, declared_fields: list[str], date_counts_df: DataFrame
) -> DataFrame:
    """Count non-null values per date for each undeclared field outside arrays, with 0 where absent."""
    path = col("path")
    field_counts_df = (
        stored_values(
            df.select("run_date", UNDECLARED_COLUMN).dropna(), keep=["run_date"]
        )
        .filter(~path.contains("[]") & ~path.isin(declared_fields))
        .groupBy("run_date", path.alias("column_name"))
        .agg(count("json_type").alias("filled_rows"))
    )
    all_dates = date_counts_df.agg(
        collect_list(struct("run_date", "row_count"))
    ).scalar()
    field_dates_df = (
        field_counts_df.select("column_name").distinct().withColumn("dates", all_dates)
    )
    return (
        field_dates_df.select("column_name", inline("dates"))
        .join(field_counts_df, ["run_date", "column_name"], "left")
        .fillna(0, "filled_rows")
    )
