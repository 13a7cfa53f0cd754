"""Infer a feed's nested schema from all its records and report it as a table of field paths.

The result is a DataFrame rather than a schema object, so it scales to free-form objects with any
number of keys.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from reviewloom.functions.measures import total
from reviewloom.ingest.documents import TYPE_NAMES, Line, field_values, extract_records
from reviewloom.ingest.parsing import count_in_lines
from reviewloom.ingest.records import CORRUPT_RECORD_COLUMN
from reviewloom.ingest.stored import stored_values
from reviewloom.sources.literals import literal_table
from reviewloom.sources.scratch import materialize, materialize_with_metrics


def infer_fields(documents: DataFrame) -> DataFrame:
    """Return the `data_type` and non-null `value_count` of each `path`, such as `images[].thumb`.

    A mix of integers and floats widens to double. Other mixed types and all-null fields fall back
    to string, and their nested paths are dropped. Objects that are always empty are omitted.
    """
    fields = (
        _count_observed_types(documents)
        .groupBy("path")
        .agg(_inferred_data_type(), _value_count())
    )
    return _prune_paths(materialize(fields))


def profile_undeclared_fields(
    snapshot: DataFrame, declared_schema: StructType
) -> DataFrame:
    """Profile the snapshot's numeric and boolean fields that are not in `declared_schema`.

    Types are inferred as in `infer_fields`. The min, max and mean use finite values only.
    """
    is_boolean = col("json_type") == "boolean"
    numeric_value = when(~is_boolean, col("number"))
    stored_types = snapshot.dtypes
    known_schema = StructType(
        [
            f
            for f in declared_schema
            if (f.name, f.dataType.simpleString()) in stored_types
        ]
    )
    values = stored_values(_select_undeclared_data(snapshot, known_schema)).withColumn(
        "occurrences", lit(1)
    )
    fields = values.groupBy("path").agg(
        _inferred_data_type(),
        _value_count(),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        avg(numeric_value).alias("avg_value"),
        F.sum(when(is_boolean, col("number").cast("int"))).alias("true_values"),
    )
    fields, metrics = materialize_with_metrics(
        fields, strays=_type_mismatches(known_schema)
    )
    if mixed_paths := _find_mixed_type_paths(
        snapshot, known_schema, dict(metrics["strays"])
    ):
        data_type = when(col("path").isin(mixed_paths), "string").otherwise(
            col("data_type")
        )
        fields = fields.withColumn("data_type", data_type)
    profiled_fields = _prune_paths(fields).filter(
        "data_type IN ('bigint', 'double', 'boolean')"
    )
    return profiled_fields.join(
        _schema_paths_df(snapshot, declared_schema), "path", "anti"
    )


def detect_schema_drift(
    documents: DataFrame, declared_schema: StructType, snapshot: DataFrame | None = None
) -> DataFrame:
    """Report a delivery's schema drift against `declared_schema` and an earlier `snapshot`.

    A path is `undeclared` if it is in neither, `missing` if it no longer has any non-null value,
    and `retyped` if some values have a new type; `misfit_count` counts those values. Integers in a
    double field are not drift. A mistyped value does not suppress reporting of other fields.
    """
    known_paths = _schema_paths_df(documents, declared_schema)
    if snapshot is not None:
        known_paths = known_paths.union(
            stored_values(snapshot.drop("run_date")).select("path", "json_type")
        )
    comparison = _count_observed_types(documents).join(
        known_paths.groupBy("path").agg(_distinct_types().alias("known")),
        "path",
        "full",
    )
    json_type = col("json_type")
    compatible_types = array(
        json_type, when(json_type == "bigint", "double").otherwise(json_type)
    )
    mismatches = when(
        ~arrays_overlap("known", compatible_types) & json_type.isNotNull(),
        col("occurrences"),
    )
    change = (
        when(isnull("known"), "undeclared")
        .when((col("value_count") == 0) & (size("known") > 0), "missing")
        .when(col("misfit_count") > 0, "retyped")
    )
    return (
        comparison.groupBy("path", "known")
        .agg(
            _distinct_types().alias("found"),
            _value_count(),
            total(mismatches).alias("misfit_count"),
        )
        .select(
            "path",
            change.alias("change"),
            nullif(array_join("known", ", "), lit("")).alias("declared_type"),
            nullif(array_join("found", ", "), lit("")).alias("delivered_type"),
            "value_count",
            "misfit_count",
        )
        .dropna(subset="change")
    )


def _count_observed_types(documents: DataFrame) -> DataFrame:
    lines = documents.select(col("document").alias("raw_line"))
    return count_in_lines(
        lines, _extract_typed_paths, "path string, json_type string", raw_keys=True
    )


def _distinct_types() -> Column:
    return sort_array(collect_set("json_type"))


def _inferred_data_type() -> Column:
    return (
        when(size(_distinct_types()) == 1, get(_distinct_types(), 0))
        .when(_distinct_types() == lit(["bigint", "double"]), "double")
        .otherwise("string")
        .alias("data_type")
    )


def _value_count() -> Column:
    return total(when(isnotnull("json_type"), col("occurrences"))).alias("value_count")


def _schema_paths_df(df: DataFrame, schema: StructType) -> DataFrame:
    paths = _types_by_path(schema).items()
    return literal_table(df.sparkSession, paths, "path string, json_type string")


def _types_by_path(schema: StructType) -> dict[str, str]:
    return dict(
        entry
        for field in schema
        for entry in _declared_paths(field.name, field.dataType)
    )


def _declared_paths(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    yield path, data_type.simpleString().partition("<")[0]
    if isinstance(data_type, ArrayType):
        yield from _declared_paths(f"{path}[]", data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _declared_paths(f"{path}.{field.name}", field.dataType)


def _select_undeclared_data(snapshot: DataFrame, known_schema: StructType) -> DataFrame:
    """Select the columns and rows that may contain fields outside `known_schema`."""
    undeclared = snapshot.drop("run_date", CORRUPT_RECORD_COLUMN, *known_schema.names)
    not_null_checks = (
        undeclared[index].isNotNull() for index in range(len(undeclared.columns))
    )
    return undeclared.filter(reduce(or_, not_null_checks, lit(False)))


def _type_mismatches(known_schema: StructType) -> Column:
    """Collect paths inferred as struct or array but declared otherwise, with their value counts."""
    path = col("path")
    inferred_type = col("data_type")
    types = _types_by_path(known_schema)
    mismatch_checks = (
        (inferred_type == type_name)
        & path.isin([name for name in types if types[name] != type_name])
        for type_name in ("struct", "array")
    )
    return collect_set(when(reduce(or_, mismatch_checks), struct(path, "value_count")))


def _find_mixed_type_paths(
    snapshot: DataFrame, known_schema: StructType, strays: Mapping[str, int]
) -> list[str]:
    """Return mismatched paths that also have correctly typed values, reading only their columns."""
    if not strays:
        return []
    split_paths = (path.replace("[]", ".[]").split(".") for path in strays)
    counts = snapshot.agg(
        *(total(_count_non_null(col(name), rest)) for name, *rest in split_paths)
    ).first()
    # String fields store mismatched values as JSON text; all other fields store null.
    types = _types_by_path(known_schema)
    stringified_counts = {
        path: count for path, count in strays.items() if types[path] == "string"
    }
    return [
        path
        for path, count in zip(strays, counts)
        if count > stringified_counts.get(path, 0)
    ]


def _count_non_null(value: Column, steps: Sequence[str]) -> Column:
    """Count the non-null values at the nested path `steps`, such as `["[]", "thumb"]`."""
    if not steps:
        return value.isNotNull().cast("int")
    if steps[0] != "[]":
        return _count_non_null(value[steps[0]], steps[1:])
    count = aggregate(
        value, lit(0), lambda acc, item: acc + _count_non_null(item, steps[1:])
    )
    return coalesce(count, lit(0))


def _prune_paths(fields: DataFrame) -> DataFrame:
    """Keep leaf paths that are not nested under another leaf, along with their ancestors."""
    leaves = fields.filter(~col("data_type").isin("struct", "array")).select("path")
    prefixes = leaves.select(
        col("path").alias("leaf"), explode(_path_prefixes("path")).alias("path")
    )
    nested_leaves = prefixes.filter(col("path") != col("leaf")).join(
        leaves, "path", "left_semi"
    )
    valid_paths = (
        prefixes.join(nested_leaves.select("leaf"), "leaf", "left_anti")
        .select("path")
        .distinct()
    )
    return fields.join(valid_paths, "path", "left_semi")


def _path_prefixes(path: str) -> Column:
    """Return all prefixes of a path, such as `a`, `a[]` and `a[].b` for `a[].b`."""
    segments = split(path, r"(?=[.\[])")
    return transform(
        segments, lambda _, index: array_join(F.slice(segments, 1, index + 1), "")
    )


def _extract_typed_paths(line: Line) -> Iterator[tuple]:
    for record in extract_records(line.value) or ():
        for path, value in field_values(record):
            yield path, TYPE_NAMES.get(type(value))
