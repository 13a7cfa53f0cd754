"""Strict validation of JSON documents against a declared schema, without type coercion."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    forall,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    schema_of_variant,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from reviewloom.sources import files

# Maps each supported schema type to its compatible JSON types, as named by `schema_of_variant`.
_COMPATIBLE_JSON_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}
_FIELD_STATUSES = ("missing", "null_values", "fitting", "mistyped")


def validate_records(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record with its schema fields, per-field `verdicts` and overall `status`.

    A record with a type mismatch is `quarantined` and keeps its JSON text in `record`; all others
    are `conforming`. Documents without records and fields outside the schema are ignored.
    """
    if unsupported := [
        f.name
        for f in schema
        if f.dataType.simpleString() not in _COMPATIBLE_JSON_TYPES
    ]:
        raise ValueError(
            f"fields {unsupported} must have one of the types {list(_COMPATIBLE_JSON_TYPES)}"
        )
    # With an array schema, a single object parses to one element and any non-object gives null.
    variant_schema = ArrayType(
        StructType([StructField(name, VariantType()) for name in schema.names])
    )
    parsed = documents.withColumn("records", from_json("document", variant_schema))
    object_array = when(forall("records", lambda r: r.isNotNull()), col("records"))
    records = parsed.select(
        "document", posexplode(object_array).alias("index", "fields")
    )
    validated = records.withColumn("verdicts", struct(*map(_field_status, schema)))

    has_type_mismatch = reduce(
        or_, (col("verdicts")[name] == "mistyped" for name in schema.names)
    )
    element_json = get(from_json("document", "array<string>"), col("index"))
    record_json = when(col("document").startswith("{"), col("document")).otherwise(
        element_json
    )
    return validated.select(
        *map(_typed_value, schema),
        "verdicts",
        when(has_type_mismatch, record_json).alias("record"),
        when(has_type_mismatch, "quarantined").otherwise("conforming").alias("status"),
    )


def write_validated_records(validated: DataFrame, folder: str) -> DataFrame:
    """Write `status=conforming` and `status=quarantined` to a new folder and read them back."""
    spark = validated.sparkSession
    validated.write.partitionBy("status").parquet(folder)
    for status in ("conforming", "quarantined"):
        files.make_folder(spark, f"{folder}/status={status}")
    return spark.read.schema(validated.schema).parquet(folder)


def conformance_report(validated: DataFrame) -> DataFrame:
    """Count records by validation status for each schema field, along with the total quarantined."""
    field_counts = [
        struct(
            lit(name).alias("field_name"),
            *(
                count_if(col("verdicts")[name] == status).alias(status)
                for status in _FIELD_STATUSES
            ),
        )
        for name in validated.schema["verdicts"].dataType.names
    ]
    summary = validated.agg(
        array(*field_counts).alias("fields"),
        count_if(col("status") == "quarantined").alias("quarantined_records"),
    )
    return summary.select(inline("fields"), "quarantined_records")


def _field_status(field: StructField) -> Column:
    json_type = substring_index(schema_of_variant(col("fields")[field.name]), "(", 1)
    return (
        when(col("fields")[field.name].isNull(), "missing")
        .when(
            json_type.isin(_COMPATIBLE_JSON_TYPES[field.dataType.simpleString()]),
            "fitting",
        )
        .when(json_type == "VOID", "null_values")
        .otherwise("mistyped")
        .alias(field.name)
    )


def _typed_value(field: StructField) -> Column:
    is_compatible = col("verdicts")[field.name] == "fitting"
    return when(is_compatible, col("fields")[field.name].cast(field.dataType)).alias(
        field.name
    )
