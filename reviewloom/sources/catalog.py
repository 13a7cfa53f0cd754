"""Register snapshot directories as partitioned tables in the Spark catalog.

The tables are external, so this module never rewrites or deletes data files.
"""

from collections.abc import Collection
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewloom.sources import files, snapshots

# Tables in the same database are written concurrently, and each write first ensures it exists.
_CREATE_DATABASE_LOCK = Lock()


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    with _CREATE_DATABASE_LOCK:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_location_literal(spark, location)}"
        )


def register_snapshot_table(
    spark: SparkSession,
    table: str,
    table_path: str,
    schema_if_empty: StructType | None = None,
) -> None:
    """Create or update the external table `database.name` over a snapshot directory.

    The table gets the merged schema of all complete snapshots and one partition per snapshot.
    Registration is idempotent. A directory with no snapshots raises an error unless
    `schema_if_empty` is given.
    """
    database, _, _ = table.rpartition(".")
    if database:
        create_database(spark, database, table_path.rpartition("/")[0] or ".")
    snapshots.require_owned_snapshots(spark, table_path)
    complete_dates = snapshots.list_complete_dates(spark, table_path)
    if complete_dates or schema_if_empty is None:
        _create_external_table(
            spark,
            table,
            table_path,
            snapshots.table_schema(spark, table_path, complete_dates),
        )
    else:
        _create_external_table(spark, table, table_path, schema_if_empty)
    registered_dates = set(partition_dates(spark, table))
    drop_partitions(spark, table, registered_dates.difference(complete_dates))
    if new_dates := [day for day in complete_dates if day not in registered_dates]:
        partitions = " ".join(map(_partition_spec, new_dates))
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table)} ADD IF NOT EXISTS {partitions}"
        )
    spark.catalog.refreshTable(table)


def set_table_location(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> None:
    """Point a table at a Parquet directory, with no downtime unless the schema changes."""
    quoted_table = _quote_identifier(table)
    uri = _location_literal(spark, location)
    if spark.catalog.tableExists(table):
        _require_external(spark, table)
        if spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {quoted_table} SET LOCATION {uri}")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {quoted_table}")
    spark.sql(
        f"CREATE TABLE {quoted_table} ({schema.toDDL()}) USING parquet LOCATION {uri}"
    )


def drop_partitions(
    spark: SparkSession, table: str, run_dates: Collection[date]
) -> None:
    """Drop date partitions from the catalog if the table exists. Data files are not deleted."""
    if run_dates and spark.catalog.tableExists(table):
        _require_external(spark, table)
        partitions = ", ".join(map(_partition_spec, run_dates))
        spark.sql(f"ALTER TABLE {_quote_identifier(table)} DROP IF EXISTS {partitions}")


def partition_dates(spark: SparkSession, table: str) -> list[date]:
    """Return a table's partition dates from the catalog, oldest first, without reading data."""
    partitions = spark.sql(f"SHOW PARTITIONS {_quote_identifier(table)}").collect()
    return sorted(
        date.fromisoformat(row.partition.partition("=")[2]) for row in partitions
    )


def scan_snapshots(
    spark: SparkSession, table: str, as_of: date | None = None
) -> DataFrame:
    """Read all snapshots of a table, or only the latest one on or before `as_of`."""
    df = spark.table(table)
    if as_of is None:
        return df
    eligible_dates = [day for day in partition_dates(spark, table) if day <= as_of]
    return df.filter(col("run_date").isin(eligible_dates[-1:]))


def _create_external_table(
    spark: SparkSession, table: str, table_path: str, schema: StructType
) -> None:
    if spark.catalog.tableExists(table):
        _require_external(spark, table)
        current_types = {
            field.name: field.dataType for field in spark.table(table).schema
        }
        target_types = {field.name: field.dataType for field in schema}
        if current_types.items() <= target_types.items() and _is_located_at(
            spark, table, table_path
        ):
            if new_fields := StructType(
                [field for field in schema if field.name not in current_types]
            ):
                spark.sql(
                    f"ALTER TABLE {_quote_identifier(table)} ADD COLUMNS ({new_fields.toDDL()})"
                )
            return
        # ALTER TABLE cannot add nested fields to a Parquet table, so recreate the catalog entry.
        spark.sql(f"DROP TABLE {_quote_identifier(table)}")
    spark.sql(
        f"CREATE TABLE {_quote_identifier(table)} ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY (run_date) LOCATION {_location_literal(spark, table_path)}"
    )


def _require_external(spark: SparkSession, table: str) -> None:
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table; changing it could delete its data"
        )


def _is_located_at(spark: SparkSession, table: str, location: str) -> bool:
    description = spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(table)}").collect()
    catalog_location = {row.col_name: row.data_type for row in description}["Location"]
    return files.qualify_path(spark, catalog_location) == files.qualify_path(
        spark, location
    )


def _partition_spec(run_date: date) -> str:
    return f"PARTITION (run_date = '{run_date.isoformat()}')"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _location_literal(spark: SparkSession, location: str) -> str:
    """Quote the absolute path for SQL, since the catalog resolves relative paths differently."""
    return (
        "'"
        + files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
