"""Helpers for tables in which each `run_date` is a full snapshot."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
)


def latest_load(table: DataFrame) -> DataFrame:
    """Return the rows for the latest `run_date`, using partition pruning where available."""
    return table.filter(col("run_date") == table.agg(F.max("run_date")).scalar())


def load_dates(table: DataFrame) -> list[date]:
    """Collect the distinct run dates, oldest first. There is at most one per day."""
    return sorted(row.run_date for row in table.select("run_date").distinct().collect())


def load_calendar(table: DataFrame) -> DataFrame:
    """Return each `run_date` with its `previous_date` and `next_date`, or null if there is none.

    The result has at most one row per day, so it carries a broadcast hint.
    """
    dates = table.select("run_date").distinct()
    sorted_dates = dates.agg(sort_array(collect_list("run_date")).alias("dates"))
    indexed_dates = sorted_dates.select(
        "dates", posexplode("dates").alias("index", "run_date")
    )
    return broadcast(
        indexed_dates.select(
            "run_date",
            get("dates", col("index") - 1).alias("previous_date"),
            get("dates", col("index") + 1).alias("next_date"),
        )
    )
