"""Size-based helpers for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_SCAN_TASK = 128 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running the query."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input is returned unchanged, since its scan already has a task for every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < cores * _BYTES_PER_SCAN_TASK
    return df.repartition(cores) if is_small else df
