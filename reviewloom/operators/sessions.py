"""Sessionize events without sorting all events of a hot key in a single task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag

from reviewloom.operators.joins import has_hot_key, salted_join


def with_session(
    events: DataFrame, key: str, millis_col: str, gap: timedelta
) -> DataFrame:
    """Add a per-key `session` number. Inactivity longer than `gap` starts a new session.

    If any key is hot, events are first grouped into time buckets of width `gap`, so all events in a
    bucket share a session. Only the buckets are then sorted per key, and their number is bounded by
    the time range regardless of event volume.
    """
    gap_millis = gap // timedelta(milliseconds=1)
    if not has_hot_key(events, [key]):
        return _assign_session_ids(events, key, millis_col, millis_col, gap_millis)
    bucketed = events.withColumn("_slot", floor(col(millis_col) / gap_millis))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(millis_col).alias("_first"), F.max(millis_col).alias("_last")
    )
    sessions = _assign_session_ids(buckets, key, "_first", "_last", gap_millis).drop(
        "_first", "_last"
    )
    return salted_join(bucketed, sessions, [key, "_slot"]).drop("_slot")


def _assign_session_ids(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap_millis: int
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(start_col)
    flagged = intervals.withColumn(
        "_paused", col(start_col) - lag(end_col).over(window) > gap_millis
    )
    return flagged.withColumn("session", count_if("_paused").over(window)).drop(
        "_paused"
    )
