"""Event-time streaming jobs for rating alerts and reviewer sessions.

Reloads deliver reviews of any age, so neither job uses a watermark and late data is never dropped.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    timestamp_millis,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from reviewloom.functions.measures import is_negative
from reviewloom.functions.times import parse_review_timestamp
from reviewloom.history.identity import REVIEW_KEY, filter_keyed_reviews
from reviewloom.ingest.records import parse_valid_records
from reviewloom.marts.staging import stage_reviews, staging_input_schema
from reviewloom.operators.joins import salted_join
from reviewloom.operators.sessions import with_session
from reviewloom.sources.feeds import REVIEWS
from reviewloom.sources.scratch import cached
from reviewloom.sources.versioned import DELETED_COLUMN, VersionedTable
from reviewloom.streaming.job import StreamJob, write_atomically, make_upsert_handler

# Spark aligns windows to the Unix epoch (1970-01-01), which was a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"
_RATING_SCHEMA = "parent_asin string, rating int, reviewed_at timestamp"
_ACCOUNT_DAY_KEY = ["user_id", "day"]
_MILLISECOND = timedelta(milliseconds=1)


@dataclass(frozen=True)
class RatingAlerts(StreamJob):
    """Flags products with at least 50% negative reviews in a four-week sliding window.

    Windows start on Mondays. An alert is retracted if later records bring the rate below 50%.
    """

    min_reviews: int = 5

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start streaming from a directory of gzipped JSON Lines files, skipping invalid lines.

        One query extracts ratings from the files, and the returned query aggregates them.
        """
        ratings_dir = self._own_landing("ratings")

        def write_ratings(lines: DataFrame, batch_id: int) -> None:
            records = parse_valid_records(
                lines, staging_input_schema(REVIEWS, "timestamp_ms")
            )
            staged = stage_reviews(
                records,
                parse_review_timestamp(col("timestamp_ms")).alias("reviewed_at"),
            )
            ratings = staged.select("parent_asin", "rating", "reviewed_at").dropna()
            write_atomically(ratings, f"{ratings_dir}/{batch_id}")

        parsing_query = self._for_each_delivery(
            landing_dir, write_ratings, checkpoint="parsing-checkpoint"
        )
        if not self.interval:
            parsing_query.awaitTermination()
        reviews = self._reader().schema(_RATING_SCHEMA).parquet(ratings_dir)
        rated_count = col("rated_reviews")
        negative_count = col("negative_reviews")
        sliding_window = window(
            "reviewed_at", "28 days", "7 days", _MONDAY_WINDOW_OFFSET
        )
        window_stats = (
            reviews.withColumn("window", sliding_window)
            .groupBy("parent_asin", "window")
            .agg(
                count("*").alias("rated_reviews"),
                count_if(is_negative(col("rating"))).alias("negative_reviews"),
                avg("rating").alias("avg_rating"),
            )
        )
        # Counts never decrease, so a window below `min_reviews` has no alert to retract.
        changes = window_stats.filter(rated_count >= self.min_reviews).select(
            "parent_asin",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            rated_count,
            negative_count,
            "avg_rating",
            (negative_count * 2 < rated_count).alias(DELETED_COLUMN),
        )
        return self._for_each_batch(
            changes, make_upsert_handler(self._table()), "update"
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._table().read()

    def _table(self) -> VersionedTable:
        return self._keyed_table("alerts", ["parent_asin", "window_start"])


@dataclass(frozen=True)
class ReviewerSessions(StreamJob):
    """Sessionises each user's reviews to detect bursts of activity.

    A late review can merge two sessions, which Spark's session windows can only report by emitting
    all sessions in every batch. Instead, this job stores every distinct review and recomputes only
    the sessions within `gap` of a new one. Both tables are sorted by day, and a session has one row
    for each day it spans, so a batch reads only the affected days.
    """

    gap: timedelta = timedelta(minutes=30)

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start streaming reviews from a directory of Parquet files."""
        reviews = filter_keyed_reviews(self._watch_table(landing_dir, REVIEWS)).select(
            *REVIEW_KEY
        )
        valid_reviews = reviews.filter(
            parse_review_timestamp(col("timestamp_ms")).isNotNull()
        )
        return self._for_each_batch(valid_reviews, self._store)

    def read(self) -> DataFrame:
        """Return all sessions so far, including those that are still open."""
        return (
            self._sessions()
            .read(col("day") == _epoch_day("first"))
            .select(
                "user_id",
                timestamp_millis("first").alias("session_start"),
                timestamp_millis("last").alias("session_end"),
                "reviews",
                "products",
            )
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        seen_table = self._keyed_table("seen", key=[], sorted_by=["day"])
        incoming = batch.distinct().withColumn("day", _epoch_day("timestamp_ms"))
        if seen_table.version is not None:
            incoming = incoming.join(
                seen_table.read(_day_filter_sql(incoming)), REVIEW_KEY, "anti"
            )
        # Commit the reviews last so that a replayed batch still treats them as new.
        with cached(incoming) as new_reviews:
            if seen_table.version is None:
                self._sessions().upsert(self._cut(new_reviews), batch_id)
            else:
                self._recut(new_reviews, seen_table, batch_id)
            seen_table.upsert(new_reviews, batch_id)

    def _recut(
        self, new_reviews: DataFrame, seen_table: VersionedTable, batch_id: int
    ) -> None:
        gap_ms = self.gap // _MILLISECOND
        event_time = col("timestamp_ms")
        start, end = col("first"), col("last")
        review_days = new_reviews.withColumn(
            "day", _explode_days(event_time - gap_ms, event_time + gap_ms)
        )
        candidate_sessions = salted_join(
            review_days,
            self._sessions().read(_day_filter_sql(review_days)),
            _ACCOUNT_DAY_KEY,
        )
        affected = candidate_sessions.filter(
            event_time.between(start - gap_ms, end + gap_ms)
        ).select("user_id", start, end)
        with cached(
            affected.distinct().withColumn("day", _explode_days(start, end))
        ) as superseded:
            candidate_reviews = salted_join(
                seen_table.read(_day_filter_sql(superseded)),
                superseded,
                _ACCOUNT_DAY_KEY,
            )
            session_reviews = candidate_reviews.filter(
                event_time.between(start, end)
            ).select(new_reviews.columns)
            with cached(session_reviews.union(new_reviews)) as reviews:
                changes = (
                    self._cut(reviews)
                    .withColumn(DELETED_COLUMN, lit(False))
                    .unionByName(
                        superseded.withColumn(DELETED_COLUMN, lit(True)),
                        allowMissingColumns=True,
                    )
                )
                self._sessions().upsert(changes, batch_id)

    def _cut(self, reviews: DataFrame) -> DataFrame:
        return (
            with_session(reviews, "user_id", "timestamp_ms", self.gap)
            .groupBy("user_id", "session")
            .agg(
                F.min("timestamp_ms").alias("first"),
                F.max("timestamp_ms").alias("last"),
                count("*").alias("reviews"),
                count_distinct("parent_asin").alias("products"),
            )
            .withColumn("day", _explode_days(col("first"), col("last")))
            .drop("session")
        )

    def _sessions(self) -> VersionedTable:
        return self._keyed_table(
            "sessions", [*_ACCOUNT_DAY_KEY, "first"], sorted_by=["day"]
        )


def _epoch_day(millis: Column | str) -> Column:
    return floor(try_divide(millis, lit(timedelta(days=1) // _MILLISECOND))).cast("int")


def _explode_days(start_ms: Column, end_ms: Column) -> Column:
    return explode(sequence(_epoch_day(start_ms), _epoch_day(end_ms)))


def _day_filter_sql(df: DataFrame) -> str:
    """Build a pushdown filter on `day`. Review times span at most a century, bounding the list."""
    days = [str(row.day) for row in df.select("day").distinct().collect()]
    return f"day IN ({', '.join(days)})" if days else "false"
