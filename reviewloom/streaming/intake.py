"""Append-only streaming jobs for review ingestion, deduplication and snapshot joins."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reviewloom.history.identity import REVIEW_KEY, filter_keyed_reviews, unidentified
from reviewloom.ingest.raw_zone import REJECT_COLUMNS
from reviewloom.ingest.records import parse_records
from reviewloom.marts.staging import (
    RULES,
    as_joined_view,
    stage_products,
    stage_reviews,
    staging_input_schema,
)
from reviewloom.operators.joins import salted_join
from reviewloom.sources.feeds import FEEDS, META_DATA, REVIEWS, Feed
from reviewloom.sources.scratch import cached
from reviewloom.sources.versioned import VersionedTable
from reviewloom.streaming.job import StreamJob

_JOIN_KEY = ["run_date", "parent_asin"]


class ReviewIngest(StreamJob):
    """Validates, normalises and stages incoming review files with exactly-once semantics."""

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start streaming from a directory of gzipped JSON Lines files."""
        return self._for_each_delivery(landing_dir, self._store)

    def read(self) -> DataFrame:
        """Return the staged records, including their source `file_name`."""
        return self._log("reviews").read()

    def quarantine(self) -> DataFrame:
        """Return the lines that failed validation."""
        return self._log("quarantine").read()

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        is_rejected = col("reason").isNotNull()
        with cached(parse_records(lines, staging_input_schema(REVIEWS))) as batch:
            staged = stage_reviews(batch.filter(~is_rejected), "file_name")
            self._log("reviews").append(
                staged.select("file_name", *staged.columns[:-1]), batch_id
            )
            self._log("quarantine").append(
                batch.filter(is_rejected).select(*REJECT_COLUMNS), batch_id
            )


class NewReviews(StreamJob):
    """Deduplicates reviews across reloads, emitting only the first occurrence of each.

    Seen keys are kept in Spark's on-disk state store, so each batch looks up only its own keys.
    A review of any age can be redelivered, so there is no watermark and state is never evicted.
    """

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start streaming reviews from a directory of Parquet files."""
        reviews = self._watch_table(landing_dir, REVIEWS)
        deduped = (
            filter_keyed_reviews(reviews)
            .dropDuplicates(REVIEW_KEY)
            .select(struct("*").alias("review"))
        )
        quarantined = unidentified(reviews).select(struct("*").alias("unidentified"))
        combined = deduped.unionByName(quarantined, allowMissingColumns=True)
        return self._for_each_batch(combined, self._store)

    def read(self) -> DataFrame:
        """Return one row per review, taken from the first batch that contained it."""
        return self._log("reviews").read()

    def quarantine(self) -> DataFrame:
        """Return the rows with a missing user ID, product ID or timestamp."""
        return self._log("quarantine").read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Force evaluation so the state store advances, even if both tables have this batch.
            batch.count()
            for table_name, column in (
                ("reviews", "review"),
                ("quarantine", "unidentified"),
            ):
                self._log(table_name).append(
                    batch.dropna(subset=column).select(f"{column}.*"), batch_id
                )


class SnapshotJoin(StreamJob):
    """Joins reviews to products from the same snapshot, regardless of which side arrives first.

    Rows must be buffered for as long as the other side lags. Spark's stream-stream join would keep
    full rows, including text, in a state store with one task per key. This job buffers them in a
    table instead, and each batch appends the matches that involve a new row on either side. Only
    the run dates in the batch are read, and skewed keys are salted as in any other join.

    Each feed must deliver run dates in ascending order. Once both feeds have passed a date, it is
    evicted from the buffer. Late rows for that date fail the job to avoid silently losing matches.
    """

    def start(
        self, review_landing_dir: str, product_landing_dir: str
    ) -> StreamingQuery:
        """Start streaming reviews and product listings from their Parquet directories."""
        reviews = stage_reviews(
            self._watch_table(review_landing_dir, REVIEWS), "run_date"
        )
        products = stage_products(
            self._watch_table(product_landing_dir, META_DATA), "run_date"
        )
        combined = reviews.withColumn("feed", lit(REVIEWS.name)).unionByName(
            products.withColumn("feed", lit(META_DATA.name)), allowMissingColumns=True
        )
        return self._for_each_batch(combined.dropna(subset=_JOIN_KEY), self._store)

    def read(self) -> DataFrame:
        """Return the rows joined so far."""
        return self._log("joined").read()

    def waiting(self) -> DataFrame:
        """Return the buffered rows from both feeds that may still be matched."""
        return self._waiting().read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        buffer_table = self._waiting()
        progress_table = self._keyed_table("reached", key=["feed"])
        if progress_table.version is not None and progress_table.version >= batch_id:
            return
        with cached(batch):
            buffered, progress = (
                batch.limit(0) if table.version is None else table.read()
                for table in (buffer_table, progress_table)
            )
            stored_dates = _dates_by_feed(progress)
            batch_dates = _dates_by_feed(batch)
            watermark = _min_watermark(stored_dates)
            if late_dates := [
                day for days in batch_dates.values() for day in days if day < watermark
            ]:
                raise ValueError(
                    f"rows of {late_dates} came after both feeds had reached {watermark}"
                )
            self._log("joined").append(
                _incremental_join(buffered, batch, batch_dates), batch_id
            )
            new_watermark = _min_watermark(
                {feed: stored_dates[feed] + batch_dates[feed] for feed in FEEDS}
            )
            if new_watermark > watermark:
                unexpired = buffered.unionByName(batch).filter(
                    col("run_date") >= new_watermark
                )
                buffer_table.replace(unexpired, batch_id)
            else:
                buffer_table.upsert(batch, batch_id)
            by_feed = batch.unionByName(progress, allowMissingColumns=True).groupBy(
                "feed"
            )
            progress_table.replace(
                by_feed.agg(F.max("run_date").alias("run_date")), batch_id
            )

    def _waiting(self) -> VersionedTable:
        return self._keyed_table("waiting", key=[], sorted_by=["feed", "run_date"])


def _dates_by_feed(df: DataFrame) -> dict[Feed, list[date]]:
    feed_dates = df.select("feed", "run_date").distinct().collect()
    return {
        feed: [day for name, day in feed_dates if name == feed.name] for feed in FEEDS
    }


def _min_watermark(dates: dict[Feed, list[date]]) -> date:
    """Return the latest run date of the slower feed. All earlier dates are complete."""
    return min(max(days, default=date.min) for days in dates.values())


def _incremental_join(
    buffered: DataFrame, batch: DataFrame, batch_dates: dict[Feed, list[date]]
) -> DataFrame:
    """Join new reviews to all listings, and buffered reviews to new listings."""

    def join_feeds(
        reviews: DataFrame, products: DataFrame, run_dates: list[date]
    ) -> DataFrame:
        sides = (
            df.filter(
                (col("feed") == feed.name) & col("run_date").isin(run_dates)
            ).select("run_date", *(rule.target for rule in RULES[feed]))
            for feed, df in ((REVIEWS, reviews), (META_DATA, products))
        )
        return as_joined_view(salted_join(*sides, _JOIN_KEY))

    new_review_matches = join_feeds(
        batch, buffered.unionByName(batch), batch_dates[REVIEWS]
    )
    return new_review_matches.union(join_feeds(buffered, batch, batch_dates[META_DATA]))
