"""Streaming jobs that incrementally update keyed tables. Each batch upserts only affected keys.

Results are independent of batch boundaries and row arrival order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, struct
from pyspark.sql.streaming import StreamingQuery

from reviewloom.history.identity import REVIEW_KEY, filter_keyed_reviews
from reviewloom.marts import facts
from reviewloom.marts.staging import stage_products, stage_reviews
from reviewloom.operators.ranking import top_k
from reviewloom.sources.feeds import META_DATA, REVIEWS
from reviewloom.sources.scratch import cached, materialize
from reviewloom.sources.versioned import VersionedTable
from reviewloom.streaming.job import StreamJob, make_upsert_handler


class SellerMart(StreamJob):
    """`fact_seller_reviews`, kept up to date as reviews arrive.

    The catalogue is folded to keys, sellers and copies once, at the start. Each batch is reduced
    by the code of the daily build, so it meets that table once per product rather than once per
    review, and its sums are added to those stored for the same sellers.
    """

    def start(self, landing_dir: str, meta_data: DataFrame) -> StreamingQuery:
        """Start streaming reviews from a Parquet directory; `meta_data` is a static table."""
        by_seller = stage_products(meta_data).groupBy("parent_asin", "seller")
        listings = materialize(by_seller.agg(count("*").alias("copies")))

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            totals = facts.listing_totals(batch, listings)
            _aggregate_and_upsert(
                self._table(), totals, facts.seller_reviews_with_sums, batch_id
            )

        return self._for_each_batch(
            stage_reviews(self._watch_table(landing_dir, REVIEWS)), upsert_batch
        )

    def read(self) -> DataFrame:
        """Return the mart for all reviews processed so far."""
        return self._table().read().drop(*facts.SELLER_MEASURES)

    def _table(self) -> VersionedTable:
        return self._keyed_table("sellers", ["seller"])


class LatestProducts(StreamJob):
    """Tracks the latest title, seller and price of every product seen, plus its price range."""

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start streaming listings from a Parquet directory; run dates may arrive out of order."""
        listings = stage_products(self._watch_table(landing_dir, META_DATA), "run_date")
        # The max (date, value) struct gives the largest value on the latest date, even if null.
        latest_values = [
            F.max(struct("run_date", name))[name].alias(name)
            for name in ("title", "seller", "price")
        ]
        products = (
            listings.dropna(subset="parent_asin")
            .groupBy("parent_asin")
            .agg(
                *latest_values,
                F.min("price").alias("lowest_price"),
                F.max("price").alias("highest_price"),
                F.min("run_date").alias("first_seen"),
                F.max("run_date").alias("last_seen"),
            )
        )
        return self._for_each_batch(
            products, make_upsert_handler(self._table()), "update"
        )

    def read(self) -> DataFrame:
        """Return one row per product seen so far."""
        return self._table().read()

    def _table(self) -> VersionedTable:
        return self._keyed_table("products", ["parent_asin"])


class TopHelpfulReviews(StreamJob):
    """Maintains each product's top-k reviews, ranked by their highest observed helpful vote count.

    That count never decreases, so an evicted review can re-enter the top k only through a new row
    with more votes. The stored rankings are therefore the only state required.
    """

    def start(self, landing_dir: str) -> StreamingQuery:
        """Start streaming reviews from a directory of Parquet files."""
        votes = filter_keyed_reviews(self._watch_table(landing_dir, REVIEWS)).select(
            *REVIEW_KEY, "helpful_vote"
        )
        return self._for_each_batch(votes, self._store)

    def read(self) -> DataFrame:
        """Return the current top reviews for each product."""
        return self._table().read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        _aggregate_and_upsert(self._table(), batch, _rank_helpful_reviews, batch_id)

    def _table(self) -> VersionedTable:
        return self._keyed_table("lists", ["parent_asin"])


def _rank_helpful_reviews(rows: DataFrame) -> DataFrame:
    reviews = rows.groupBy(*REVIEW_KEY).agg(F.max("helpful_vote").alias("helpful_vote"))
    order = [desc("helpful_vote"), "timestamp_ms", "user_id"]
    return top_k(reviews, ["parent_asin"], order, facts.TOP_REVIEWS).select(
        "parent_asin", "position", "user_id", "timestamp_ms", "helpful_vote"
    )


def _aggregate_and_upsert(
    table: VersionedTable,
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    version: int,
) -> None:
    """Aggregate `rows` by key, re-aggregate with the stored rows for those keys, and upsert."""
    with cached(aggregate(rows)) as aggregated:
        if table.version is not None:
            aggregated = aggregate(aggregated.unionByName(table.rows_of(aggregated)))
        table.upsert(aggregated, version)
