"""Tests for the streaming jobs, covering incremental input and batch replay after a crash."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, sha2

from reviewloom.sources.datasets import read_meta_data
from reviewloom.sources.feeds import META_DATA, REVIEWS
from reviewloom.sources.snapshots import write_snapshot
from reviewloom.specs import spec_sql
from reviewloom.streaming.intake import NewReviews, ReviewIngest, SnapshotJoin
from reviewloom.streaming.live_marts import (
    LatestProducts,
    SellerMart,
    TopHelpfulReviews,
)
from reviewloom.streaming.monitors import RatingAlerts, ReviewerSessions
from tests import odd_data
from tests.builders import (
    LOAD_DATES,
    make_arrow_table,
    make_dataframe,
    make_listing,
    to_epoch_millis,
    review,
    settings,
    write_gzip,
)
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


def write_landing_file(landing_dir: Path, feed, rows) -> None:
    pq.write_table(make_arrow_table(feed, rows), landing_dir / f"{uuid4().hex}.parquet")


def run(job, *sources):
    query = job.start(*(str(s) if isinstance(s, Path) else s for s in sources))
    query.awaitTermination()
    return query


def run_with_crash(job, *sources) -> None:
    """Run the job, then rerun it as if it crashed between the write and the checkpoint commit."""
    run(job, *sources)
    commits_dir = Path(job.root, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    run(job, *sources)


def test_ingest_appends_each_record_once(spark, landing, root):
    job = ReviewIngest(spark, root, files_per_batch=1)
    duplicate_line = '{"Parent Asin": " A", "Rating": "4.5", "text": 7}'
    write_gzip(
        landing / "one.jsonl.gz",
        [duplicate_line, duplicate_line, "", "{made up and broken"],
    )
    write_gzip(landing / "two.jsonl.gz", ["42", "[]"])
    run_with_crash(job, landing)
    write_gzip(
        landing / "later" / "three.jsonl.gz", ['[{"helpful_vote": 2}, {"rating": NaN}]']
    )
    run(job, landing)
    expected = [("one.jsonl.gz", 0, "A", 5, "7")] * 2 + [
        ("two.jsonl.gz", 0, None, None, None)
    ]
    expected += [("three.jsonl.gz", votes, None, None, None) for votes in (2, 0)]
    assert_rows_equal(job.read(), expected)
    assert_rows_equal(
        job.quarantine().drop("reason"), [("one.jsonl.gz", "{made up and broken")]
    )


def test_streams_read_same_lines_as_batch_load(spark, landing, root):
    record = json.dumps(
        {"parent_asin": "A", "rating": 1, "timestamp_ms": to_epoch_millis("2024-03-04")}
    )
    bom_record = f"\N{ZERO WIDTH NO-BREAK SPACE}{record}"
    write_gzip(landing / "sub" / "marked.jsonl.gz", [bom_record, record])
    ingest = ReviewIngest(spark, root)
    alerts = RatingAlerts(spark, f"{root}-2", min_reviews=1)
    run(ingest, landing)
    run(alerts, landing)
    assert_rows_equal(ingest.quarantine().select("raw_line"), [(bom_record,)])
    assert_rows_equal(alerts.read().select("rated_reviews"), [(1,)] * 4)

    write_gzip(landing / "_hidden.jsonl.gz", [record])
    for job in (ingest, alerts):
        with pytest.raises(ValueError, match="_hidden"):
            run(job, landing)


def test_snapshot_partition_is_processed_once_and_only_when_complete(
    spark, landing, root
):
    job = SellerMart(spark, root)
    listings_df = make_dataframe(spark, META_DATA, [make_listing()])
    reviews_df = make_dataframe(spark, REVIEWS, [review()] * 3)
    for load_index, is_complete, expected in [
        (0, True, 3),
        (0, True, 3),
        (1, False, 3),
        (1, True, 6),
    ]:
        write_snapshot(reviews_df, str(landing), LOAD_DATES[load_index])
        if not is_complete:
            (landing / f"run_date={LOAD_DATES[load_index]}" / "_SUCCESS").unlink()
        run(job, landing, listings_df)
        assert_rows_equal(job.read().select("total_reviews"), [(expected,)])


def test_seller_mart_matches_daily_batch_build(spark, landing, root, odd_dir):
    job = SellerMart(spark, root)
    rows = odd_data.reviews()
    for start, runner in enumerate([run, run_with_crash, run]):
        write_landing_file(landing, REVIEWS, rows[start::3])
        runner(job, landing, read_meta_data(spark, odd_dir))
    assert_matches_sql(job.read(), odd_dir, spec_sql("fact_seller_reviews"))


def test_deduplicator_emits_each_review_once(spark, landing, root):
    job = NewReviews(spark, root)
    write_landing_file(
        landing,
        REVIEWS,
        [review("A", text="first", timestamp_ms=-1)] * 2 + [review(None)],
    )
    run_with_crash(job, landing)
    write_landing_file(
        landing,
        REVIEWS,
        [review(" A", text="again", timestamp_ms=-1), review("a", text="new")],
    )
    run_with_crash(job, landing)
    assert_rows_equal(
        job.read().select("parent_asin", "text"), [("A", "first"), ("a", "new")]
    )
    assert job.quarantine().count() == 1


def test_deduplicator_does_not_read_previous_output(spark, landing, root):
    job = NewReviews(spark, root)
    write_landing_file(landing, REVIEWS, [review("A")])
    run(job, landing)
    # Corrupt the existing output so that any attempt to read it fails.
    for file in Path(root).glob("reviews/*/*.parquet"):
        file.write_bytes(b"not Parquet")
    write_landing_file(landing, REVIEWS, [review("A"), review("B")])
    run(job, landing)
    assert_rows_equal(
        spark.read.parquet(f"{root}/reviews/version=1").select("parent_asin"), [("B",)]
    )


def test_stream_reads_lake_snapshots_incrementally(spark, landing, root):
    job = NewReviews(spark, root)
    for run_date, keys in zip(LOAD_DATES, ["A", "AB"]):
        write_snapshot(
            make_dataframe(spark, REVIEWS, [review(key) for key in keys]),
            str(landing),
            run_date,
        )
        run(job, landing)
    assert_rows_equal(
        job.read().select("parent_asin", "run_date"),
        [("A", LOAD_DATES[0]), ("B", LOAD_DATES[1])],
    )


def test_older_load_does_not_overwrite_values_or_fill_nulls(spark, landing, root):
    job = LatestProducts(spark, root)
    write_landing_file(
        landing,
        META_DATA,
        [make_listing("A", "New", None, None), make_listing("B"), make_listing(" ")],
    )
    run_with_crash(job, landing)
    write_landing_file(
        landing,
        META_DATA,
        [make_listing("A", "Old", "Zed", 99.0, run_date=LOAD_DATES[0])],
    )
    run_with_crash(job, landing)
    write_landing_file(landing, META_DATA, [make_listing("A", "Also new", None, 5.0)])
    run(job, landing)
    price_a = Decimal("5.00")
    price_b = Decimal("10.00")
    expected = [
        (
            "A",
            "New",
            None,
            price_a,
            price_a,
            Decimal("99.00"),
            LOAD_DATES[0],
            LOAD_DATES[-1],
        ),
        (
            "B",
            "Scarf",
            "Acme",
            price_b,
            price_b,
            price_b,
            LOAD_DATES[-1],
            LOAD_DATES[-1],
        ),
    ]
    assert_rows_equal(job.read(), expected)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_review_reenters_top_n_when_votes_increase(spark, landing, root):
    job = TopHelpfulReviews(spark, root)
    initial_reviews = [
        review(helpful_vote=votes, user_id=f"U{votes}") for votes in range(12)
    ]
    write_landing_file(landing, REVIEWS, [*initial_reviews, review("B")])
    run(job, landing)
    write_landing_file(
        landing, REVIEWS, [review(helpful_vote=50, user_id="U0"), review(user_id="U11")]
    )
    run_with_crash(job, landing)
    expected = [("A", 1, "U0", 50), ("B", 1, "U", 0)]
    expected += [("A", 13 - votes, f"U{votes}", votes) for votes in range(3, 12)]
    assert_rows_equal(job.read().drop("timestamp_ms"), expected)


def test_late_high_ratings_retract_alerts(spark, landing, root):
    def make_json_lines(rating, event_time, count):
        record = {
            "parent_asin": "A",
            "rating": rating,
            "timestamp_ms": to_epoch_millis(event_time),
        }
        return [json.dumps(record)] * count

    job = RatingAlerts(spark, root)
    write_gzip(
        landing / "bad.gz",
        [
            *make_json_lines(1, "2024-03-04", 5),
            *make_json_lines(1, "2100-01-01", 5),
            "{",
        ],
    )
    run_with_crash(job, landing)
    assert job.read().count() == 4
    write_gzip(landing / "good.gz", make_json_lines(5, "2024-03-03T23:59:59.999", 6))
    run_with_crash(job, landing)
    assert_rows_equal(
        job.read(), [("A", datetime(2024, 3, 4), datetime(2024, 4, 1), 5, 5, 1.0)]
    )


def test_late_review_merges_two_sessions(spark, landing, root):
    def make_review_at(time, product="A", user="U"):
        return review(
            product, user_id=user, timestamp_ms=to_epoch_millis(f"2024-05-01T{time}")
        )

    job = ReviewerSessions(spark, root)
    initial_reviews = [
        make_review_at("10:00"),
        make_review_at("11:00"),
        make_review_at("10:00", user="V"),
        review(timestamp_ms=0),
    ]
    write_landing_file(landing, REVIEWS, initial_reviews)
    run(job, landing)
    assert job.read().count() == 3
    write_landing_file(
        landing,
        REVIEWS,
        [
            make_review_at("10:30", "B"),
            make_review_at("10:30", "B"),
            make_review_at("10:00"),
        ],
    )
    run_with_crash(job, landing)
    session_start = datetime(2024, 5, 1, 10)
    session_end = datetime(2024, 5, 1, 11)
    assert_rows_equal(
        job.read(),
        [
            ("U", session_start, session_end, 3, 2),
            ("V", session_start, session_start, 1, 1),
        ],
    )


def test_small_batch_scans_small_fraction_of_stored_sessions(spark, landing, root):
    start_ms = to_epoch_millis("2021-01-01")
    minute_ms = 60_000
    history_df = spark.range(200_000).select(
        sha2(col("id").cast("string"), 256).alias("user_id"),
        lit("A").alias("parent_asin"),
        (start_ms + col("id") * 7 * minute_ms).alias("timestamp_ms"),
    )
    history_df.write.parquet(str(landing / "history"))
    session_reviews = [
        review(f"P{n % 5}", timestamp_ms=start_ms + 30 * n * minute_ms)
        for n in range(144)
    ]
    write_landing_file(landing, REVIEWS, session_reviews)
    job = ReviewerSessions(spark, root)
    run(job, landing)

    def get_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    write_landing_file(
        landing, REVIEWS, [review("new", timestamp_ms=start_ms + 30 * 144 * minute_ms)]
    )
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_bytes_read()
        run(job, landing)
        bytes_read = get_bytes_read() - bytes_before
    assert (
        0
        < bytes_read
        < 0.1 * sum(file.stat().st_size for file in Path(root).rglob("*.parquet"))
    )
    expected = [("U", datetime(2021, 1, 1), datetime(2021, 1, 4), 145, 6)]
    assert_rows_equal(job.read().filter("user_id = 'U'"), expected)


def test_join_buffers_for_lagging_stream_then_evicts_old_dates(
    spark, landing, root, tmp_path
):
    job = SnapshotJoin(spark, root)
    products_dir = tmp_path / "products"
    products_dir.mkdir()
    write_landing_file(landing, REVIEWS, [review(None)])
    run(job, landing, products_dir)
    write_landing_file(
        landing,
        REVIEWS,
        [review(key, run_date=day) for day in LOAD_DATES for key in ("A", "X", None)],
    )
    write_landing_file(
        products_dir, META_DATA, [make_listing(title="First", run_date=LOAD_DATES[0])]
    )
    run(job, landing, products_dir)
    write_landing_file(
        products_dir,
        META_DATA,
        [
            make_listing(title="Second", run_date=LOAD_DATES[0]),
            make_listing(title="Last"),
        ],
    )
    run_with_crash(job, landing, products_dir)

    assert_rows_equal(job.waiting().select("run_date").distinct(), [(LOAD_DATES[-1],)])
    write_landing_file(landing, REVIEWS, [review()])
    run(job, landing, products_dir)

    expected = [
        (LOAD_DATES[0], "First"),
        (LOAD_DATES[0], "Second"),
        (LOAD_DATES[-1], "Last"),
        (LOAD_DATES[-1], "Last"),
    ]
    assert_rows_equal(job.read().select("run_date", "product_title"), expected)

    write_landing_file(landing, REVIEWS, [review(run_date=LOAD_DATES[0])])
    with pytest.raises(StreamingQueryException, match="came after both feeds"):
        run(job, landing, products_dir)
