"""Tests for snapshots, the catalog and the load job, including interrupted runs and schema drift."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reviewloom.ingest.records import CORRUPT_RECORD_COLUMN, UNDECLARED_COLUMN
from reviewloom.marts import queries
from reviewloom.marts.current import current_reviews
from reviewloom.plans import load
from reviewloom.plans.build import MART_CONTROL_COLUMNS
from reviewloom.quality.queries import column_completeness
from reviewloom.sources import catalog, snapshots
from reviewloom.sources.feeds import META_DATA, REVIEWS
from tests.builders import (
    LOAD_DATES,
    get_file_mtimes,
    make_dataframe,
    make_listing,
    review,
    write_gzip,
)
from tests.compare import assert_rows_equal

FIRST, SECOND, THIRD = LOAD_DATES[:3]


@pytest.fixture
def lake(spark, tmp_path):
    return load.Lake(spark, str(tmp_path / "the lake"), tmp_path.name.lower())


@pytest.fixture
def deliver(tmp_path_factory):
    def write_deliveries(review_lines, product_lines):
        return {
            feed: write_gzip(
                tmp_path_factory.mktemp("delivery") / "part.jsonl.gz", lines
            )
            for feed, lines in {REVIEWS: review_lines, META_DATA: product_lines}.items()
        }

    return write_deliveries


class InterruptedLake(load.Lake):
    """Lake that raises after writing the product snapshot without a _SUCCESS marker."""

    def write_snapshot(self, feed, records_df, run_date):
        if feed == REVIEWS:
            return super().write_snapshot(feed, records_df, run_date)
        writer = records_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(snapshots.snapshot_folder(self.table_path(feed), run_date))
        raise InterruptedError


def run_interrupted_load(deliveries, lake, run_date):
    with pytest.raises(InterruptedError):
        load.load_feeds(
            deliveries, InterruptedLake(lake.spark, lake.root, lake.database), run_date
        )


def list_data_files(*folders):
    return {path for folder in folders for path in Path(folder).rglob("part-*")}


def test_reload_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    path = str(tmp_path)
    df = spark.range(2, numPartitions=1)
    for run_date in (FIRST, SECOND, THIRD):
        snapshots.write_snapshot(df, path, run_date)
    mtimes_before = get_file_mtimes(snapshots.snapshot_folder(path, THIRD))

    snapshots.write_snapshot(df.limit(0), path, FIRST)
    snapshots.write_snapshot(df.filter("id = 1"), path, SECOND)
    assert_rows_equal(
        snapshots.read_snapshots(spark, path), [(1, SECOND), (0, THIRD), (1, THIRD)]
    )
    assert get_file_mtimes(snapshots.snapshot_folder(path, THIRD)) == mtimes_before
    data_file = next(file for file in mtimes_before if file.suffix == ".parquet")
    assert pq.read_metadata(data_file).row_group(0).column(0).compression == "SNAPPY"


def test_snapshot_date_defaults_to_today(spark, tmp_path):
    start_date = snapshots.today()
    snapshots.write_snapshot(spark.range(1), str(tmp_path))
    assert snapshots.list_complete_dates(spark, str(tmp_path)) in (
        [start_date],
        [snapshots.today()],
    )


def test_table_registration_adds_partitions_and_evolves_schema(spark, tmp_path):
    path = str(tmp_path / "it's")
    table_name = "growing.things"
    sql_by_date = {
        FIRST: "SELECT struct(1 AS x) AS s",
        SECOND: "SELECT struct(2 AS x) AS s, 'new' AS note",
        THIRD: "SELECT struct(3 AS x, 4 AS `3d`) AS s",
    }
    for run_date, statement in sql_by_date.items():
        snapshots.write_snapshot(spark.sql(statement), path, run_date)
        catalog.register_snapshot_table(spark, table_name, path)
        assert spark.table(table_name).count() == list(sql_by_date).index(run_date) + 1
    mtimes_before = get_file_mtimes(path)
    catalog.register_snapshot_table(spark, table_name, path)

    expected = [(FIRST, 1, None, None), (SECOND, 2, None, "new"), (THIRD, 3, 4, None)]
    assert_rows_equal(
        spark.table(table_name).select("run_date", "s.x", "s.3d", "note"), expected
    )
    assert get_file_mtimes(path) == mtimes_before


def test_table_registration_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    snapshots.write_snapshot(spark.range(1), str(tmp_path), FIRST)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_snapshot_table(spark, "someone_elses", str(tmp_path))
    assert spark.table("someone_elses").count() == 3


def test_load_preserves_all_fields_under_type_drift(lake, deliver):
    first_batch = [
        '{"Price": 5, "Details": {"Chain": 12}, "Badge": null, "Videos": [{"Url": "u"}]}',
        "42",
    ]
    second_batch = [
        '{"price": "from 9", "details": {"chain": "n/a", "Heel": 7.5}, "badge": {"Kind": 1}}',
        '{"price": "2.5", "details": "none", "videos": "none"}',
    ]
    load.load_feeds(deliver([], first_batch), lake, FIRST)
    load.load_feeds(deliver([], second_batch), lake, SECOND)
    columns = ["price", f"to_json({UNDECLARED_COLUMN})", CORRUPT_RECORD_COLUMN]
    expected = [
        (5.0, '{"badge":null,"details":{"chain":12},"videos":[{"url":"u"}]}', None),
        (None, None, "42"),
        (
            None,
            '{"badge":{"kind":1},"details":{"chain":"n/a","heel":7.5},"price":"from 9"}',
            None,
        ),
        (2.5, '{"details":"none","price":"2.5","videos":"none"}', None),
    ]
    assert_rows_equal(lake.scan(META_DATA).selectExpr(columns), expected)
    assert lake.scan(REVIEWS).isEmpty()


def test_schema_is_stable_regardless_of_key_count_and_nesting_depth(lake, deliver):
    lines = [
        f'{{"details": {{"color": "red", "key {n}": {n}}}}}' for n in range(20_000)
    ]
    lines += [
        f'{{"title": "deep", "a": {'{"a": ' * n}1{"}" * n}}}' for n in (400, 1_200)
    ]
    load.load_feeds(deliver([], lines), lake, FIRST)
    stored_df = lake.scan(META_DATA)
    assert (
        stored_df.drop(UNDECLARED_COLUMN, CORRUPT_RECORD_COLUMN).schema
        == META_DATA.table_schema()
    )
    leaf_expr = f"try_variant_get({UNDECLARED_COLUMN}, '${'.a' * 401}', 'int')"
    actual_df = stored_df.selectExpr(
        "count(details.color)",
        "count(title)",
        f"sum({UNDECLARED_COLUMN}:details.key_19999::int)",
        f"sum({leaf_expr})",
    )
    assert_rows_equal(actual_df, [(20_000, 2, 19_999, 1)])


def test_completeness_flags_dropped_nested_and_undeclared_fields(spark, lake, deliver):
    complete_line = '{"title": "t", "details": {"color": "red", "size": "M", "heel": 7}, "badge": true}'
    load.load_feeds(deliver([], [complete_line] * 2), lake, FIRST)
    incomplete_line = '{"title": "t", "details": {"size": "M"}, "badge": 1}'
    load.load_feeds(deliver([], [incomplete_line]), lake, SECOND)
    flagged_df = column_completeness(spark, lake.root).filter("shifted")
    assert_rows_equal(
        flagged_df.select("run_date", "column_name", "filled_share", "previous_share"),
        [(SECOND, "details.color", 0.0, 1.0), (SECOND, "details.heel", 0.0, 1.0)],
    )


def test_interrupted_load_is_not_visible_and_retry_is_idempotent(spark, lake, deliver):
    lake.import_history(
        REVIEWS, make_dataframe(spark, REVIEWS, [review("old", run_date=FIRST)])
    )
    lake.import_history(
        META_DATA,
        make_dataframe(spark, META_DATA, [make_listing("old", run_date=FIRST)]),
    )
    mtimes_before = get_file_mtimes(
        snapshots.snapshot_folder(lake.table_path(META_DATA), FIRST)
    )
    deliveries = deliver(['{"Parent Asin": "new"}'], ['{"parent-asin": "new"}'])

    with pytest.raises(InterruptedError):
        load.load_feeds(
            deliveries, InterruptedLake(spark, lake.root, lake.database), SECOND
        )
    lake.register(META_DATA)
    for feed in deliveries:
        assert_rows_equal(lake.scan(feed).select("parent_asin"), [("old",)])

    load.load_feeds(deliveries, lake, SECOND)
    load.load_feeds(deliveries, lake, SECOND)
    for feed in deliveries:
        stored_df = lake.scan(feed).select("parent_asin", "run_date")
        assert_rows_equal(stored_df, [("old", FIRST), ("new", SECOND)])
    assert (
        get_file_mtimes(snapshots.snapshot_folder(lake.table_path(META_DATA), FIRST))
        == mtimes_before
    )


def test_restart_reuses_completed_output_and_reload_rewrites_it(lake, deliver):
    # The malformed line is synthetic.
    lines = [*['{"parent_asin": "A"}'] * 2, '{"parent_asin": null}', "42", "", "{bad"]
    deliveries = deliver(lines, lines)
    run_interrupted_load(deliveries, lake, FIRST)
    committed_files = list_data_files(lake.raw_zone.root, lake.table_path(REVIEWS))
    uncommitted_files = list_data_files(lake.table_path(META_DATA))

    load.load_feeds(deliveries, lake, FIRST)
    assert committed_files and committed_files <= list_data_files(lake.root)
    assert uncommitted_files and uncommitted_files.isdisjoint(
        list_data_files(lake.root)
    )
    for feed in deliveries:
        assert_rows_equal(lake.scan(feed).select("parent_asin"), [("A",), (None,)] * 2)
        assert_rows_equal(lake.raw_zone.rejects(feed).select("raw_line"), [("{bad",)])

    load.load_feeds(deliveries, lake, FIRST)
    assert committed_files.isdisjoint(list_data_files(lake.root))


@pytest.mark.parametrize(
    "name, keys", [("part.jsonl.gz", "B"), ("late/part.jsonl.gz", "AB")]
)
def test_restart_loads_modified_and_new_files(lake, deliver, name, keys):
    deliveries = deliver(['{"parent_asin": "A"}'], [])
    run_interrupted_load(deliveries, lake, FIRST)
    write_gzip(Path(deliveries[REVIEWS]) / name, ['{"parent_asin": "B"}'])
    load.load_feeds(deliveries, lake, FIRST)
    assert_rows_equal(
        lake.scan(REVIEWS).select("parent_asin"), [(key,) for key in keys]
    )
    assert lake.scan(META_DATA).isEmpty()


def test_restart_rebuilds_output_overwritten_by_another_job(lake, deliver):
    deliveries = deliver(*[['{"parent_asin": "A"}']] * 2)
    run_interrupted_load(deliveries, lake, FIRST)
    load.ingest_feeds(deliver(*[['{"parent_asin": "B"}']] * 2), lake.raw_zone)
    load.convert_feed(lake, REVIEWS, FIRST)
    load.load_feeds(deliveries, lake, FIRST)
    for feed in deliveries:
        assert_rows_equal(lake.scan(feed).select("parent_asin"), [("A",)])


def test_failed_stage_blocks_downstream_stages(spark, lake, deliver, tmp_path):
    deliveries = deliver(["{}"], []) | {META_DATA: str(tmp_path / "never delivered")}
    with pytest.raises(AnalysisException):
        load.load_feeds(deliveries, lake, FIRST)
    assert snapshots.list_complete_dates(spark, lake.table_path(REVIEWS)) == []


def test_marts_are_built_from_newly_loaded_snapshot(lake, deliver):
    deliveries = deliver(
        [
            '{"Parent Asin": "A", "RATING": "4"}',
            '[{"parent_asin": "A", "rating": 5}]',
            "{bad",
        ],
        ['{"parent_asin": " A", "store": "Acme"}'],
    )
    load.load_feeds(deliveries, lake, FIRST)
    marts = load.feeds_to_marts(deliveries, lake, SECOND)
    assert set(marts) == set(MART_CONTROL_COLUMNS)
    sellers_df = marts["fact_seller_reviews"].select(
        "seller", "total_reviews", "avg_rating"
    )
    assert_rows_equal(sellers_df, [("Acme", 2, 4.5)])


def test_as_of_read_prunes_other_partitions(spark, lake):
    reviews = [
        review(text=str(run_date), run_date=run_date)
        for run_date in (FIRST, SECOND, THIRD)
    ]
    listings = [
        make_listing(title=str(run_date), run_date=run_date)
        for run_date in (FIRST, THIRD)
    ]
    lake.import_history(REVIEWS, make_dataframe(spark, REVIEWS, reviews))
    lake.import_history(META_DATA, make_dataframe(spark, META_DATA, listings))
    assert_rows_equal(
        current_reviews(lake.scan(REVIEWS)).select("text"), [(str(THIRD),)]
    )
    # Corrupt the other partitions so the test fails if any of them is read.
    for run_date in (FIRST, THIRD):
        for file in get_file_mtimes(
            snapshots.snapshot_folder(lake.table_path(REVIEWS), run_date)
        ):
            file.write_bytes(b"not Parquet")

    joined_df = load.read_joined_as_of(lake, date(2024, 6, 30))
    actual_df = joined_df.select("run_date", "review_message", "product_title")
    assert_rows_equal(actual_df, [(SECOND, str(SECOND), str(FIRST))])
    assert load.read_joined_as_of(lake, date(2020, 1, 1)).isEmpty()


def test_current_reviews_prunes_older_partitions(spark, lake):
    reviews_df = make_dataframe(
        spark, REVIEWS, [review(run_date=run_date) for run_date in (FIRST, SECOND)]
    )
    lake.import_history(REVIEWS, reviews_df)
    lake.write_snapshot(REVIEWS, reviews_df.limit(0), THIRD)
    # Corrupt the oldest partition so the test fails if it is read.
    for file in get_file_mtimes(
        snapshots.snapshot_folder(lake.table_path(REVIEWS), FIRST)
    ):
        file.write_bytes(b"not Parquet")
    assert_rows_equal(
        queries.current_reviews(spark, lake.root).select("run_date"), [(SECOND,)]
    )
