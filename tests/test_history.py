"""Test merges into stored tables for correctness, idempotency and resumability."""

from decimal import Decimal

from reviewloom.history import merges, queries
from reviewloom.history.identity import REVIEW_KEY
from reviewloom.sources.feeds import META_DATA, REVIEWS
from reviewloom.sources.snapshots import read_snapshots
from reviewloom.sources.versioned import VersionedTable
from reviewloom.specs import spec_sql
from tests.brute_force import typed_products
from tests.builders import (
    LOAD_DATES,
    get_file_mtimes,
    make_dataframe,
    make_listing,
    review,
    write_data_folder,
)
from tests.compare import assert_rows_equal, run_sql, to_tuples


def test_product_upsert_inserts_updates_and_retains(spark, tmp_path):
    existing_listings = [
        make_listing(key, "Scarf", "Acme", 10.0)
        for key in ("same", "changed", "absent")
    ]
    lines = [
        '{"Parent Asin": "same", "title": "Scarf", "price": "10"}',
        '{"parent_asin": " same", "store": "Acme"}',
        '{"parent_asin": "changed", "title": "scarf"}',
        '[{"parent_asin": "new", "price": 2.5}, {"title": "No key"}]',
        '{"parent_asin": "cut off',
    ]
    data_dir = write_data_folder(
        tmp_path, listings=existing_listings, product_lines=lines
    )
    values = {
        "same": (None, 0, Decimal("10.00"), "Acme", "Scarf"),
        "changed": (None, 0, None, None, "scarf"),
        "absent": (None, 0, Decimal("10.00"), "Acme", "Scarf"),
        "new": (None, 0, Decimal("2.50"), None, None),
    }
    for actions in (
        ["unchanged", "updated", "retained", "inserted"],
        ["unchanged", "unchanged", "retained", "unchanged"],
    ):
        merged = queries.upsert_products(spark, data_dir, str(tmp_path / "table"))
        assert_rows_equal(
            merged,
            [(key, *values[key], action) for key, action in zip(values, actions)],
        )


def test_product_upsert_matches_brute_force(spark, data_dir, tmp_path):
    def load_products(folder):
        return {
            row[0]: row[1:6]
            for row in to_tuples(run_sql(folder, spec_sql("current_products")))
        }

    feed_rows = [row | {"run_date": LOAD_DATES[-1]} for row in typed_products(data_dir)]
    old = load_products(data_dir)
    new = load_products(write_data_folder(tmp_path, listings=feed_rows))
    actions = dict.fromkeys(old, "retained") | dict.fromkeys(new, "inserted")
    for key in old.keys() & new.keys():
        actions[key] = "unchanged" if old[key] == new[key] else "updated"
    expected = [(key, *values, actions[key]) for key, values in (old | new).items()]
    assert_rows_equal(queries.upsert_products(spark, data_dir), expected)


def test_review_merge_resumes_from_first_unmerged_load(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), REVIEW_KEY)
    quarantine_path = str(tmp_path / "quarantine")
    initial_rows = [
        review("returns", run_date=LOAD_DATES[0]),
        review("leaves", run_date=LOAD_DATES[0]),
        review("leaves", helpful_vote=3, run_date=LOAD_DATES[1]),
        review("anonymous", user_id=" ", run_date=LOAD_DATES[1]),
    ]
    merges.merge_reviews(
        table, make_dataframe(spark, REVIEWS, initial_rows), quarantine_path
    )

    new_rows = [
        review("returns", None, 1, None),
        review("returns", 4.0, 0),
        review(timestamp_ms=None),
    ]
    skipped_row = review("already merged", run_date=LOAD_DATES[1])
    all_reviews = make_dataframe(
        spark, REVIEWS, [*initial_rows, *new_rows, skipped_row]
    )
    merges.merge_reviews(table, all_reviews, quarantine_path)
    mtimes_before_rerun = get_file_mtimes(tmp_path / "table")
    merges.merge_reviews(table, all_reviews, quarantine_path)

    expected = [
        ("returns", None, 1, None, LOAD_DATES[0], LOAD_DATES[3], False),
        ("leaves", 5, 3, "fine", LOAD_DATES[0], LOAD_DATES[1], True),
    ]
    assert_rows_equal(table.read().drop("user_id", "timestamp_ms"), expected)
    assert get_file_mtimes(tmp_path / "table") == mtimes_before_rerun
    quarantined = read_snapshots(spark, quarantine_path).select(
        "parent_asin", "run_date"
    )
    assert_rows_equal(quarantined, [("anonymous", LOAD_DATES[1]), ("A", LOAD_DATES[3])])


def test_refresh_writes_only_changed_products(spark, tmp_path):
    old_date, new_date = LOAD_DATES[-2:]
    retained_keys = ("still", "renamed", "doubled")
    retained_rows = [
        review(key, run_date=day)
        for key in retained_keys
        for day in (old_date, new_date)
    ]
    reviews = make_dataframe(
        spark,
        REVIEWS,
        [*retained_rows, review("gone", run_date=old_date), review("doubled")],
    )
    listings = [
        make_listing("renamed", "Before", run_date=old_date),
        make_listing("renamed", "After"),
    ]
    table = VersionedTable(spark, str(tmp_path), merges.PRODUCT_KEY)
    for day in (old_date, new_date, new_date):
        merges.refresh_product_mart(
            table, reviews, make_dataframe(spark, META_DATA, listings), day
        )

    mart = table.read().select(
        "parent_asin", "product_title", "number_of_reviews", "refreshed_on"
    )
    expected = [
        ("still", None, 1, old_date),
        ("renamed", "After", 1, new_date),
        ("doubled", None, 2, new_date),
    ]
    assert_rows_equal(mart, expected)
    written_keys = spark.read.parquet(f"{tmp_path}/*/upsert-*").select("parent_asin")
    assert_rows_equal(written_keys, [("renamed",), ("doubled",), ("gone",)])
