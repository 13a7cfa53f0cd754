"""Tests for mart releases, external snapshot imports and account erasure, including interrupted runs."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reviewloom.plans import build, erasure, load
from reviewloom.plans.adoption import import_lake
from reviewloom.plans.erasure import erase_reviewers
from reviewloom.sources import catalog, files, snapshots
from reviewloom.sources.feeds import META_DATA, REVIEWS
from reviewloom.sources.literals import literal_table
from reviewloom.sources.scratch import materialize
from reviewloom.sources.warehouse import Warehouse
from tests.builders import (
    LOAD_DATES,
    get_file_mtimes,
    make_dataframe,
    make_listing,
    review,
    write_gzip,
)
from tests.compare import assert_rows_equal, to_tuples

FIRST, SECOND, THIRD = LOAD_DATES[:3]


@pytest.fixture
def lake(spark, tmp_path):
    return load.Lake(spark, str(tmp_path / "lake"), tmp_path.name.lower())


@pytest.fixture
def warehouse(spark, lake):
    return Warehouse(spark, f"{lake.root}/marts", lake.database)


def test_marts_are_published_atomically(spark, warehouse):
    def make_inputs(*product_ids, price=10.0):
        listings_df = make_dataframe(
            spark, META_DATA, [make_listing("A", price=price), make_listing("B")]
        )
        return (
            make_dataframe(
                spark, REVIEWS, [review(product_id) for product_id in product_ids]
            ),
            listings_df,
        )

    def read_published_marts():
        return {
            name: sorted(to_tuples(warehouse.table(name)))
            for name in build.MART_CONTROL_COLUMNS
        }

    build.build_marts(*make_inputs("A", "A", "B"), warehouse)
    marts_before = read_published_marts()
    with pytest.raises((PySparkException, Py4JJavaError)):
        build.build_marts(*make_inputs("A", price=1e12), warehouse)
    assert read_published_marts() == marts_before
    with pytest.raises(ValueError, match="not released"):
        build.release_marts(*make_inputs(), warehouse, max_removed_share=0.5)
    assert read_published_marts() == marts_before

    report = {
        row[0]: row[1:]
        for row in to_tuples(build.release_marts(*make_inputs(*"AAAB"), warehouse))
    }
    assert report["fact_product_overall"] == (3, 4, 1, 1, 1)
    assert report["fact_top_helpful_reviews"] == (0, 0, 3, 0, 1)
    assert_rows_equal(
        warehouse.table("fact_seller_reviews").select("total_reviews"), [(4,)]
    )


def write_external_partition(root: Path, table: str, run_date, **columns) -> None:
    partition_dir = Path(snapshots.snapshot_folder(f"{root}/{table}", run_date))
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), partition_dir / "data.parquet")


def test_external_lake_is_rejected_until_imported(spark, lake, tmp_path):
    external_root = tmp_path / "snapshots"
    null_strings = pa.array([None], pa.string())
    write_external_partition(
        external_root,
        "reviews",
        FIRST,
        parent_asin=["A"],
        verified_purchase=null_strings,
        x=null_strings,
    )
    write_external_partition(
        external_root, "reviews", SECOND, verified_purchase=[True], rating=[4], x=[1.5]
    )
    write_external_partition(
        external_root,
        "meta_data",
        FIRST,
        bought_together=null_strings,
        details=[{"heel": "low"}],
    )
    external_mtimes = get_file_mtimes(external_root)
    with pytest.raises(FileNotFoundError, match="adopt"):
        load.Lake(spark, str(tmp_path), "misread").register(REVIEWS)

    import_lake(str(external_root), lake)
    write_external_partition(
        external_root, "meta_data", SECOND, bought_together=[["B"]]
    )
    imported_mtimes = get_file_mtimes(lake.root)
    import_lake(str(external_root), lake)
    assert_rows_equal(
        lake.scan(REVIEWS).select(
            "run_date", "parent_asin", "verified_purchase", "rating", "x"
        ),
        [(FIRST, "A", None, None, None), (SECOND, None, True, 4.0, 1.5)],
    )
    assert_rows_equal(
        lake.scan(META_DATA).select("bought_together", "details.heel", "details.color"),
        [(None, "low", None), (["B"], None, None)],
    )
    assert external_mtimes.items() <= get_file_mtimes(external_root).items()
    assert imported_mtimes.items() <= get_file_mtimes(lake.root).items()

    write_external_partition(external_root, "reviews", THIRD, verified_purchase=["Y"])
    with pytest.raises(ValueError, match="can't adopt"):
        import_lake(str(external_root), lake)
    assert catalog.partition_dates(spark, lake.table_name(REVIEWS)) == [FIRST, SECOND]


@pytest.mark.parametrize("moves_before_stop", [0, 3])
def test_resumed_erasure_purges_requested_users_and_preserves_other_data(
    spark, lake, warehouse, tmp_path, monkeypatch, moves_before_stop
):
    # The accounts and their reviews are synthetic.
    rows = [
        review(user_id="stays", run_date=run_date)
        for run_date in (FIRST, SECOND, SECOND)
    ]
    rows += [
        review(user_id=user_id, text="secret", run_date=SECOND)
        for user_id in ("gone", " gone\t")
    ]
    lake.import_history(REVIEWS, make_dataframe(spark, REVIEWS, rows))
    records = [
        {"user_id": "gone", "text": "secret"},
        {"user_id": "Gone", "fit": {"size": 3}},
        {},
    ]
    lines = [
        json.dumps(records),
        '{"user_id": "gone", "text": "secret',
        '{"user_id": "stays", ',
    ]
    delivery_path = write_gzip(tmp_path / "delivery" / "part.jsonl.gz", lines)
    load.load_feeds({REVIEWS: delivery_path}, lake, THIRD)
    empty_listings_df = make_dataframe(spark, META_DATA, [])
    build.build_marts(
        lake.scan(REVIEWS), empty_listings_df, warehouse, [build.TOP_REVIEWS_MART]
    )
    mtimes_before = get_file_mtimes(
        snapshots.snapshot_folder(lake.table_path(REVIEWS), FIRST)
    )
    erasure_requests_df = literal_table(
        spark, [("gone ",), ("gone",), (None,)], "user_id string"
    )

    def move_or_interrupt(
        *args, move=files.move, remaining_moves=iter(range(moves_before_stop))
    ):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_interrupt)
        erase_reviewers(lake, warehouse, erasure_requests_df)
    erase_reviewers(lake, warehouse, erasure_requests_df)

    assert_rows_equal(
        lake.scan(REVIEWS).selectExpr("user_id", "_undeclared:fit.size::int"),
        [*[("stays", None)] * 3, ("Gone", 3), (None, None)],
    )
    assert_rows_equal(
        warehouse.table("fact_seller_reviews").select("total_reviews"), [(5,)]
    )
    assert (
        get_file_mtimes(snapshots.snapshot_folder(lake.table_path(REVIEWS), FIRST))
        == mtimes_before
    )
    for path in get_file_mtimes(lake.root):
        is_parquet = path.suffix == ".parquet"
        content = (
            pq.ParquetFile(path).read().to_pylist() if is_parquet else path.read_bytes()
        )
        assert "secret" not in str(content), path


def test_erasure_trims_requested_ids_once_and_ignores_blanks(
    spark, lake, warehouse, monkeypatch
):
    # The accounts are synthetic.
    user_ids = ["gone", "gone", " gone", None, "", " "]
    rows = [
        review(product_id, user_id=user_id)
        for product_id in ("A", None)
        for user_id in [*user_ids, "stays"]
    ]
    lake.import_history(REVIEWS, make_dataframe(spark, REVIEWS, rows))
    erasure_requests_df = materialize(
        literal_table(spark, zip(user_ids), "user_id string")
    )
    captured_dfs = []
    monkeypatch.setattr(
        erasure, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )

    erased_counts_df = erase_reviewers(lake, warehouse, erasure_requests_df)
    assert_rows_equal(erased_counts_df.drop("run_date"), [("A", 3), (None, 3)])
    assert_rows_equal(
        lake.scan(REVIEWS).select("user_id"), zip([None, "", " ", "stays"] * 2)
    )
    plan = captured_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1 and "Filter isnotnull(user_id" in plan


def test_erasure_writes_top_reviews_once_and_persists_across_rebuilds(
    spark, lake, warehouse
):
    # The accounts and their reviews are synthetic.
    rows = [review(user_id="stays"), review(user_id="gone", text="secret")]
    lake.import_history(REVIEWS, make_dataframe(spark, REVIEWS, rows))
    empty_listings_df = make_dataframe(spark, META_DATA, [])
    build.build_marts(
        lake.scan(REVIEWS), empty_listings_df, warehouse, [build.TOP_REVIEWS_MART]
    )
    erase_reviewers(
        lake, warehouse, literal_table(spark, [("gone",)], "user_id string")
    )
    all_versions = pq.read_table(f"{warehouse.root}/{build.TOP_REVIEWS_MART}")
    assert all_versions["review_message"].to_pylist() == ["fine"]

    for mart_name in (
        "fact_seller_reviews",
        "fact_review_quality",
        build.TOP_REVIEWS_MART,
    ):
        build.build_marts(lake.scan(REVIEWS), empty_listings_df, warehouse, [mart_name])
        assert_rows_equal(
            warehouse.table(build.TOP_REVIEWS_MART).select("review_message"),
            [("fine",)],
        )
