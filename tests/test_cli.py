"""End-to-end CLI tests, from ingesting the two feeds to running reports on the data lake."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import reviewloom
from reviewloom.cli import main
from reviewloom.streaming.intake import ReviewIngest
from tests.builders import write_gzip
from tests.compare import assert_rows_equal


@pytest.fixture
def feeds(tmp_path) -> list[str]:
    reviews_path = write_gzip(
        tmp_path / "r" / "r.jsonl.gz", ['{"Parent Asin": "A", "Rating": 4}']
    )
    products_path = write_gzip(
        tmp_path / "p" / "p.jsonl.gz", ['{"parent_asin": "A", "store": "Acme"}']
    )
    return ["--reviews", reviews_path, "--products", products_path]


def test_runs_jobs_individually(spark, feeds, tmp_path, capsys):
    lake = f"{tmp_path}/lake"
    database_arg = "--database=stepwise"
    main(["ingest", *feeds, "--raw-zone", f"{lake}/raw"])
    main(["convert", "--lake", lake, database_arg, "--run-date", "2025-01-01"])
    main(["load", *feeds, "--lake", lake, database_arg, "--run-date", "2025-01-02"])

    build_args = ["--data", lake, "--warehouse", f"{tmp_path}/marts", database_arg]
    main(["build", *build_args, "--marts", "fact_seller_reviews"])
    assert_rows_equal(
        spark.table("stepwise.fact_seller_reviews").select("total_reviews"), [(4,)]
    )

    main(["query", "current_products", "--data", lake, "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("seller"), [("Acme",)]
    )
    main(["sql", "SELECT upper(seller) FROM stg_meta", "--data", lake])
    main(["list"])
    stdout = capsys.readouterr().out
    assert "ACME" in stdout and "seller_scorecard" in stdout


def test_query_accepts_only_supported_options(spark, odd_dir, tmp_path):
    options = ["--data", odd_dir, "--database=chosen", "--set", f"warehouse={tmp_path}"]
    main(["query", "product_history", *options])
    stored = spark.read.parquet(f"{tmp_path}/product_history")
    assert stored.count() == spark.table("chosen.product_history").count() > 0
    with pytest.raises(SystemExit, match="no option warehouse"):
        main(["query", "stg_meta", *options])


def test_stream_stops_when_caught_up(spark, feeds, tmp_path, capsys):
    (tmp_path / "none").mkdir()
    main(
        [
            "stream",
            "new-reviews",
            "--landing",
            f"{tmp_path}/none",
            "--root",
            f"{tmp_path}/idle",
        ]
    )
    main(
        ["stream", "ingest-reviews", "--landing", feeds[1], "--root", f"{tmp_path}/job"]
    )
    stdout = capsys.readouterr().out
    assert "no file has landed" in stdout and "r.jsonl.gz" in stdout
    assert_rows_equal(
        ReviewIngest(spark, f"{tmp_path}/job").read(), [("r.jsonl.gz", 0, "A", 4, None)]
    )


def test_full_pipeline_when_workers_cannot_import_package(feeds, tmp_path):
    package_root = str(Path(reviewloom.__file__).parents[1])
    script = f"import sys; sys.path.append({package_root!r}); import reviewloom.cli as c; c.main()"
    command = [sys.executable, "-c", script, "run", *feeds, "--lake", "relative/lake"]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=600, capture_output=True)
    sellers = pq.read_table(tmp_path / "relative/lake/marts/fact_seller_reviews")
    assert sellers["seller"].to_pylist() == ["Acme"]
