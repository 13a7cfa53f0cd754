"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from reviewloom.ingest.raw_zone import RawZone
from reviewloom.marts.queries import materialize_view
from reviewloom.plans import adoption, build, erasure, load
from reviewloom.session import build_session
from reviewloom.sources import snapshots
from reviewloom.sources.datasets import read_meta_data, read_reviews
from reviewloom.sources.feeds import FEEDS, META_DATA, REVIEWS, Feed
from reviewloom.sources.warehouse import Warehouse
from reviewloom.streaming import intake, live_marts, monitors

QUERY_PACKAGES = (
    "marts",
    "plans",
    "ingest",
    "quality",
    "history",
    "analytics",
    "models",
)
STREAMS = {
    "ingest-reviews": intake.ReviewIngest,
    "new-reviews": intake.NewReviews,
    "snapshot-join": intake.SnapshotJoin,
    "seller-reviews": live_marts.SellerMart,
    "latest-products": live_marts.LatestProducts,
    "top-helpful-reviews": live_marts.TopHelpfulReviews,
    "rating-alerts": monitors.RatingAlerts,
    "reviewer-sessions": monitors.ReviewerSessions,
}

_OPTIONS = {
    "--reviews": {"required": True, "help": "gzipped JSON-lines files of reviews"},
    "--products": {
        "required": True,
        "help": "gzipped JSON-lines files of product listings",
    },
    "--raw-zone": {
        "required": True,
        "help": "folder for the normalised and the rejected lines",
    },
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--data": {
        "required": True,
        "help": "root of a lake, or a folder of Parquet tables",
    },
    "--warehouse": {"required": True, "help": "folder of the reporting tables"},
    "--existing": {
        "required": True,
        "help": "another tool's folder with reviews and meta_data",
    },
    "--reviewers": {
        "required": True,
        "help": "Parquet table with the user_id of each account",
    },
    "--max-removed-share": {
        "type": float,
        "default": 1.0,
        "help": "of any one mart's rows",
    },
    "--database": {
        "default": "reviewloom",
        "help": "catalog database (default: %(default)s)",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "date of the load (default: today, UTC)",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "loads (default: all)",
    },
    "--marts": {
        "choices": build.MART_CONTROL_COLUMNS,
        "nargs": "+",
        "default": list(build.MART_CONTROL_COLUMNS),
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an option of the query, such as warehouse=FOLDER",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of a `queries` module that turns a session and a data folder into rows."""
    modules = [
        import_module(f"reviewloom.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand. Any failure raises, and so ends the process with an error status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reviewloom").setLevel(logging.INFO)
    args.run(args)


def _ingest(args: argparse.Namespace) -> None:
    """Validate and normalise both feeds into a raw zone."""
    load.ingest_feeds(_feed_paths(args), RawZone(build_session(), args.raw_zone))


def _convert(args: argparse.Namespace) -> None:
    """Store the lake's raw zone as dated snapshots, and update the catalog."""
    lake = _open_lake(args)
    run_date = args.run_date or snapshots.today()
    load.convert_and_catalog(lake, FEEDS, run_date)


def _load(args: argparse.Namespace) -> None:
    """Ingest both feeds, store them as dated snapshots, and update the catalog."""
    load.load_feeds(_feed_paths(args), _open_lake(args), args.run_date)


def _run(args: argparse.Namespace) -> None:
    """Load both feeds, then build all marts from that load."""
    _show_control_totals(
        load.feeds_to_marts(_feed_paths(args), _open_lake(args), args.run_date)
    )


def _build(args: argparse.Namespace) -> None:
    """Rebuild the marts, or some of them, from all snapshots."""
    _show_control_totals(build.build_marts(*_tables_and_warehouse(args), args.marts))


def _release(args: argparse.Namespace) -> None:
    """Rebuild all marts, show what changes, and publish them unless too many rows would go."""
    report = build.release_marts(*_tables_and_warehouse(args), args.max_removed_share)
    report.orderBy("mart").show(truncate=False)


def _adopt(args: argparse.Namespace) -> None:
    """Take the snapshots that another tool wrote into the lake."""
    adoption.import_lake(args.existing, _open_lake(args))


def _erase(args: argparse.Namespace) -> None:
    """Remove the reviews of some accounts from the lake and the marts."""
    lake = _open_lake(args)
    warehouse = Warehouse(lake.spark, args.warehouse, args.database)
    reviewers = lake.spark.read.parquet(args.reviewers)
    _write_or_show(erasure.erase_reviewers(lake, warehouse, reviewers), args.output)


def _trace(args: argparse.Namespace) -> None:
    """Store the file and line of every record, and show those of the rejected lines."""
    warehouse = Warehouse(build_session(), args.warehouse, args.database)
    load.store_feed_lineage(_feed_paths(args), warehouse).filter(
        "outcome = 'rejected'"
    ).show()


def _backfill(args: argparse.Namespace) -> None:
    """Build the marts as they stood after past loads, partitioned by date."""
    _show_control_totals(build.backfill_marts(*_tables_and_warehouse(args), args.dates))


def _sql(args: argparse.Namespace) -> None:
    """Answer SQL over the views stg_reviews, stg_meta and int_joined_product_data."""
    _write_or_show(
        materialize_view(build_session(), args.data, args.statement), args.output
    )


def _query(args: argparse.Namespace) -> None:
    """Run a named query."""
    spark = build_session()
    query = named_queries()[args.name]
    readers = {
        "warehouse": lambda root: Warehouse(spark, root, args.database),
        "lake": lambda root: load.Lake(spark, root, args.database),
        "run_date": date.fromisoformat,
        "summary_window_days": int,
        **dict.fromkeys(
            ["path", "model_path", "raw_root", "output_root", "name", "sql"], str
        ),
    }
    accepted = [name for name in inspect.signature(query).parameters if name in readers]
    options = {}
    for option in args.set:
        name, _, value = option.partition("=")
        if name not in accepted:
            raise SystemExit(f"{args.name} has no option {name}; it has {accepted}")
        options[name] = readers[name](value)
    _write_or_show(query(spark, args.data, **options), args.output)


def _list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in named_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job, and show its table once it has caught up."""
    spark = build_session()
    job = STREAMS[args.name](spark, args.root, args.interval)
    sources = [args.landing]
    if isinstance(job, (intake.SnapshotJoin, live_marts.SellerMart)):
        if args.products is None:
            raise SystemExit(f"{args.name} needs --products")
        static = isinstance(job, live_marts.SellerMart)
        sources.append(
            read_meta_data(spark, args.products) if static else args.products
        )
    query = job.start(*sources)
    if args.interval:
        # A job may consist of two queries, and the failure of either must end the process.
        spark.streams.awaitAnyTermination()
    query.awaitTermination()
    try:
        table = job.read()
    except FileNotFoundError:
        print(f"no file has landed in {args.landing} yet")
    else:
        _write_or_show(table, args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[argparse.Namespace], None], options: str = ""):
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option in options.split():
            sub.add_argument(option, **_OPTIONS[option])
        return sub

    command(_ingest, "--reviews --products --raw-zone")
    command(_convert, "--lake --database --run-date")
    command(_load, "--reviews --products --lake --database --run-date")
    command(_run, "--reviews --products --lake --database --run-date")
    command(_build, "--data --warehouse --database --marts")
    command(_backfill, "--data --warehouse --database --dates")
    command(_release, "--data --warehouse --database --max-removed-share")
    command(_adopt, "--existing --lake --database")
    command(_erase, "--reviewers --lake --warehouse --database --output")
    command(_trace, "--reviews --products --warehouse --database")
    command(_sql, "--data --output").add_argument("statement")
    query = command(_query, "--data --output --database --set")
    query.add_argument("name", choices=named_queries(), metavar="name")
    command(_list)
    stream = command(_stream, "--output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    stream.add_argument(
        "--root", required=True, help="folder for the job's checkpoint and tables"
    )
    stream.add_argument(
        "--interval", help='such as "1 minute" (default: stop when caught up)'
    )
    stream.add_argument(
        "--products",
        help="landing folder for snapshot-join, data folder for seller-reviews",
    )
    return parser


def _feed_paths(args: argparse.Namespace) -> dict[Feed, str]:
    return {REVIEWS: args.reviews, META_DATA: args.products}


def _open_lake(args: argparse.Namespace) -> load.Lake:
    return load.Lake(build_session(), args.lake, args.database)


def _tables_and_warehouse(
    args: argparse.Namespace,
) -> tuple[DataFrame, DataFrame, Warehouse]:
    spark = build_session()
    tables = read_reviews(spark, args.data), read_meta_data(spark, args.data)
    return *tables, Warehouse(spark, args.warehouse, args.database)


def _show_control_totals(marts: dict[str, DataFrame]) -> None:
    build.control_totals(marts).orderBy("mart").show(truncate=False)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()
