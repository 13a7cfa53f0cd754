"""Command-line interface for the corpus queries."""

import argparse
from collections.abc import Sequence

from reviewloom.llm import queries
from reviewloom.session import build_session

QUERIES = {
    "mix": queries.source_mix,
    "licenses": queries.document_licenses,
    "line-dedup": queries.deduplicated_lines,
    "personal-data": queries.personal_data_spans,
    "languages": queries.document_languages,
    "near-duplicates": queries.near_duplicates,
    "benchmark-leaks": queries.benchmark_leaks,
    "shared-passages": queries.repeated_passages,
    "tokens": queries.document_tokens,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and show its result or write it as Parquet."""
    parser = argparse.ArgumentParser(prog="reviewloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result, instead of showing it"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
