"""Run a ready-made corpus query on a folder of Parquet tables and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import build_session

QUERIES = (
    queries.line_dedup,
    queries.license_scan,
    queries.toxicity,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.secret_scan,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.archived_pages,
    queries.near_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tillbook {args.query.__name__}"
    )
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
