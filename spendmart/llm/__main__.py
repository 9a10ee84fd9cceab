"""Run one operator with its production settings on a folder of input tables, and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spendmart.llm import queries
from spendmart.session import build_session

QUERIES = (
    queries.languages,
    queries.quality_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.document_fingerprints,
    queries.nearest_neighbours,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.stored_tokens,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("spendmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
