"""Apply one corpus operator to a corpus folder, and store its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from registry_lake.llm import queries
from registry_lake.session import build_session
from registry_lake.sources import locations

_QUERIES = (
    queries.token_round_trip,
    queries.quality_scores,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.source_mix,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.secret_spans,
    queries.spotsig_duplicates,
    queries.simhash_duplicates,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query selected on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m registry_lake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "corpus", help="the folder of documents.parquet and its companions"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(spark or build_session(), args.corpus)
    print(
        f"{locations.save_parquet(result_df, args.output).count()} rows in {args.output}"
    )


if __name__ == "__main__":
    main()
