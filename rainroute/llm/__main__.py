"""Run a corpus query over a folder of input tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from rainroute.llm import queries
from rainroute.runtime.session import open_session

QUERIES = (
    queries.top_inner_products,
    queries.deduplicated_lines,
    queries.predicted_languages,
    queries.balanced_shards,
    queries.simhash_groups,
    queries.token_digests,
    queries.license_findings,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m rainroute.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of documents.parquet and embeddings.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(open_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
