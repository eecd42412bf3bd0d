"""Run one corpus query: ``python -m eventlens.llm NAME --tables FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from eventlens.llm import queries
from eventlens.session import build_session

QUERIES = (
    queries.quality_rule_cascade,
    queries.compression_quality_scores,
    queries.recurrent_toxicity_scores,
    queries.progressive_exact_dedup,
    queries.minhash_near_dedup,
    queries.suffix_array_dedup,
    queries.pareto_source_mix,
    queries.document_token_counts,
    queries.length_bucket_batches,
    queries.kd_tree_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="eventlens.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
