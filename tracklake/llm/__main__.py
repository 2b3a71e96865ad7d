"""Run a predefined corpus query and write its result: `python -m tracklake.llm --help`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tracklake.llm import queries
from tracklake.session import start_session
from tracklake.sources.scratch import scratch_scope

COMMANDS = (
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.exact_duplicates,
    queries.similar_documents,
    queries.repeated_passages,
    queries.source_mix,
    queries.packed_pieces,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected query. Query docstrings are used as help text."""
    parser = ArgumentParser(
        prog="tracklake.llm", description="Spark jobs for training corpora."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "tables", help="folder with documents, labels or pages as Parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    with scratch_scope():
        result = args.query(start_session(f"tracklake {args.command}"), args.tables)
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
