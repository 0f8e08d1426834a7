"""Command-line interface: ``python -m aulario.llm NAME --data DIR [--save DIR]``."""

import argparse
import inspect
from collections.abc import Sequence

from aulario.llm import queries
from aulario.session import build_session

COMMANDS = (
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.documents_without_repeats,
    queries.source_mixture,
    queries.mixture_residuals,
    queries.packed_sequences,
    queries.document_fingerprints,
    queries.near_duplicate_embeddings,
    queries.document_licenses,
    queries.repaired_conversations,
    queries.restructured_conversations,
    queries.source_divergence,
    queries.stored_token_ids,
)
# Query parameter name -> (CLI flag, add_argument kwargs).
_OPTIONS = {
    "output_dir": (
        "--output",
        {"required": True, "help": "folder for the files it writes"},
    ),
    "topic_column": (
        "--topic-column",
        {"help": "column of documents; default: guess by keywords"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per query."""
    parser = argparse.ArgumentParser(
        "aulario.llm", description="Text corpora as training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in COMMANDS:
        summary = inspect.getdoc(query).splitlines()[0]
        subparser = subparsers.add_parser(
            query.__name__, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for name in _OPTIONS.keys() & inspect.signature(query).parameters:
            flag, kwargs = _OPTIONS[name]
            subparser.add_argument(flag, dest=name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and save its result or show the first rows."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"aulario {args.query.__name__}")
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    result = args.query(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()
