"""Command-line interface: ``python -m aulario NAME --data DIR [--output DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from aulario.jobs.backfill import load_years
from aulario.queries import QUERIES
from aulario.session import build_session, overridden
from aulario.sources.folders import STORE_SETTING
from aulario.streaming import captures, monitors

_STREAMING_COMMANDS = (
    captures.ingest_teachings,
    captures.upsert_teachings,
    monitors.track_requests,
    monitors.track_hosts,
    monitors.track_runs,
)

# Query or job parameter name -> (CLI flag, argparse keyword arguments).
_OPTIONS = {
    "data_dir": ("--data", {"help": "folder of the input tables"}),
    "inbox": (
        "--inbox",
        {"help": "folder in which files arrive, in one subfolder per table"},
    ),
    "output_dir": ("--output", {"help": "folder of the job's tables"}),
    "year_position": (
        "--year-position",
        {"type": int, "help": "place in the year list, from 0"},
    ),
    "year_positions": (
        "--year-positions",
        {"type": int, "nargs": "+", "help": "default: all"},
    ),
    "stop_after": (
        "--stop-after",
        {"type": int, "help": "years to load before stopping"},
    ),
    "years_per_step": (
        "--years-per-step",
        {"type": int, "help": "years between saves"},
    ),
    "batches": ("--batches", {"type": int, "help": "number of batches to write in"}),
    "loaded_before": (
        "--loaded-before",
        {"help": "time that the first load of captures ends at"},
    ),
    "max_distance": (
        "--max-distance",
        {"type": int, "help": "edits that a suggestion may need"},
    ),
    "memory_hours": (
        "--memory-hours",
        {"type": float, "help": "how long a stream keeps an id"},
    ),
    "share": (
        "--share",
        {"type": float, "help": "share of all requests that makes a URL hot"},
    ),
}


def _add_subcommand(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    command.set_defaults(function=function, save=None)
    command.add_argument(
        "--store", help="folder in which to keep parsed pages for later commands"
    )
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag, kwargs = _OPTIONS[parameter.name]
        required = parameter.default is parameter.empty
        command.add_argument(
            flag,
            dest=parameter.name,
            required=required,
            default=argparse.SUPPRESS,
            **kwargs,
        )
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand for each query, job and stream, exposing its parameters as options."""
    parser = argparse.ArgumentParser(
        "aulario", description="Course catalogues as tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in (*QUERIES.values(), *_STREAMING_COMMANDS):
        command = _add_subcommand(subparsers, function)
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    _add_subcommand(subparsers, load_years)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then save its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    save_path = arguments.pop("save")
    settings = (
        {STORE_SETTING: store_dir} if (store_dir := arguments.pop("store")) else {}
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aulario").setLevel(logging.INFO)
    spark = build_session(f"aulario {function.__name__}")
    with overridden(spark, settings):
        result = function(spark, **arguments)
    if save_path:
        result.write.parquet(save_path)
    elif function is not load_years:
        result.show()
