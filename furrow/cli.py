"""Command-line argument parsing, command dispatch and exit codes."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

import furrow
from furrow import commands
from furrow.catalog import QUERIES, SECTIONS
from furrow.session import build_session
from furrow.workspace import scratch_scope

log = logging.getLogger(__name__)

# argparse settings for each option, keyed by command parameter name.
_CLI_OPTIONS = {
    "tables": {
        "metavar": "DIR",
        "help": "folder of input tables, each named <table>.parquet",
    },
    "base": {
        "metavar": "DIR",
        "help": "folder that holds lookups/, raw/, ledger/ and processed/",
    },
    "raw": {"metavar": "DIR", "help": "folder of raw batches"},
    "ledger": {
        "metavar": "DIR",
        "help": "folder of the ledger; if absent, it starts as the table extraction_log",
    },
    "lookups": {
        "metavar": "DIR",
        "help": "folder with soil_lookup.csv and crop_metadata.csv",
    },
    "labels": {
        "metavar": "DIR",
        "help": "output of extend-labels or of a dataset build, whose codes are used",
    },
    "dictionary": {
        "metavar": "DIR",
        "help": "take codes from this output of extend-labels, and add new labels to it",
    },
    "cleanse": {
        "action": "store_true",
        "help": "respell, repair, quarantine and impute, and keep codes stable",
    },
    "cleanse_with": {
        "metavar": "DIR",
        "help": "cleanse the batch, filling weather from market_obs in this folder",
    },
    "each_once": {
        "action": "store_true",
        "help": "keep only the first arrival of each observation",
    },
    "store": {
        "metavar": "DIR",
        "help": "folder or object-store location of the published batches",
    },
    "output": {"metavar": "DIR", "help": "folder to write to"},
    "inbox": {
        "metavar": "DIR",
        "nargs": "+",
        "help": "folder that files arrive in; of two, the quotes come first",
    },
    "run_date": {
        "metavar": "DATE",
        "type": date.fromisoformat,
        "help": "yyyy-MM-dd; where optional, today in UTC",
    },
    "source": {
        "choices": commands.COLLECTORS,
        "help": "where prices come from (default: %(default)s)",
    },
    "retry_delay": {
        "metavar": "SECONDS",
        "type": float,
        "help": "wait before a stage's retry (default: %(default)s)",
    },
    "workbooks": {
        "action": "store_true",
        "help": "also write the dataset as Excel workbooks",
    },
    "fail_if_idle": {
        "action": "store_true",
        "help": "exit with 1 if there was nothing to land or transform",
    },
    "redo": {
        "metavar": "BATCH_ID",
        "nargs": "+",
        "help": "batches to build again although the output has them",
    },
    "redo_stale": {
        "action": "store_true",
        "help": "build again the batches that edits to the lookups have outdated",
    },
    "model": {"choices": commands.MODELS},
    "target": {"choices": commands.PREDICTORS},
    "trained": {"metavar": "DIR", "help": "output folder of the command train"},
    "cutoff": {
        "metavar": "DATE",
        "help": "first date that is held out from training (default: %(default)s)",
    },
    "job": {"choices": commands.STREAMS},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; without it, stop when caught up",
    },
    "files_per_increment": {
        "metavar": "COUNT",
        "type": int,
        "help": "work off a backlog so many files at a time",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
}


def _format_query_list() -> str:
    lines = []
    for title, section in SECTIONS.items():
        lines += ["", f"{title}:"]
        lines += [
            f"  {query.__name__:28}{inspect.getdoc(query).splitlines()[0]}"
            for query in section
        ]
    return "\n".join(lines).replace("%", "%%")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="furrow", description=furrow.__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands.COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_CLI_OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0 on success or 1 on failure. Usage errors exit with code 2."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(furrow.__name__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            command(build_session(f"furrow {command.__name__}"), **options)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0
