"""CLI with subcommands and options generated from function signatures in ``wordtide.commands``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin

from wordtide.commands import COMMANDS
from wordtide.session import get_or_create_session

_OPTION_HELP = {
    "accounts": "text file with one account name per line",
    "channels": "Parquet table of channels",
    "checkpoint": "folder in which the job keeps its position and state",
    "cloud": "name of the saved cloud",
    "corrections": "new folder for the log of corrected totals",
    "data_dir": "folder that holds <table>.parquet for each table",
    "drain": "stop once the input that is there now is worked off",
    "each_message_once": "publish only the first delivery of each message",
    "exports": "folder of JSON-lines files",
    "folder": "folder of the table, such as STORE/words.table",
    "from_stored_totals": "let a new checkpoint go on from the table's totals",
    "home": "folder for rejects and for whatever has no other place",
    "in_advance": "do not wait for data",
    "keyed": "all updates of a word share a partition, as in logs that 'count' writes",
    "kind": "what to keep up to date",
    "message_log": "folder or kafka://<servers>/<topic>",
    "messages": "Parquet table of chat events",
    "metric": "what words are ranked by",
    "name": "name of the query",
    "output": "folder for the result",
    "own_account": "author whose messages are left out",
    "partitions": "number of partitions",
    "prefix": "beginning of the names of the count tables to read",
    "rejects": "folder for the input that cannot be used",
    "replace": "overwrite a cloud of the same name",
    "retention_hours": "how long before the newest record the log is kept",
    "size": "number of words",
    "snapshot": "folder of the count table for expired records",
    "start": "where in the log a new checkpoint begins",
    "store": "folder of count tables and saved clouds",
    "table": "name of the count table",
    "unsent": "folder for the events that have no body",
    "update_log": "folder or, for streams and republishing, kafka://<servers>/<topic>",
    "wait_seconds": "how long to wait for the first row",
    "word_field": "JSON field of an update that holds the word",
    "word_lists": "Parquet table of word lists",
}

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected command and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)
    try:
        command(
            get_or_create_session(f"wordtide {_to_kebab_case(command.__name__)}"),
            **options,
        )
    except Exception:
        logger.exception("%s failed", _to_kebab_case(command.__name__))
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "wordtide", description="Word counts and clouds of a chat."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_build_option_kwargs(parameter)
            )
    return parser


def _get_command_parameters(command: Callable[..., None]) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters.values())[1:]


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    help_text = _OPTION_HELP[parameter.name]
    if parameter.annotation is bool:
        return {"help": help_text, "action": "store_true"}
    kwargs: dict[str, Any] = {
        "help": help_text,
        "type": int if parameter.annotation is int else str,
    }
    if get_origin(parameter.annotation) is Literal:
        kwargs["choices"] = get_args(parameter.annotation)
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {
        **kwargs,
        "default": parameter.default,
        "help": f"{help_text} (default: %(default)s)",
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
