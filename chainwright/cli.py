"""Command-line interface: ``chainwright JOB DATA_DIR [options]``, with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from chainwright.registry import jobs
from chainwright.session import build_session

Jobs = Mapping[str, Callable]

_PREVIEW_ROWS = 20


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser whose subcommands and options are derived from the job signatures."""
    parser = argparse.ArgumentParser(
        prog="chainwright",
        description="Restore planning for a fleet of database servers.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or jobs()).items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "data_dir", help="folder with the fleet's Parquet tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_option_kwargs(parameter),
            )
        subparser.add_argument(
            "--save-as",
            help="new folder for the result as Parquet (default: print a preview)",
        )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` keyword arguments for a job parameter.

    Dates, timestamps and folders are required, since an unintended default would go unnoticed.
    """
    param_type = parameter.annotation
    default = parameter.default
    if param_type in (date, datetime):
        return {
            "type": param_type.fromisoformat,
            "required": True,
            "help": "local, in ISO format",
        }
    if default in (None, parameter.empty):
        return {"required": True, "help": "a folder that all executors can reach"}
    type_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if param_type is bool
        else {"type": param_type}
    )
    return {**type_kwargs, "default": default, "help": "default: %(default)s"}


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run a job from ``offered`` (the fleet jobs by default) and save or preview its result."""
    offered = offered or jobs()
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    save_as = options.pop("save_as")
    try:
        result = offered[name](build_session(f"chainwright {name}"), **options)
    except ValueError as error:
        parser.exit(2, f"chainwright {name}: {error}\n")
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)
