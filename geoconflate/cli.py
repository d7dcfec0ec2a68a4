"""Command-line interface: `python -m geoconflate JOB DATA_DIR [options]` runs any job in `geoconflate.plans`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.plans import (
    addresses,
    database,
    downloads,
    maps,
    publishing,
    renames,
    search,
    streams,
)
from geoconflate.session import build_session


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in (
            addresses,
            renames,
            database,
            publishing,
            downloads,
            maps,
            search,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of the job's optional parameters."""
    parser = argparse.ArgumentParser(
        "geoconflate", description="Address conflation and fuzzy geocoding on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="the folder of input tables, or several parted by semicolons",
        )
        subparser.add_argument(
            "--save-as",
            help="a new Parquet table for the result; otherwise its first rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is DEFAULT_CONVENTIONS:
                _add_region_options(subparser)
            elif parameter.default is False:
                subparser.add_argument(option, action="store_true")
            elif parameter.default is None:
                subparser.add_argument(option)
            elif parameter.default is not parameter.empty:
                subparser.add_argument(
                    option, type=type(parameter.default), default=parameter.default
                )
    return parser


def _add_region_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("conventions of the region")
    for name, default in vars(DEFAULT_CONVENTIONS).items():
        kwargs = (
            {"nargs": "+", "metavar": "CODE=WORD", "type": _code_and_word}
            if name == "type_words"
            else {}
        )
        group.add_argument(
            "--" + name.replace("_", "-"),
            default=default,
            help="default: %(default)r",
            **kwargs
        )


def _code_and_word(text: str) -> tuple[str, str]:
    code, word = text.split("=", 1)
    return code, word


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_as = options.pop("save_as")
    if "type_words" in options:
        options["type_words"] = dict(options["type_words"])
        options["conventions"] = Conventions(
            **{name: options.pop(name) for name in vars(DEFAULT_CONVENTIONS)}
        )
    result_df = job(build_session(), **options)
    if save_as:
        result_df.write.parquet(save_as)
    else:
        result_df.show(truncate=False)
