"""Command-line interface with one subcommand per job in `slopewise.plans`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from slopewise.plans import (
    diagnostics,
    follow_up,
    intake,
    live,
    profiling,
    service,
    training,
)
from slopewise.session import build_session
from slopewise.sources.reports import write_table

JOB_MODULES = (profiling, training, diagnostics, service, intake, follow_up, live)

_OPTION_HELP = {
    "data_dir": "the folder that holds the input tables",
    "output_dir": "the folder for the job's output; a new one under spark.checkpoint.dir if left out",
    "model_dir": "the output folder of a job that saved a model",
    "tokenizer_dir": "the local folder that holds the tokenizer's model file; TOKENIZER_DIR if left out",
    "go_live": "the instant from which requests are streamed, such as 2024-07-01T00:00:00Z",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_options(job: Callable[..., DataFrame]) -> list[str]:
    return [name for name in inspect.signature(job).parameters if name != "spark"]


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slopewise", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for option in _get_job_options(job):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, required=option == "data_dir", help=_OPTION_HELP[option]
            )
        subparser.add_argument(
            "--result-dir",
            help="write the returned rows to a Parquet table in this folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many returned rows to print",
        )
        subparser.add_argument(
            "--master", help="the Spark master, when not started by spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slopewise").setLevel(logging.INFO)
    job = discover_jobs(modules)[args.job]
    result_df = job(
        build_session(args.master),
        **{option: getattr(args, option) for option in _get_job_options(job)},
    )
    if args.result_dir:
        result_df = write_table(args.result_dir, args.job, result_df)
    result_df.show(args.show, truncate=60)
