"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from beatcast.plans import (
    audits,
    dashboard,
    deliveries,
    forecasts,
    history,
    ingest,
    streams,
    training,
    tuning,
)
from beatcast.session import build_session
from beatcast.sources.portal_http import HttpPortal
from beatcast.sources.sinks import write_dataset

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        dashboard,
        forecasts,
        history,
        training,
        tuning,
        ingest,
        deliveries,
        audits,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps job parameters to their CLI flags and argparse settings.
OPTIONS = {
    "output_dir": (
        "--output",
        {"required": True, "help": "folder for what the job stores"},
    ),
    "files_dir": (
        "--files",
        {"help": "folder of raw files, in place of the input table"},
    ),
    "history_dir": (
        "--history",
        {"help": "folder of the current system's CSV exports"},
    ),
    "legacy_dir": (
        "--legacy-history",
        {"help": "folder of the older system's CSV exports"},
    ),
    "boundaries_dir": ("--boundaries", {"help": "folder of GeoJSON files"}),
    "model_dir": ("--model", {"help": "a saved model to use instead of training one"}),
    "seed": (
        "--seed",
        {"type": int, "help": "of the split and the folds; default: %(default)s"},
    ),
    "outside_district": (
        "--outside",
        {"help": "district of incidents outside the region; default: %(default)s"},
    ),
    "listed_districts": (
        "--districts",
        {"nargs": "+", "help": "districts with a column in the forecast table"},
    ),
    "page_size": (
        "--page-size",
        {"type": int, "help": "records in a full page; default: %(default)s"},
    ),
    "legacy": (
        "--legacy",
        {"action": "store_true", "help": "the older system's data; give --order :id"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="beatcast", description="Incident analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        job_params = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        # Input tables are optional for jobs that can read from raw files or a portal.
        input_required = job_params["data_dir"].annotation is str
        command.add_argument(
            "--input",
            dest="data_dir",
            required=input_required,
            help="folder of input tables",
        )
        command.add_argument(
            "--result",
            help="write the result to RESULT/JOB instead of showing its first rows",
        )
        for parameter, (flag, settings) in OPTIONS.items():
            if parameter in job_params:
                command.add_argument(
                    flag,
                    dest=parameter,
                    default=job_params[parameter].default,
                    **settings,
                )
        if "run_date" in job_params:
            command.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        if "portal" in job_params:
            command.add_argument("--url", help="JSON endpoint of the dataset to fetch")
            command.add_argument(
                "--token-file",
                type=Path,
                help="local file that holds your application token",
            )
            command.add_argument(
                "--order", default=HttpPortal.order, help="default: %(default)s"
            )
            command.add_argument(
                "--limit", type=int, help="number of records to fetch; default: all"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("beatcast").setLevel(logging.INFO)
    if getattr(args, "url", None):
        token = args.token_file.read_text().strip() if args.token_file else None
        args.portal = HttpPortal(args.url, token, args.order, args.limit)
    job = JOBS[args.job]
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(build_session(), **job_kwargs)
    if args.result:
        write_dataset(result_df, f"{args.result}/{args.job}")
    else:
        result_df.show()
