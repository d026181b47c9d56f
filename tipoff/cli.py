"""Command-line interface: ``python -m tipoff JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tipoff.jobs import JOBS
from tipoff.ml.catalog import CLASSIFIER_NAMES, Classifier
from tipoff.session import build_session
from tipoff.sources.folders import Folder
from tipoff.sources.outputs import StoredTable, current_paths
from tipoff.streaming.runner import TriggerConfig

# Maps each optional job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "classifier": (
        "--classifier",
        {"type": Classifier, "help": ", ".join(CLASSIFIER_NAMES)},
    ),
    "classifiers": (
        "--classifiers",
        {"type": Classifier, "nargs": "+", "help": "default: all"},
    ),
    "model_dir": (
        "--model",
        {"help": "folder of a saved model, such as OUTPUT/final_model"},
    ),
    "season": ("--season", {"type": int, "help": "the recent season"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on a non-numeric cell"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each option the job accepts."""
    parser = argparse.ArgumentParser(prog="tipoff", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=doc)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="folder for results; without it they are shown"
        )
        for parameter in _OPTIONS.keys() & parameters:
            flag, settings = _OPTIONS[parameter]
            subparser.add_argument(
                flag, dest=parameter, default=argparse.SUPPRESS, **settings
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all that arrived"
            )
            subparser.add_argument("--interval", help="keep running, as in '1 minute'")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its output under ``results`` or show the first rows."""
    job = JOBS[args.job]
    result_df = job(spark, args.input, **_job_options(job, args))
    if args.output:
        table = StoredTable(Folder(spark, args.output) / "results" / args.job)
        table.replace(result_df)
        print(*current_paths(table.folder))
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tipoff").setLevel(logging.INFO)
    run(build_session(f"tipoff {args.job}"), args)


def _job_options(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, Any]:
    options = {**vars(args), "output_dir": args.output}
    if "interval" in options:
        options["pace"] = TriggerConfig(args.files_per_batch, args.interval)
    return {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
