"""Command-line interface for running a single job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from hearthlog.catalog import JOB_MODULES, JOBS
from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.session import get_spark
from hearthlog.sources import scratch
from hearthlog.sources.inputs import MissingColumnsError
from hearthlog.sources.outputs import Outputs
from hearthlog.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv` and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthlog").setLevel(logging.INFO)
    try:
        _run(get_spark(args.master), args)
    except (FileNotFoundError, MissingColumnsError) as error:
        print(f"hearthlog: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    available_kwargs = {
        "out_dir": args.out_dir,
        "config": args.config,
        "pace": Pace(args.files_per_batch, args.interval),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    with scratch.temporary(spark):
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.out_dir and "out_dir" not in job_kwargs:
            result_df = Outputs(spark, args.out_dir).store(args.job, result_df)
        if args.show:
            result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthlog",
        description="Run a job on the tables of a stove-use study.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "--out-dir", help="the folder for stored tables; without it, nothing is kept"
    )
    parser.add_argument(
        "--config",
        type=_read_config,
        default=DEFAULT_CONFIG,
        help="a JSON file of study settings",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="streams: the most files in a micro-batch",
    )
    parser.add_argument(
        "--interval",
        help="streams: keep running and look for files this often, as in '5 minutes'",
    )
    return parser


def _read_config(path: str) -> StudyConfig:
    try:
        return StudyConfig.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _format_job_list() -> str:
    lines = []
    for module in JOB_MODULES:
        lines += ["", module.__doc__.splitlines()[0]]
        lines += [
            f"  {name:30}{job.__doc__.splitlines()[0]}"
            for name, job in JOBS.items()
            if job.__module__ == module.__name__
        ]
    return "\n".join(lines)
