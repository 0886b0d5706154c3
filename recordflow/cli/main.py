"""Parse command-line arguments, load the configuration and run the requested job."""

import argparse
import json
import logging
import time
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from recordflow.cli import batch_jobs, stream_jobs
from recordflow.cli.run import Run
from recordflow.config import Config, ConfigError, validate_choice
from recordflow.session import build_session
from recordflow.sources.workspace import scratch_scope

logger = logging.getLogger(__name__)

JOBS = {
    job.__name__.replace("_", "-"): job for job in (*batch_jobs.JOBS, *stream_jobs.JOBS)
}


def run_job(spark: SparkSession, job_name: str, config: Config) -> None:
    """Run a job to completion and clean up its intermediate data."""
    start_time = time.monotonic()
    with scratch_scope(spark):
        JOBS[validate_choice(job_name, JOBS, "job")](Run(spark, config))
    logger.info("Finished %s in %.0f seconds", job_name, time.monotonic() - start_time)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Print an error and exit with status 2 if the configuration is invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("recordflow").setLevel(logging.INFO)
    try:
        config = json.loads(args.config.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        parser.error(f"Can't read {args.config}: {error}")
    if not isinstance(config, dict):
        parser.error(f"{args.config} must hold a JSON object")
    try:
        run_job(build_session(args.master), args.job, config)
    except ConfigError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="recordflow",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog=f"jobs, with their [optional] settings:\n{jobs_help}\n\n{stream_jobs.SHARED_SETTINGS_HELP}",
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("config", type=Path, help="a JSON file with the job's settings")
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit supplies one"
    )
    return parser
