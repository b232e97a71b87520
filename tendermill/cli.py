"""Command-line interface: `python -m tendermill JOB ...`, with one subcommand per job.

A job's required parameters are positional arguments, and the others are options.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from tendermill.jobs import JOBS, Job
from tendermill.models.staging import UnparseableValuesError
from tendermill.quality import data_tests
from tendermill.session import get_session

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job and show or save its result. Return exit code 1 if a data test fails or publishing is blocked."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save_to", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tendermill").setLevel(logging.INFO)

    spark = get_session(master)
    spark.catalog.dropTempView(data_tests.TEST_RESULTS)
    try:
        result_df = jobs[job_name](spark, **options)
    except UnparseableValuesError as exc:
        logger.error("Nothing was published. %s", exc)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
    publish_blocked = (
        "published" in result_df.columns
        and not result_df.filter("NOT published").isEmpty()
    )
    return int(publish_blocked or data_tests.last_test_status(spark) is False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    common_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="otherwise, print this many rows",
    )

    parser = argparse.ArgumentParser(
        prog="tendermill", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            parents=[common_parser],
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        converter = date.fromisoformat if param_type is date else param_type
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter)
        elif param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
