"""Run one corpus job: ``python -m crashlake.llm JOB DATA_DIR [--save FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from crashlake.cli import add_job_arguments
from crashlake.jobs import is_job
from crashlake.llm import jobs
from crashlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="crashlake.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or the Spark defaults name it",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, function in inspect.getmembers(jobs, inspect.isfunction):
        if function.__module__ == jobs.__name__ and is_job(function):
            add_job_arguments(
                subparsers.add_parser(name, help=inspect.getdoc(function)), function
            )
    args = parser.parse_args(argv)
    args.run(build_session(args.master), args)


if __name__ == "__main__":
    main()
