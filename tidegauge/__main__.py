"""CLI entry point: ``python -m tidegauge JOB --input FOLDER [--output FOLDER] [--set NAME=VALUE]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tidegauge.plans.catalog import JOBS
from tidegauge.session import build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run a job and write its result to ``<output>/result`` as Parquet, or show the first rows if no output is set."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, settings = jobs[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown_settings := [name for name in settings if name not in job_params]:
        parser.error(
            f"{args.job} has no setting {', '.join(unknown_settings)}; it has: {', '.join(job_params) or 'none'}"
        )
    if "output_dir" in job_params:
        settings.setdefault("output_dir", args.output)

    result_df = job(build_session(args.master), args.input, **settings)
    if args.output:
        result_df.write.parquet(f"{args.output.rstrip('/')}/result", mode="overwrite")
    else:
        result_df.show()


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidegauge", description="Jobs on monitoring metrics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        setting_names = ", ".join(list(inspect.signature(job).parameters)[2:]) or "none"
        job_parser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output",
            help="the folder for the result and for everything else that the job writes",
        )
        job_parser.add_argument(
            "--master", help="a Spark master URL, if spark-submit gives none"
        )
        job_parser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"JSON or text: {setting_names}",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
