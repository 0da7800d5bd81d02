"""Command-line interface: ``python -m creditloom JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from creditloom.catalog import JOBS
from creditloom.runtime import build_session
from creditloom.sources.output import JobOutput


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run one job and show the start of its result.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the raw tables"
    )
    parser.add_argument(
        "--out",
        metavar="DIR",
        help="where to keep the job's outputs and, under results/, its result",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="""a job parameter as JSON or plain text, such as threshold=0.3 or 'settings={"max_rounds": 200}'""",
    )
    return parser


def parse_job_arguments(
    job: Callable, overrides: Sequence[str], out_dir: str | None
) -> dict[str, Any]:
    """Parse NAME=VALUE strings into keyword arguments. A JSON object overrides only the dataclass fields it names."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    job_kwargs = {"out_dir": out_dir} if "out_dir" in defaults else {}
    for name, _, raw_value in (override.partition("=") for override in overrides):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        job_kwargs[name] = (
            replace(defaults[name], **value) if is_dataclass(defaults[name]) else value
        )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "creditloom",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser(jobs, program)
    args = parser.parse_args(argv)
    try:
        job_kwargs = parse_job_arguments(jobs[args.job], args.set, args.out)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)

    spark = build_session()
    result = jobs[args.job](spark, args.data_dir, **job_kwargs)
    if args.out:
        result = JobOutput(spark, args.out).save(f"results/{args.job}", result)
    result.show()
