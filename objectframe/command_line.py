"""The ``list`` and ``run`` CLI subcommands for a set of jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from objectframe.session import get_session


def run_command(
    program: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """List the jobs, or run one and show or save its result."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run jobs on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", help="a name that the list command shows")
    run_parser.add_argument("folder", help="the folder that holds the Parquet tables")
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--output", metavar="PATH", help="where the job keeps tables and progress"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        run_parser.error(f"there is no job {args.job!r}; see the list command")
    job = jobs[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        run_parser.error(f"{args.job} keeps no tables; use --save to store its result")
    job_kwargs = {"output": args.output} if args.output else {}
    result_df = job(get_session(), args.folder, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
