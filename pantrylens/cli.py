"""The command line: list the jobs, run one, or refresh the stored daily report."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from pantrylens.catalog import jobs, get_job_summary
from pantrylens.plans.operations.refresh import refresh_daily_activity
from pantrylens.session import build_session
from pantrylens.sources import SchemaError
from pantrylens.sources.folders import Folder
from pantrylens.sources.sinks import write_atomically
from pantrylens.sources.tables import TABLE_COLUMNS
from pantrylens.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (SchemaError, argparse.ArgumentError) as error:
        parser.error(str(error))
    except FileExistsError as error:
        parser.error(f"{error} exists already, and results are never overwritten")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pantrylens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show every job and its purpose").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="the folder with the source tables, as <name>.parquet"
    )
    source_group.add_argument(
        "--tables",
        nargs="*",
        type=_parse_table_mapping,
        metavar="[SOURCE=]TABLE",
        help="catalog tables, such as sales.orders or lineitem=sales.lines; others are in the current namespace",
    )
    run_parser.add_argument(
        "--output",
        help="the folder to write to; without it, the first rows are printed",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, such as every '1 minute'",
    )

    refresh_parser = subparsers.add_parser(
        "refresh", help="apply new event loads to the stored daily report"
    )
    refresh_parser.set_defaults(command=_run_refresh)
    refresh_parser.add_argument(
        "--loads",
        required=True,
        help="the folder with a Parquet file or folder per load",
    )
    refresh_parser.add_argument(
        "--output", required=True, help="the folder of the stored report"
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_table_mapping(text: str) -> tuple[str, str]:
    """Parse ``[SOURCE=]TABLE``. The source name defaults to the unqualified table name."""
    source_name, _, table = text.rpartition("=")
    source_name = source_name or table.rpartition(".")[2].strip("`").lower()
    if source_name not in TABLE_COLUMNS:
        raise argparse.ArgumentTypeError(
            f"{source_name} is none of the sources {', '.join(TABLE_COLUMNS)}"
        )
    return source_name, table


def _list_jobs(options: argparse.Namespace) -> None:
    width = max(map(len, jobs()))
    for name, job in jobs().items():
        print(f"{name:{width}}  {get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    params = dict(options.set)
    accepted_params = inspect.getfullargspec(job).kwonlyargs
    writes_own_output = "output" in accepted_params
    if writes_own_output:
        params["output"] = options.output
    if options.every:
        params["pace"] = Pace(interval=options.every)
    if unknown_params := sorted(set(params) - set(accepted_params)):
        raise argparse.ArgumentError(
            None,
            f"{options.job} takes {accepted_params or 'no parameters'}, not {unknown_params}",
        )

    spark = build_session()
    source = options.input or {name: name for name in TABLE_COLUMNS} | dict(
        options.tables
    )
    result_df = job(spark, source, **params)
    if options.output and not writes_own_output:
        write_atomically(result_df, Folder(spark, options.output), options.job)
    else:
        result_df.show(truncate=40)


def _run_refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    loads_dir = Folder(spark, options.loads)
    loads = {
        name: spark.read.parquet((loads_dir / name).path) for name in loads_dir.names()
    }
    refresh_daily_activity(spark, loads, output=options.output).orderBy(
        "day", ascending=False
    ).show()
