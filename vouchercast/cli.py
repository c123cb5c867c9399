"""Command-line interface for running a single job with the given input and output paths."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vouchercast.operators.slices import Split
from vouchercast.plans import (
    audits,
    backfills,
    datasets,
    estimates,
    experiments,
    feeds,
    history_features,
    logs,
    models,
    resumable,
    scores,
    submissions,
    window_features,
)
from vouchercast.session import build_session
from vouchercast.sources.storage import join_path, write_table
from vouchercast.sources.tables import SCHEMAS, MultiLineCsv, Source, find_table_paths
from vouchercast.streaming import counters, ingest, serving

_JOB_MODULES = (
    submissions,
    logs,
    history_features,
    window_features,
    datasets,
    resumable,
    models,
    experiments,
    scores,
    estimates,
    audits,
    backfills,
    feeds,
    ingest,
    counters,
    serving,
)
_PREVIEW_ROWS = 20


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "source"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and _is_job(function)
}


def _table_location(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of the names {', '.join(SCHEMAS)}"
        )
    return table, path


def _calendar(path: str) -> list[Split]:
    try:
        entries = json.loads(Path(path).read_text(encoding="utf-8"))
        return [
            Split(**{**entry, "label_start": date.fromisoformat(entry["label_start"])})
            for entry in entries
        ]
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} is no list of splits: {error!r}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="vouchercast",
        description="Run a coupon redemption job on Spark.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input",
        metavar="FOLDER",
        help="folder with the tables, as NAME.parquet or NAME.csv",
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=PATH",
        help="path of a single table",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV values may hold line breaks",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder below which results are stored",
    )
    parser.add_argument(
        "--calendar", type=_calendar, metavar="FILE", help="JSON list of splits to use"
    )
    parser.add_argument(
        "--round-limit", type=int, metavar="N", help="most boosting rounds per model"
    )
    parser.add_argument(
        "--model-table",
        metavar="PATH",
        help="published model to score with, instead of training one",
    )
    parser.add_argument(
        "--extended",
        action="store_true",
        default=None,
        help="also use the optional inputs",
    )
    parser.add_argument(
        "--batch-bytes", type=int, metavar="N", help="input per batch of a stream"
    )
    parser.add_argument(
        "--master", metavar="URL", help="Spark master, if not run through spark-submit"
    )
    return parser


def _get_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, object]:
    """Build the job's keyword arguments. Exit with a usage error if the job does not support a given option."""
    job_parameters = inspect.signature(JOBS[args.job]).parameters
    cli_options = {
        name: getattr(args, name)
        for name in ("round_limit", "extended", "batch_bytes", "model_table")
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    for name in options.keys() - job_parameters:
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    if args.calendar is not None:
        split_parameters = [
            name
            for name, parameter in job_parameters.items()
            if isinstance(parameter.default, Split)
        ]
        if "splits" in job_parameters:
            options["splits"] = args.calendar
        elif len(split_parameters) == len(args.calendar):
            options.update(zip(split_parameters, args.calendar))
        else:
            parser.error(
                f"{args.job} takes a --calendar of {len(split_parameters)} splits"
            )
    if "output_dir" in job_parameters:
        options["output_dir"] = args.output
    return options


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    paths = {
        **(find_table_paths(spark, args.input) if args.input else {}),
        **dict(args.table),
    }
    if args.multi_line:
        return {table: MultiLineCsv(path) for table, path in paths.items()}
    return paths if args.table else args.input


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and preview its result. If it takes no ``output_dir``, write the result to ``<output>/<job>``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not args.input and not args.table:
        parser.error("give --input or --table")
    options = _get_job_options(parser, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("vouchercast").setLevel(logging.INFO)

    spark = build_session(args.master)
    result_df = JOBS[args.job](spark, _resolve_source(spark, args), **options)
    if "output_dir" not in options:
        result_df = write_table(result_df, join_path(args.output, args.job))
    result_df.show(_PREVIEW_ROWS)
