"""Command-line interface: `python -m tillwright <job> ...`.

Each job's arguments and help text are generated from its function signature and docstring. Parameters without a
default become positional arguments, and the others become options.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillwright.jobs import Report, get_report_metrics
from tillwright.plans import (
    batches,
    deliveries,
    erasure,
    exports,
    feeds,
    gates,
    history,
    hourly,
    learning,
    loads,
    quarantine,
    reports,
)
from tillwright.session import start_session
from tillwright.sinks.parquet import replace_table
from tillwright.streaming import loads as streaming_loads
from tillwright.streaming import monitors, users

JOBS: tuple[Callable, ...] = (
    reports.validated_revenue,
    reports.purchase_report,
    reports.purchase_activity,
    reports.duplicate_audit,
    reports.minute_counts,
    reports.user_stats,
    loads.daily_load,
    loads.typed_daily_load,
    loads.basket_load,
    loads.hourly_load,
    loads.route_by_date,
    loads.csv_daily_load,
    feeds.append_to_feed,
    feeds.load_feed,
    exports.daily_export,
    exports.clean_and_profile,
    exports.jsonl_to_parquet,
    exports.export_csv,
    exports.extract_records,
    exports.export_jsonl,
    exports.append_jsonl,
    exports.store_log_by_date,
    gates.publish_normalized,
    gates.gate_by_day,
    batches.resume_load,
    hourly.reload_hours,
    hourly.compact_to_daily,
    deliveries.start_store,
    deliveries.merge_new_events,
    deliveries.upsert_corrections,
    deliveries.refresh_user_totals,
    history.start_history,
    history.extend_history,
    history.versions_in_force,
    erasure.erase_users,
    quarantine.compact_quarantine,
    quarantine.replay_quarantine,
    learning.segment_users,
    learning.score_repeat_purchases,
    learning.forecast_traffic,
    learning.rank_unusual_users,
    learning.sketch_active_users,
    learning.summarize_ids,
    learning.screen_delivery,
    streaming_loads.dedupe_stream,
    streaming_loads.hourly_load_stream,
    streaming_loads.route_stream,
    monitors.minute_counts_stream,
    monitors.reject_alerts_stream,
    users.user_revenue_stream,
    users.sessions_stream,
    users.unmatched_refunds_stream,
)


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            f"{text} needs an offset, as in 2026-03-09T00:00+07:00"
        )
    return timestamp


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    value_type = next(iter(get_args(annotation)), annotation)
    if value_type is bool:
        settings = {"action": "store_true"}
    else:
        settings = {
            "type": _moment if value_type is datetime else value_type,
            "nargs": "+" if get_origin(annotation) is list else None,
        }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **settings)
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **settings
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand for each job in `JOBS`."""
    parser = argparse.ArgumentParser(
        prog="tillwright", description="Run a job over commerce events."
    )
    parser.add_argument(
        "--save-tables",
        metavar="PATH",
        help="write the report's tables here as Parquet, in full",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def _output_report(report: Report, tables_path: str | None) -> None:
    tables = {
        name: value for name, value in report.items() if isinstance(value, DataFrame)
    }
    if metrics := get_report_metrics(report):
        print(json.dumps(metrics, ensure_ascii=False))
    for name, table in tables.items():
        if tables_path:
            replace_table(table, f"{tables_path}/{name}")
        else:
            print(f"{name}:")
            table.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its metrics as JSON, preview or save its tables, and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    tables_path = arguments.pop("save_tables")
    try:
        report = job(start_session(), **arguments) or {}
    except (ValueError, FileExistsError, AnalysisException) as error:
        print(f"tillwright: {error}", file=sys.stderr)
        return 1
    _output_report(report, tables_path)
    return 1 if report.get("failed") else 0
