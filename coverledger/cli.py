"""Command-line interface with one subcommand per job.

A successful job prints one line of JSON with its published output path and metrics.
A failed job publishes nothing and exits with status 1.
"""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal, InvalidOperation
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from coverledger.catalog import REPORTS
from coverledger.errors import JobError
from coverledger.functions.efficiency import BandLimits
from coverledger.functions.periods import Period
from coverledger.plans import cycle
from coverledger.plans.branches import ranking, split
from coverledger.plans.estimates import sketches
from coverledger.plans.expenses import conversion, restatements
from coverledger.plans.intake import (
    expense_workbooks,
    inbox,
    marked_csv,
    payroll,
    policy_workbooks,
)
from coverledger.plans.models import premium_forecast
from coverledger.plans.policies import duplicates, exports, loading
from coverledger.plans.sales import dashboard, incremental, monthly
from coverledger.plans.staff import (
    efficiency_from_policies,
    efficiency_report,
    payscale,
    report_sheet,
)
from coverledger.session import build_session
from coverledger.sinks.reports import FORMATS
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.files import watch_files
from coverledger.sources.inputs import (
    scan_file_input,
    scan_input,
    scan_sheet_input,
    scan_typed_input,
)
from coverledger.streaming import (
    corrections,
    ingest,
    leaderboard,
    metrics,
    spells,
    workbooks,
)
from coverledger.streaming.runner import watch_table

logger = logging.getLogger(__name__)

InputReader = Callable[[SparkSession, str], object]


def period(text: str) -> Period:
    """Parse a date range such as ``2025-04-01:2025-10-31``."""
    start, end = map(date.fromisoformat, text.split(":"))
    return Period(start, end)


def band_limits(text: str) -> BandLimits:
    """Parse efficiency band thresholds such as ``0:1.99``."""
    poor_up_to, good_above = map(float, text.split(":"))
    return BandLimits(poor_up_to, good_above)


def weights(text: str) -> dict[str, Decimal]:
    """Parse segment weights such as ``HEALTH=4,LIFE=2``."""
    pairs = (item.split("=") for item in text.split(","))
    try:
        return {segment.upper(): Decimal(weight) for segment, weight in pairs}
    except InvalidOperation as error:
        raise ValueError(text) from error


_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PERIOD_ARG = {"type": period, "metavar": "FIRST_DAY:LAST_DAY"}

# Option names match the job parameters they set. Omitted options use the job's default.
OPTIONS = {
    "load_date": {**_DATE_ARG, "help": "day stamped on loaded rows; default today"},
    "through": {
        **_DATE_ARG,
        "help": "last day of entry to take in; default the latest",
    },
    "first_month": {**_DATE_ARG, "help": "first month to forecast"},
    "period": {**_PERIOD_ARG, "help": "days to report on"},
    "sales_period": {**_PERIOD_ARG, "help": "days of the monthly sales report"},
    "pay_period": {**_PERIOD_ARG, "help": "days of the pay report"},
    "months": {"nargs": "+", "help": "labels such as Apr-25; default the period's"},
    "biz_types": {"nargs": "+", "help": "business types that count; default N R"},
    "limits": {"type": band_limits, "metavar": "POOR_UP_TO:GOOD_ABOVE"},
    "by_calendar": {
        "action": "store_true",
        "help": "order labels such as Apr-25 by the calendar",
    },
    "weights": {"type": weights, "metavar": "SEGMENT=WEIGHT,..."},
    "branch": {"required": True, "help": "exact name of the branch"},
    "key": {"help": "column to split by; default d_branch"},
    "name": {
        "required": True,
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": "%(choices)s",
    },
    "file_format": {"choices": FORMATS, "help": "default parquet"},
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
}


@dataclass(frozen=True)
class Command:
    """A subcommand's job function, input readers and supported options."""

    job: Callable[..., JobResult]
    inputs: Mapping[str, InputReader]
    options: Sequence[str] = ()


@dataclass(frozen=True)
class DataFolder:
    """A directory of ``<table>.parquet`` datasets, for jobs that load their own tables."""

    spark: SparkSession
    path: str


def publish_report(
    data: DataFolder, output_dir: str, name: str, file_format: str = "parquet"
) -> JobResult:
    """Run a standard report on the tables in a data directory and publish the result."""
    report_df = REPORTS[name](data.spark, data.path)
    with OutputFolder(data.spark, output_dir).publish() as version:
        written = version.write("report", report_df, file_format)
    return JobResult.counting_rows(version.path, written)


def run_cycle(data: DataFolder, output_dir: str, **dates: date | Period) -> JobResult:
    """Run the full reporting cycle on a data directory, resuming where it last stopped."""
    return cycle.run_cycle(data.spark, data.path, output_dir, cycle.CycleDates(**dates))


_TABLE_INPUT = {"input": scan_input}
_FILE_INPUT = {"input": scan_file_input}
_EXPORT_INPUT = {"input": partial(scan_typed_input, table="policy_exports")}
_POLICY_INPUT = {"input": partial(scan_typed_input, table="policy_facts")}
_POLICY_AND_SALARY_INPUTS = {
    **_POLICY_INPUT,
    "salary": partial(scan_typed_input, table="salary_data"),
}
_EXPORT_STREAM = {"input": partial(watch_table, table="policy_exports")}
_POLICY_STREAM = {"input": partial(watch_table, table="policy_facts")}
_POLICY_AND_SALARY_STREAMS = {
    **_POLICY_STREAM,
    "salary": partial(watch_table, table="salary_data"),
}

COMMANDS = {
    "list-inbox": Command(inbox.publish_manifest, _FILE_INPUT),
    "scan-cells": Command(inbox.publish_cells, _FILE_INPUT),
    "prepare-workbooks": Command(
        policy_workbooks.prepare_policy_workbooks, _FILE_INPUT, ["load_date"]
    ),
    "stage-workbooks": Command(policy_workbooks.stage_policy_workbooks, _FILE_INPUT),
    "clean-csv": Command(marked_csv.clean_policy_csv_files, _FILE_INPUT),
    "load-salaries": Command(payroll.load_salary_workbooks, _FILE_INPUT),
    "convert-expense-workbooks": Command(
        expense_workbooks.convert_expense_workbooks, _FILE_INPUT
    ),
    "convert-expenses": Command(conversion.convert_expenses, _TABLE_INPUT),
    "merge-expenses": Command(
        restatements.merge_expense_sheets, {"input": scan_sheet_input}
    ),
    "prepare-exports": Command(exports.prepare_exports, _EXPORT_INPUT, ["load_date"]),
    "list-rejects": Command(exports.publish_rejects, _EXPORT_INPUT),
    "extract-branch": Command(exports.extract_branch, _TABLE_INPUT, ["branch"]),
    "load-exports": Command(loading.load_exports, _EXPORT_INPUT, ["load_date"]),
    "seed-policies": Command(loading.seed_policy_table, _POLICY_INPUT),
    "merge-exports": Command(loading.merge_exports, _EXPORT_INPUT, ["load_date"]),
    "remove-reloads": Command(duplicates.remove_reloads, _POLICY_INPUT),
    "monthly-pivot": Command(
        monthly.publish_monthly_pivot,
        _POLICY_INPUT,
        ["period", "months", "biz_types", "file_format"],
    ),
    "refresh-metrics": Command(incremental.refresh_metrics, _POLICY_INPUT, ["through"]),
    "payscale": Command(
        payscale.publish_payscale,
        _POLICY_AND_SALARY_INPUTS,
        ["period", "biz_types", "file_format"],
    ),
    "efficiency-sheet": Command(
        report_sheet.publish_report_sheet, _POLICY_AND_SALARY_INPUTS, ["period"]
    ),
    "efficiency": Command(
        efficiency_report.publish_efficiency_report,
        _TABLE_INPUT,
        ["limits", "by_calendar", "file_format"],
    ),
    "efficiency-wide": Command(
        efficiency_report.publish_wide_report, _TABLE_INPUT, ["limits", "by_calendar"]
    ),
    "efficiency-from-policies": Command(
        efficiency_from_policies.publish_efficiency_from_policies,
        _POLICY_AND_SALARY_INPUTS,
        ["period", "limits", "file_format"],
    ),
    "rank-branches": Command(
        ranking.publish_ranking, _TABLE_INPUT, ["weights", "file_format"]
    ),
    "split-by-branch": Command(
        split.split_by_branch, _TABLE_INPUT, ["key", "file_format"]
    ),
    "export-dashboard": Command(dashboard.publish_star, _POLICY_INPUT),
    "sketch-agents": Command(sketches.publish_agent_sketches, _POLICY_INPUT),
    "forecast": Command(
        premium_forecast.publish_forecast, _POLICY_INPUT, ["first_month"]
    ),
    "report": Command(publish_report, {"input": DataFolder}, ["name", "file_format"]),
    "cycle": Command(
        run_cycle, {"input": DataFolder}, ["load_date", "sales_period", "pay_period"]
    ),
    "watch-inbox": Command(
        workbooks.load_arriving_workbooks,
        {"input": watch_files},
        ["load_date", "interval"],
    ),
    "watch-exports": Command(
        ingest.ingest_policy_rows, _EXPORT_STREAM, ["load_date", "interval"]
    ),
    "watch-corrections": Command(
        corrections.track_corrected_totals, _EXPORT_STREAM, ["interval"]
    ),
    "watch-metrics": Command(
        metrics.track_monthly_metrics,
        _POLICY_STREAM,
        ["period", "biz_types", "interval"],
    ),
    "watch-efficiency": Command(
        metrics.track_efficiency, _POLICY_AND_SALARY_STREAMS, ["interval"]
    ),
    "watch-leaderboard": Command(
        leaderboard.track_leaderboard, _POLICY_STREAM, ["weights", "interval"]
    ),
    "watch-spells": Command(spells.track_selling_spells, _POLICY_STREAM, ["interval"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="coverledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        job_doc = command.job.__doc__
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        for input_name in command.inputs:
            subparser.add_argument(f"--{input_name}", required=True, metavar="LOCATION")
        subparser.add_argument("--output", required=True, metavar="FOLDER")
        for option in command.options:
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args["command"]]
    options = {name: args[name] for name in command.options if name in args}
    spark = spark or build_session()
    try:
        inputs = [reader(spark, args[name]) for name, reader in command.inputs.items()]
        result = command.job(*inputs, args["output"], **options)
    except (JobError, PySparkException) as error:
        logger.error("%s failed: %s", args["command"], error)
        return 1
    print(json.dumps({"published": result.path, **result.figures()}, default=str))
    return 0
