"""Single entry point for the full reporting cycle, resumable after an interruption."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from coverledger.concurrency import run_concurrently
from coverledger.errors import InputError
from coverledger.functions.periods import Period
from coverledger.operators.schema import missing_columns
from coverledger.plans.branches import ranking, split
from coverledger.plans.expenses import conversion
from coverledger.plans.policies import exports, rules
from coverledger.plans.sales import monthly
from coverledger.plans.staff import efficiency_report, payscale
from coverledger.sinks.csv_files import read_back_csv
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.inputs import scan_input
from coverledger.sources.tables import table_path
from coverledger.storage import new_scratch_path

REQUIRED_COLUMNS = {
    "policy_exports": exports.STAGED_COLUMNS,
    "expense_sheets": ("file_id", "source_row", "cells"),
    "policy_facts": payscale.EMPLOYEE_SALES_COLUMNS,
    "salary_data": payscale.SALARY_COLUMNS,
    "rm_report_rows": efficiency_report.REQUIRED,
    "segment_measures": ranking.REQUIRED,
    "branch_targets": ("d_branch",),
}
PREPARATION, ROLLUPS, REPORTS = 1, 2, 3


@dataclass(frozen=True)
class CycleDates:
    """Date parameters for one cycle. If ``load_date`` is unset, rows get the date at load time."""

    load_date: date | None = None
    sales_period: Period = monthly.SALES_PERIOD
    pay_period: Period = payscale.PAY_PERIOD


@dataclass(frozen=True)
class Stage:
    """A job in the cycle, with callables to run it into a directory and count its output."""

    name: str
    phase: int
    run: Callable[[str], JobResult]
    count: Callable[[JobResult], int] = lambda result: result.table.count()


def _build_stages(tables: Mapping[str, DataFrame], dates: CycleDates) -> list[Stage]:
    policies = tables["policy_facts"]
    salary = tables["salary_data"]
    return [
        Stage(
            "policy_export_prep",
            PREPARATION,
            lambda out: exports.prepare_exports(
                tables["policy_exports"], out, dates.load_date
            ),
            lambda result: read_back_csv(result.table, f"{result.path}/files").count(),
        ),
        Stage(
            "branch_cost_convert",
            PREPARATION,
            lambda out: conversion.convert_expenses(tables["expense_sheets"], out),
            lambda result: result.figures()["rows"],
        ),
        Stage(
            "rm_monthly_pivot",
            ROLLUPS,
            lambda out: monthly.publish_monthly_pivot(
                policies, out, dates.sales_period
            ),
        ),
        Stage(
            "rm_payscale",
            ROLLUPS,
            lambda out: payscale.publish_payscale(
                policies, salary, out, dates.pay_period
            ),
        ),
        Stage(
            "rm_efficiency_report",
            REPORTS,
            lambda out: efficiency_report.publish_efficiency_report(
                tables["rm_report_rows"], out
            ),
        ),
        Stage(
            "weighted_branch_ranking",
            REPORTS,
            lambda out: ranking.publish_ranking(tables["segment_measures"], out),
        ),
        Stage(
            "branch_split_export",
            REPORTS,
            lambda out: split.split_by_branch(tables["branch_targets"], out),
            lambda result: result.figures()["outputs"],
        ),
    ]


def run_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    dates: CycleDates,
    last_phase: int = REPORTS,
) -> JobResult:
    """Run preparation, rollups and reports, skipping stages completed by a previous run.

    All inputs are validated up front. Each stage publishes atomically to its own subdirectory and
    is then recorded in the run log. Stages within a phase run concurrently; if one fails, the
    others finish before the error is raised. A stage that completed with different dates is rerun.
    New data requires a new output directory.
    """
    stages = _build_stages(_read_input_tables(spark, data_dir), dates)
    stages = [stage for stage in stages if stage.phase <= last_phase]
    with OutputFolder(spark, f"{output_dir}/run_log/starts").publish() as run_version:
        run_number = run_version.name.number

    def run_stage(stage: Stage) -> str:
        log = OutputFolder(spark, f"{output_dir}/run_log/{stage.name}")
        if not log.latest() or log.read("entry").first().dates != repr(dates):
            result = stage.run(f"{output_dir}/{stage.name}")
            entry = spark.range(1, numPartitions=1).select(
                lit(stage.name).alias("stage_name"),
                lit(stage.phase).alias("phase"),
                lit(stage.count(result)).cast("long").alias("row_count"),
                lit(run_number).alias("finished_in"),
                lit(result.path).alias("path"),
                lit(repr(dates)).alias("dates"),
            )
            with log.publish() as version:
                version.write("entry", entry)
        return f"{log.latest_path()}/entry"

    entry_paths = []
    for phase in range(PREPARATION, last_phase + 1):
        entry_paths += run_concurrently(
            spark, run_stage, [s for s in stages if s.phase == phase]
        )
    run_log = spark.read.parquet(*entry_paths)
    in_this_run = col("finished_in") == run_number
    summary = run_log.agg(
        count_if(in_this_run).alias("stages_run"),
        count_if(~in_this_run).alias("stages_skipped"),
    )
    return JobResult(output_dir, run_log, summary)


def _read_input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = {
        name: scan_input(spark, table_path(data_dir, name)) for name in REQUIRED_COLUMNS
    }
    missing = [
        f"{name}.{column}"
        for name, required in REQUIRED_COLUMNS.items()
        for column in missing_columns(tables[name], required)
    ]
    if missing:
        raise InputError(f"The inputs lack required columns: {', '.join(missing)}")
    return tables


def reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation phase, resume the cycle in a second run, and return the run log."""
    output_dir = new_scratch_path(spark, "cycle")
    dates = CycleDates(rules.DEFAULT_LOAD_DATE)
    run_cycle(spark, data_dir, output_dir, dates, last_phase=PREPARATION)
    run_log = run_cycle(spark, data_dir, output_dir, dates).table
    return run_log.select("stage_name", "phase", "row_count", "finished_in")
