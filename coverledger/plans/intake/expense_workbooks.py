"""Convert a folder of branch expense workbooks to load-ready CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, isnull, lit, size

from coverledger.functions.money import total
from coverledger.functions.names import prepared_name
from coverledger.operators import file_status
from coverledger.plans.expenses.conversion import (
    report_unmapped_headers,
    cast_cost_columns,
)
from coverledger.plans.expenses.layout import COST_COLUMNS, EXPENSE_HEADERS
from coverledger.sinks.csv_files import sink_file_rows, with_output_names
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.files import scan_inbox, scan_workbooks
from coverledger.sources.sheets import (
    data_rows,
    filter_header_rows,
    extract_columns,
    find_unknown_headers,
)
from coverledger.storage import materialize, new_scratch_path

_METRIC_COLUMNS = (
    "records",
    "unmapped_headers",
    "dated_records",
    "total_rent",
    "total_exp",
)


def convert_expense_workbooks(files: DataFrame, output_dir: str) -> JobResult:
    """Write each readable expense workbook as CSV with the cost table's 25-column schema.

    Missing or unmapped headers never fail a file; unmapped headers are reported by name.
    """
    file_rows = materialize(scan_workbooks(files))
    costs = cast_cost_columns(
        extract_columns(file_rows.filter(isnull("error")), EXPENSE_HEADERS)
    )
    output_rows = costs.withColumns(
        {
            "header": lit(list(COST_COLUMNS)),
            "cells": array(*(col(name).cast("string") for name in COST_COLUMNS)),
        }
    )
    output_name = prepared_name("file_path")
    statuses = with_output_names(
        _build_file_statuses(file_rows, costs), output_dir, output_name
    )
    with OutputFolder(files.sparkSession, output_dir).publish() as version:
        statuses = version.write("status", statuses)
        report_unmapped_headers(version, filter_header_rows(file_rows), "header")
        sink_file_rows(output_rows, version.path_of("files"), output_name)
    return JobResult(version.path, statuses, file_status.count_file_outcomes(statuses))


def _build_file_statuses(file_rows: DataFrame, costs: DataFrame) -> DataFrame:
    totals = (
        data_rows(costs)
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            count("month_period").alias("dated_records"),
            total("rent").alias("total_rent"),
            total("total_exp").alias("total_exp"),
        )
    )
    unmapped_count = size(find_unknown_headers("header", EXPENSE_HEADERS)).cast("long")
    statuses = file_status.workbook_status(file_rows).withColumn(
        "unmapped_headers", unmapped_count
    )
    return file_status.fill_metrics_by_status(
        statuses.drop("header").join(totals, "file_id", "left"), _METRIC_COLUMNS
    )


def branch_cost_workbook_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the inbox's expense workbooks and return each file's status and totals."""
    files = scan_inbox(spark, data_dir, "expense")
    statuses = convert_expense_workbooks(
        files, new_scratch_path(spark, "expense-workbooks")
    ).table
    return statuses.select("file_id", "status", *_METRIC_COLUMNS)
