"""Convert expense sheets with human-readable headers to the typed, 25-column cost table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, count, desc, explode
from pyspark.sql.types import StringType, StructField, StructType

from coverledger.concurrency import meanwhile
from coverledger.functions.cells import (
    clean_text,
    coerce_amount,
    coerce_int,
    parse_month,
)
from coverledger.operators.schema import (
    conform_schema,
    convert_columns,
    rename_headers,
    require_columns,
    unmapped_headers,
)
from coverledger.plans.expenses.layout import (
    AMOUNT_COLUMNS,
    COST_COLUMNS,
    EXPENSE_HEADERS,
    TEXT_COLUMNS,
)
from coverledger.sinks.csv_files import sink_csv
from coverledger.sinks.versions import JobResult, OutputFolder, Version
from coverledger.sources.sheets import (
    filter_header_rows,
    extract_staged_columns,
    find_unknown_headers,
)
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

logger = logging.getLogger(__name__)

RAW_COST_SCHEMA = StructType([StructField(name, StringType()) for name in COST_COLUMNS])

_MAX_HEADERS_IN_WARNING = 20


def cast_cost_columns(raw_costs: DataFrame) -> DataFrame:
    """Cast the cost table's string columns to their target types. Only the month can be null.

    Unparseable numbers default to 0. The total is taken from the source and never recomputed.
    """
    typed = convert_columns(raw_costs, TEXT_COLUMNS, clean_text).withColumns(
        {
            "no_of_emp": coerce_int("no_of_emp"),
            "month_period": parse_month("month_period"),
        }
    )
    return convert_columns(typed, AMOUNT_COLUMNS, coerce_amount)


def build_branch_costs(sheet: DataFrame) -> DataFrame:
    """Build the cost table from a single sheet that uses its headers as column names."""
    if unmapped := unmapped_headers(sheet, EXPENSE_HEADERS):
        logger.warning("Unmapped expense headers: %s", unmapped)
    return cast_cost_columns(
        conform_schema(rename_headers(sheet, EXPENSE_HEADERS), RAW_COST_SCHEMA)
    )


def report_unmapped_headers(version: Version, headers: DataFrame, column: str) -> None:
    """Write each file's unmapped headers and log the most frequent, with a distinct count."""
    unknown = explode(array_distinct(find_unknown_headers(column, EXPENSE_HEADERS)))
    unmapped = version.write(
        "unmapped_headers", headers.select("file_id", unknown.alias("header"))
    )
    counts = unmapped.groupBy("header").count().orderBy(desc("count"), "header")
    if top_headers := [row.header for row in counts.take(_MAX_HEADERS_IN_WARNING)]:
        total = (
            counts.count()
            if len(top_headers) == _MAX_HEADERS_IN_WARNING
            else len(top_headers)
        )
        path = version.path_of("unmapped_headers")
        logger.warning(
            "Unmapped expense headers: %s (all %d are in %s)", top_headers, total, path
        )


def convert_expenses(sheets: DataFrame, output_dir: str) -> JobResult:
    """Write expense sheets as one load-ready CSV cost table.

    Accepts staged sheets (``file_id``, ``source_row``, ``cells``) or a single sheet with named
    columns.
    """
    with OutputFolder(sheets.sparkSession, output_dir).publish() as version:
        if "cells" in sheets.columns:
            headers = filter_header_rows(
                require_columns(sheets, ("file_id", "source_row"))
            )
            with meanwhile(
                sheets.sparkSession, report_unmapped_headers, version, headers, "cells"
            ):
                costs = cast_cost_columns(
                    extract_staged_columns(sheets, EXPENSE_HEADERS)
                )
                costs = materialize(
                    costs.select("file_id", "source_row", *COST_COLUMNS)
                )
        else:
            costs = build_branch_costs(sheets)
        written = sink_csv(costs.select(*COST_COLUMNS), version.path_of("costs"))
    return JobResult(version.path, costs, written.agg(count("*").alias("rows")))


def branch_cost_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every data row of the expense sheets to the cost table schema."""
    sheets = scan_table(spark, data_dir, "expense_sheets")
    return convert_expenses(sheets, new_scratch_path(spark, "costs")).table
