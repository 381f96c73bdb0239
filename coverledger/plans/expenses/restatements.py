"""Deduplicate and upsert expense restatements, keeping the latest row per branch and month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, to_date, when

from coverledger.functions.cells import is_missing, parse_month, stripped
from coverledger.functions.periods import month_start
from coverledger.operators.dedup import dedup_keep_latest
from coverledger.operators.joins import join_lookup
from coverledger.operators.schema import require_columns
from coverledger.plans.expenses.conversion import cast_cost_columns
from coverledger.plans.expenses.layout import (
    COST_COLUMNS,
    EXPENSE_HEADERS,
    REPAIR_COLUMN,
    RESTATEMENT_ORDER,
)
from coverledger.sinks.versions import JobResult, OutputFolder, Version
from coverledger.sources.sheets import extract_staged_columns
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

BRANCH_MONTH_KEYS = ["branch_name", "month_start"]


def extract_keyed_rows(sheets: DataFrame) -> DataFrame:
    """Extract data rows as named string columns, trim the cost code and derive ``month_start``."""
    return extract_staged_columns(sheets, EXPENSE_HEADERS).withColumns(
        {
            "branch_name": stripped("branch_name"),
            "month_start": month_start(parse_month("month_period")),
        }
    )


def get_current_costs(
    sheets: DataFrame, columns: Sequence[str] = COST_COLUMNS
) -> DataFrame:
    """Return the latest typed row for each cost code and month, with a ``versions`` count.

    Deduplication selects whole rows, so Spark can't prune unused columns before the shuffle.
    ``columns`` lists the cost table columns to keep in addition to the key.
    """
    return _deduplicate_costs(extract_keyed_rows(sheets), columns)


def merge_expense_sheets(sheets: DataFrame, table_dir: str) -> JobResult:
    """Upsert expense files into the cost table, writing only the affected rows.

    Files may be applied in any order. Already processed files are skipped, so retries and reruns
    never double-count versions. Rows without a branch or month go to ``quarantine``.
    """
    pending = require_columns(sheets, (*RESTATEMENT_ORDER, "cells"))
    output = OutputFolder(sheets.sparkSession, table_dir)
    if output.latest():
        pending = join_lookup(pending, output.read("files"), ["file_id"], "left_anti")

    rows = materialize(extract_keyed_rows(pending))
    rejected = rows.withColumn("reason", _rejection_reason()).filter(
        isnotnull("reason")
    )
    with output.publish() as version:
        version.upsert(
            "costs",
            BRANCH_MONTH_KEYS,
            _merge_with_stored(version, _deduplicate_costs(rows)),
        )
        version.append("quarantine", rejected)
        version.append("files", rows.select("file_id").distinct())
    return JobResult.counting_rows(version.path, output.read("costs"))


def _deduplicate_costs(
    rows: DataFrame, columns: Sequence[str] = COST_COLUMNS
) -> DataFrame:
    unused = [
        name for name in COST_COLUMNS if name not in (*BRANCH_MONTH_KEYS, *columns)
    ]
    # Cast amounts first to reduce shuffle size, since numbers are smaller than their strings.
    valid = cast_cost_columns(rows.filter(isnull(_rejection_reason()))).drop(
        REPAIR_COLUMN, *unused
    )
    version_count = count("*").alias("versions")
    return dedup_keep_latest(valid, BRANCH_MONTH_KEYS, RESTATEMENT_ORDER, version_count)


def _merge_with_stored(version: Version, incoming: DataFrame) -> DataFrame:
    """Keep the later of the new and stored rows per incoming key, summing their version counts."""
    if "costs" not in version.before:
        return incoming
    incoming = materialize(incoming)
    combined = incoming.unionByName(
        version.previous_rows("costs", BRANCH_MONTH_KEYS, incoming)
    )
    return dedup_keep_latest(
        combined.withColumnRenamed("versions", "_versions"),
        BRANCH_MONTH_KEYS,
        RESTATEMENT_ORDER,
        F.sum("_versions").alias("versions"),
    ).drop("_versions")


def _rejection_reason() -> Column:
    return when(is_missing("branch_name"), "no_branch").when(
        isnull("month_start"), "no_month"
    )


def filter_files_received_before(sheets: DataFrame, cutoff_date: date) -> DataFrame:
    """Return all rows of the files with at least one row received before ``cutoff_date``."""
    file_ids = (
        sheets.filter(to_date("received_at") < cutoff_date).select("file_id").distinct()
    )
    return join_lookup(sheets, file_ids, ["file_id"], "left_semi")


def branch_cost_upsert(
    spark: SparkSession, data_dir: str, opening_day: date = date(2025, 4, 1)
) -> DataFrame:
    """Build the cost table as of ``opening_day``, then upsert all later files into it."""
    sheets = scan_table(spark, data_dir, "expense_sheets")
    table_dir = new_scratch_path(spark, "costs")
    merge_expense_sheets(filter_files_received_before(sheets, opening_day), table_dir)
    costs = merge_expense_sheets(sheets, table_dir).table
    return costs.select(
        *BRANCH_MONTH_KEYS,
        "file_id",
        "source_row",
        "no_of_emp",
        "rent",
        "total_exp",
        "versions"
    )
