"""Trace the ingestion steps from raw files to load-ready rows, and sink write/read round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_size, count, explode

from coverledger.functions.names import (
    BRANCH_OUTPUT,
    is_csv_path,
    is_workbook_path,
    prepared_name,
)
from coverledger.operators import schema
from coverledger.operators.file_status import workbook_status
from coverledger.operators.sizing import rebalance_for_write
from coverledger.plans.branches.split import split_by_branch
from coverledger.plans.expenses.conversion import RAW_COST_SCHEMA, build_branch_costs
from coverledger.plans.expenses.layout import EXPENSE_HEADERS
from coverledger.plans.intake.inbox import discover_inputs
from coverledger.plans.intake.payroll import PAYROLL_HEADERS
from coverledger.plans.intake.policy_workbooks import ingest_batch_status
from coverledger.plans.policies import rules
from coverledger.plans.policies.exports import compute_branch_control_totals
from coverledger.plans.sales.monthly import compute_monthly_metrics
from coverledger.sinks.csv_files import read_back_csv, sink_csv, sink_per_source
from coverledger.sinks.reports import sink_report
from coverledger.sources.files import scan_csv_files, scan_inbox, scan_workbooks
from coverledger.sources.sheets import (
    filter_header_rows,
    extract_staged_columns,
    find_unknown_headers,
)
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path


def _summarize_file_shapes(file_rows: DataFrame) -> DataFrame:
    return file_rows.groupBy("file_id", "file_path", "error").agg(
        F.max(array_size("header")).alias("columns"), count("cells").alias("data_rows")
    )


def _read_expense_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all expense files into one DataFrame with the template headers as column names."""
    expenses = extract_staged_columns(
        scan_table(spark, data_dir, "expense_sheets"), EXPENSE_HEADERS
    )
    return expenses.select(*EXPENSE_HEADERS.values()).toDF(*EXPENSE_HEADERS)


def trace_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy table as read by the reports."""
    return scan_table(spark, data_dir, "policy_facts")


def trace_discover_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox manifest with each file's path."""
    return discover_inputs(scan_table(spark, data_dir, "inbox_files"))


def trace_scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's column and data row counts, or its read error."""
    files = scan_table(spark, data_dir, "inbox_files").filter(
        is_workbook_path("file_path")
    )
    return _summarize_file_shapes(scan_workbooks(files))


def trace_scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's column and data row counts, or its read error."""
    files = scan_table(spark, data_dir, "inbox_files").filter(is_csv_path("file_path"))
    return _summarize_file_shapes(scan_csv_files(files))


def trace_require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payroll workbook for required columns and list any that are missing."""
    file_rows = scan_workbooks(scan_inbox(spark, data_dir, "salary"))
    return workbook_status(file_rows, list(PAYROLL_HEADERS)).drop(
        "header", "received_at"
    )


def trace_ingest_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run policy ingestion and return each workbook's status, reason and totals."""
    file_rows = materialize(scan_workbooks(scan_inbox(spark, data_dir, "policy")))
    return ingest_batch_status(file_rows).drop("received_at")


def trace_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals by branch for the staged exports, excluding failed files."""
    return compute_branch_control_totals(scan_table(spark, data_dir, "policy_exports"))


def trace_policy_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export rows with valid amounts in load-ready format."""
    exports = scan_table(spark, data_dir, "policy_exports").drop("received_at")
    return rules.prepare_policies(
        exports.filter(~rules.has_bad_amount()), rules.DEFAULT_LOAD_DATE
    )


def trace_policy_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared export rows with load markers and placeholders removed."""
    return rules.clean_policies(trace_policy_prep(spark, data_dir))


def trace_unmapped_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expense header not in the template and the number of files containing it."""
    unknown_header = explode(
        array_distinct(find_unknown_headers("cells", EXPENSE_HEADERS))
    )
    header_rows = filter_header_rows(scan_table(spark, data_dir, "expense_sheets"))
    unmapped_headers = header_rows.select(unknown_header.alias("header"))
    return unmapped_headers.groupBy("header").agg(count("*").alias("files"))


def trace_rename_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 26 expense headers to column names, leaving values unchanged."""
    return schema.rename_headers(_read_expense_sheet(spark, data_dir), EXPENSE_HEADERS)


def trace_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the expense data to the cost table's 25 columns, keeping values as strings."""
    return schema.conform_schema(trace_rename_headers(spark, data_dir), RAW_COST_SCHEMA)


def trace_branch_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed cost table without writing it."""
    return build_branch_costs(_read_expense_sheet(spark, data_dir))


def trace_sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the salary table as load-ready CSV and read it back."""
    return sink_csv(
        scan_table(spark, data_dir, "salary_data"), new_scratch_path(spark, "salary")
    )


def trace_sink_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV output per export file and count the rows read back for each."""
    exports = scan_table(spark, data_dir, "policy_exports")
    path = new_scratch_path(spark, "exports")
    rebalanced = rebalance_for_write(exports, "source_file")
    sink_per_source(rebalanced, path, "source_file", prepared_name("source_file"))
    return (
        read_back_csv(exports, path)
        .groupBy("source_file")
        .agg(count("*").alias("row_count"))
    )


def trace_sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly metrics to a report table and read them back."""
    metrics = compute_monthly_metrics(scan_table(spark, data_dir, "policy_facts"))
    return sink_report(metrics, new_scratch_path(spark, "metrics"))


def trace_split_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the target sheet into per-branch outputs and read all rows back."""
    targets = scan_table(spark, data_dir, "branch_targets")
    return split_by_branch(targets, new_scratch_path(spark, "targets")).table.drop(
        BRANCH_OUTPUT
    )
