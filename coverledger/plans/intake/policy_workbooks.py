"""Prepare a folder of raw policy workbooks for bulk loading."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from coverledger.concurrency import meanwhile
from coverledger.functions.names import prepared_name
from coverledger.operators import file_status, windows
from coverledger.operators.joins import join_lookup
from coverledger.plans.policies import rules
from coverledger.sinks.csv_files import sink_file_rows, with_output_names
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.files import scan_inbox, scan_workbooks
from coverledger.sources.sheets import data_rows, extract_columns, update_cells
from coverledger.storage import materialize, new_scratch_path

_REQUIRED_HEADER_MAP = {name: name for name in rules.REQUIRED_COLUMNS}
_METRIC_COLUMNS = ("records", *rules.CONTROL_TOTALS)
_MAX_ROWS_PER_SHEET = 2**20


def ingest_batch_status(file_rows: DataFrame) -> DataFrame:
    """Return each decoded workbook's status, with its record count and control totals if ``ok``.

    In addition to the standard workbook checks, any invalid amount sets status ``bad_amount``.
    """
    totals = rules.compute_control_totals(
        extract_columns(data_rows(file_rows), _REQUIRED_HEADER_MAP), "file_id"
    )
    statuses = file_status.workbook_status(file_rows, rules.REQUIRED_COLUMNS).drop(
        "header"
    )
    has_bad_amount = (col("status") == file_status.OK) & (col("bad_rows") > 0)
    error_detail = format_string(
        "%d bad rows, first row %d", "bad_rows", "first_bad_row"
    )
    file_checks = statuses.join(totals.drop("status"), "file_id", "left").withColumns(
        {
            "status": when(has_bad_amount, "bad_amount").otherwise(col("status")),
            "detail": when(has_bad_amount, error_detail).otherwise(col("detail")),
        }
    )
    return file_status.fill_metrics_by_status(
        file_checks.drop("bad_rows", "first_bad_row"), _METRIC_COLUMNS
    )


def prepare_policy_workbooks(
    files: DataFrame, output_dir: str, load_date: date | None = None
) -> JobResult:
    """Write each valid policy workbook as load-ready CSV, plus the status of every file.

    Each file is fully validated before its output is written. The output preserves all source
    columns, including unrecognised ones, in their original order.
    """
    file_rows = materialize(scan_workbooks(files))
    output_name = prepared_name("file_path")
    statuses = with_output_names(
        ingest_batch_status(file_rows), output_dir, output_name
    )
    with OutputFolder(files.sparkSession, output_dir).publish() as version:
        statuses = version.write("status", statuses)
        outcomes = file_status.count_file_outcomes(statuses)
        with meanwhile(
            files.sparkSession, version.write, "summary", outcomes
        ) as summary_future:
            valid_rows = file_status.filter_valid_file_rows(file_rows, statuses)
            sink_file_rows(
                _prepare_policy_rows(valid_rows, load_date),
                version.path_of("files"),
                output_name,
            )
    return JobResult(version.path, statuses, summary_future.result())


def _prepare_policy_rows(file_rows: DataFrame, load_date: date | None) -> DataFrame:
    prepared = rules.prepare_policies(
        extract_columns(file_rows, _REQUIRED_HEADER_MAP), load_date
    )
    return update_cells(
        prepared, (*rules.REQUIRED_COLUMNS, *rules.DERIVED_COLUMNS), add_absent=True
    )


def stage_policy_workbooks(files: DataFrame, output_dir: str) -> JobResult:
    """Write policy workbook rows to the ``exports`` staging table used by loads and merges.

    Cells remain strings. Row ids follow file arrival order, and every file gets a ``status``.
    Files with invalid amounts are also staged so that the load can quarantine them.
    """
    file_rows = materialize(scan_workbooks(files))
    with OutputFolder(files.sparkSession, output_dir).publish() as version:
        statuses = version.write("status", ingest_batch_status(file_rows))
        readable_files = statuses.filter(
            col("status").isin(file_status.OK, "bad_amount")
        )
        arrival_window = windows.SlicedWindow(
            [], ["received_at", "file_path", "file_id"]
        )
        file_ranks = arrival_window.apply(
            readable_files, turn=windows.row_number()
        ).select("file_id", "turn")

        rows = join_lookup(
            data_rows(file_rows), materialize(file_ranks), ["file_id"], "inner"
        )
        columns = {
            name: name for name in (*rules.REQUIRED_COLUMNS, *rules.OPTIONAL_COLUMNS)
        }
        staged = extract_columns(rows, columns).select(
            (col("turn") * _MAX_ROWS_PER_SHEET + col("source_row")).alias("row_id"),
            col("file_path").alias("source_file"),
            "source_row",
            "received_at",
            *columns,
        )
        exports = version.write("exports", staged)
    return JobResult(version.path, exports, file_status.count_file_outcomes(statuses))


def policy_workbook_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and control totals of each file in the inbox's policy folder."""
    files = scan_inbox(spark, data_dir, "policy")
    output_dir = new_scratch_path(spark, "policy-workbooks")
    statuses = prepare_policy_workbooks(
        files, output_dir, rules.DEFAULT_LOAD_DATE
    ).table
    return statuses.select("file_id", "status", *_METRIC_COLUMNS)
