"""Validate staged policy exports and convert them to CSV for bulk loading."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from coverledger.functions.cells import (
    is_bad_amount,
    is_missing,
    parse_amount,
    parse_date,
)
from coverledger.functions.money import row_retention, sum_or_zero
from coverledger.functions.names import prepared_name
from coverledger.functions.policy_fields import null_placeholders
from coverledger.operators.file_status import count_file_outcomes
from coverledger.operators.filters import filter_branch
from coverledger.operators.joins import join_lookup
from coverledger.operators.schema import require_columns
from coverledger.operators.sizing import rebalance_for_write
from coverledger.plans.policies import rules
from coverledger.sinks.csv_files import sink_csv, sink_per_source, with_output_names
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

STAGED_COLUMNS = ("source_file", "source_row", *rules.REQUIRED_COLUMNS)


def filter_accepted_rows(exports: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return rows from files that passed validation. One invalid amount fails the whole file."""
    return join_lookup(
        exports, _get_failed_files(statuses), ["source_file"], "left_anti"
    )


def filter_rejected_rows(exports: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return rows from files that failed validation."""
    return join_lookup(
        exports, _get_failed_files(statuses), ["source_file"], "left_semi"
    )


def _get_failed_files(statuses: DataFrame) -> DataFrame:
    return statuses.filter(col("status") == "failed").select("source_file")


def compute_branch_control_totals(exports: DataFrame) -> DataFrame:
    """Compute each branch's record count and totals from valid files, plus its rejected count."""
    failed_files = materialize(
        _get_failed_files(rules.compute_control_totals(exports, "source_file"))
    )
    is_accepted = isnull("failed")
    flagged_rows = (
        join_lookup(
            exports, failed_files.withColumn("failed", lit(True)), ["source_file"]
        )
        .withColumns(
            {
                name: when(is_accepted, parse_amount(name))
                for name in rules.AMOUNT_COLUMNS
            }
        )
        .withColumn("retention", row_retention())
    )
    return flagged_rows.groupBy("d_branch").agg(
        count_if(is_accepted).alias("records"),
        count("failed").alias("rejected_records"),
        *(
            sum_or_zero(column).alias(name)
            for name, column in rules.CONTROL_TOTALS.items()
        ),
    )


def prepare_exports(
    exports: DataFrame, output_dir: str, load_date: date | None = None
) -> JobResult:
    """Write one load-ready CSV output per valid export file, and list the rejected files.

    The ``status`` table holds each file's control totals, or its first invalid row if it failed.
    """
    totals = rules.compute_control_totals(
        require_columns(exports, STAGED_COLUMNS), "source_file"
    )
    output_name = prepared_name("source_file")
    with OutputFolder(exports.sparkSession, output_dir).publish() as version:
        statuses = version.write(
            "status", with_output_names(totals, output_dir, output_name)
        )
        rebalanced = rebalance_for_write(
            filter_accepted_rows(exports, statuses), "source_file"
        )
        prepared = materialize(rules.prepare_policies(rebalanced, load_date))
        sink_per_source(prepared, version.path_of("files"), "source_file", output_name)
    return JobResult(version.path, prepared, count_file_outcomes(statuses))


def find_rejects(exports: DataFrame) -> DataFrame:
    """Return one row per cell that fails its file or would be silently cleared in preparation."""
    date_columns = {name: col(name) for name in rules.DATE_COLUMNS}
    date_columns["tp_expiry_date"] = null_placeholders("tp_expiry_date")
    checks = [
        *((name, "missing_key", is_missing(name)) for name in ("c_no", "inst_no")),
        *(
            (name, "bad_date", isnull(parse_date(cell)) & ~is_missing(cell))
            for name, cell in date_columns.items()
        ),
        *((name, "bad_amount", is_bad_amount(name)) for name in rules.AMOUNT_COLUMNS),
    ]
    violations = [
        when(
            is_invalid,
            struct(
                lit(name).alias("column_name"),
                lit(error_code).alias("problem"),
                col(name).alias("raw_text"),
            ),
        )
        for name, error_code, is_invalid in checks
    ]
    return (
        exports.withColumn("finding", explode(array(*violations)))
        .filter(isnotnull("finding"))
        .select("row_id", "finding.*", "source_file", "source_row")
    )


def publish_rejects(exports: DataFrame, output_dir: str) -> JobResult:
    """Write the invalid cells in staged exports to a rejects table for senders to correct."""
    require_columns(exports, ("row_id", *STAGED_COLUMNS))
    with OutputFolder(exports.sparkSession, output_dir).publish() as version:
        rejects = version.write("rejects", find_rejects(exports))
    return JobResult.counting_rows(version.path, rejects)


def extract_branch(exports: DataFrame, output_dir: str, branch: str) -> JobResult:
    """Write one branch's raw rows as CSV that round-trips losslessly."""
    rows = filter_branch(require_columns(exports, ["d_branch"]), branch)
    with OutputFolder(exports.sparkSession, output_dir).publish() as version:
        written_rows = sink_csv(rows, version.path_of("rows"))
    return JobResult.counting_rows(version.path, written_rows)


def policy_export_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load-ready policies with repaired ids, a composite key, parsed dates and retention."""
    exports = scan_table(spark, data_dir, "policy_exports")
    result = prepare_exports(
        exports, new_scratch_path(spark, "prepared"), rules.DEFAULT_LOAD_DATE
    )
    id_columns = ("row_id", "source_file", "c_no", "inst_no", "pk", "policy_no")
    return result.table.select(
        *id_columns,
        *rules.DATE_COLUMNS,
        *rules.AMOUNT_COLUMNS,
        "retention",
        "nop",
        "entry_date_db",
    )


def policy_export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's status, first invalid row, and totals to reconcile with the sender."""
    return rules.compute_control_totals(
        scan_table(spark, data_dir, "policy_exports"), "source_file"
    )


def policy_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw policy cell that the sender needs to correct."""
    exports = scan_table(spark, data_dir, "policy_exports")
    return publish_rejects(exports, new_scratch_path(spark, "rejects")).table


def branch_csv_extract(
    spark: SparkSession, data_dir: str, branch: str = "Head Office"
) -> DataFrame:
    """Return the ids and free text of one branch's raw rows, read back from its CSV extract."""
    exports = scan_table(spark, data_dir, "policy_exports")
    written_rows = extract_branch(
        exports, new_scratch_path(spark, "extract"), branch
    ).table
    id_columns = ("row_id", "c_no", "inst_no", "policy_no")
    return written_rows.select(
        *id_columns, "start_date", "gross_premium", "rm_name", "pincode", "remarks"
    )
