"""Clean policy CSV files that still contain load markers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when

from coverledger.concurrency import meanwhile
from coverledger.functions.names import cleaned_name, is_csv_path
from coverledger.operators import file_status
from coverledger.plans.policies import rules
from coverledger.sinks.csv_files import sink_file_rows, source_stem, with_output_names
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.files import scan_csv_files, scan_inbox
from coverledger.sources.sheets import data_rows, extract_columns, update_cells
from coverledger.storage import materialize, new_scratch_path

# Columns of the job's result table. The output files keep all of their source columns.
_OUTPUT_COLUMNS = (
    "c_no",
    "inst_no",
    "pk",
    "policy_no",
    *rules.DATE_COLUMNS,
    *rules.CODE_COLUMNS,
    "remarks",
)


def clean_policy_csv_files(files: DataFrame, output_dir: str) -> JobResult:
    """Write each readable CSV file with load markers stripped, plus per-file record counts."""
    file_rows = materialize(scan_csv_files(files.filter(is_csv_path("file_path"))))
    output_name = cleaned_name(source_stem("file_path"))
    statuses = with_output_names(
        _build_file_statuses(file_rows), output_dir, output_name
    )

    with (
        OutputFolder(files.sparkSession, output_dir).publish() as version,
        meanwhile(
            files.sparkSession, version.write, "status", statuses
        ) as status_future,
    ):
        readable_rows = file_rows.filter(isnull("error"))
        cleaned = rules.clean_policies(
            extract_columns(readable_rows, {name: name for name in _OUTPUT_COLUMNS})
        )
        output_rows = update_cells(
            cleaned,
            (*rules.STRIP_MARKER_COLUMNS, *rules.CODE_COLUMNS),
            add_absent=False,
        )
        sink_file_rows(output_rows, version.path_of("files"), output_name)
    rows = data_rows(cleaned).select("file_id", *_OUTPUT_COLUMNS)
    return JobResult(
        version.path, rows, file_status.count_file_outcomes(status_future.result())
    )


def _build_file_statuses(file_rows: DataFrame) -> DataFrame:
    status = when(isnull("error"), file_status.OK).otherwise("unreadable")
    record_counts = file_rows.groupBy(
        "file_id", "file_path", status.alias("status"), col("error").alias("detail")
    ).agg(count_if(col("source_row") > 1).alias("records"))
    return file_status.fill_metrics_by_status(record_counts, ["records"])


def policy_csv_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox's processed CSV rows with load markers stripped and direct sales recoded."""
    files = scan_inbox(spark, data_dir, "processed")
    return clean_policy_csv_files(files, new_scratch_path(spark, "cleaned")).table
