"""Load payroll workbooks into the salary table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from coverledger.functions.cells import parse_amount, parse_date
from coverledger.operators import file_status
from coverledger.operators.joins import join_on
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.files import scan_inbox, scan_workbooks
from coverledger.sources.sheets import data_rows, extract_columns
from coverledger.storage import materialize, new_scratch_path

# Maps payroll workbook headers, all required, to salary table columns.
PAYROLL_HEADERS = {
    "Cost_Centre": "cost_centre",
    "Employee_Code": "employee_code",
    "RM_code": "rm_code",
    "Employee_Name": "employee_name",
    "month_period": "month_period",
    "dt_month_period": "dt_month_period",
    "Overall_salary": "overall_salary",
}


def salary_rows(file_rows: DataFrame) -> DataFrame:
    """Return typed payroll rows. Unparseable dates and salaries become null."""
    extracted = extract_columns(data_rows(file_rows), PAYROLL_HEADERS)
    return extracted.select(
        "file_id", "source_row", *PAYROLL_HEADERS.values()
    ).withColumns(
        {
            "dt_month_period": parse_date("dt_month_period"),
            "overall_salary": parse_amount("overall_salary"),
        }
    )


def load_salary_workbooks(files: DataFrame, table_dir: str) -> JobResult:
    """Append payroll workbooks to the salary table, skipping those already loaded.

    Rejected files are recorded with a reason and retried on the next run.
    """
    output = OutputFolder(files.sparkSession, table_dir)
    if output.latest():
        loaded_files = output.read("files").filter(col("status") == file_status.OK)
        files = join_on(files, loaded_files.select("file_id"), ["file_id"], "left_anti")

    file_rows = materialize(scan_workbooks(files))
    record_counts = (
        data_rows(file_rows).groupBy("file_id").agg(count("*").alias("records"))
    )
    file_checks = file_status.workbook_status(file_rows, list(PAYROLL_HEADERS)).drop(
        "header"
    )
    file_checks = file_status.fill_metrics_by_status(
        file_checks.join(record_counts, "file_id", "left"), ["records"]
    )
    with output.publish() as version:
        statuses = version.append("files", file_checks)
        version.append(
            "salary",
            salary_rows(file_status.filter_valid_file_rows(file_rows, statuses)),
        )
    salary = output.read("salary")
    return JobResult(version.path, salary, file_status.count_file_outcomes(statuses))


def salary_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's payroll workbooks into a new typed salary table."""
    files = scan_inbox(spark, data_dir, "salary")
    return load_salary_workbooks(files, new_scratch_path(spark, "salary")).table
