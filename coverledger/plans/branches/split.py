"""Table exports partitioned by branch, so that each branch receives only its own rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from coverledger.functions.money import null_to_zero, sum_or_zero
from coverledger.functions.names import (
    BRANCH_OUTPUT,
    branch_output_name,
    safe_branch_name,
)
from coverledger.operators.schema import require_columns
from coverledger.operators.sizing import rebalance_for_write
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import needs_ascii_names, new_scratch_path


def split_by_branch(
    table: DataFrame,
    output_dir: str,
    key: str = "d_branch",
    file_format: str = "parquet",
) -> JobResult:
    """Write one output per branch, with all columns, in a single pass over the table.

    Null and empty names each get their own output. A very large branch gets several part files.
    """
    output_name = branch_output_name(
        key, needs_ascii_names(table.sparkSession, output_dir)
    )
    with_output_name = require_columns(table, [key]).withColumn(
        BRANCH_OUTPUT, output_name
    )
    rebalanced = rebalance_for_write(with_output_name, BRANCH_OUTPUT)
    with OutputFolder(table.sparkSession, output_dir).publish() as version:
        written = version.write_split(
            "branches", rebalanced, file_format, by=BRANCH_OUTPUT
        )
    counts = written.groupBy(BRANCH_OUTPUT).count()
    summary = counts.agg(
        count("*").alias("outputs"), null_to_zero(F.sum("count")).alias("rows")
    )
    return JobResult(version.path, written, summary)


def branch_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the targets by branch, then read back and summarize each output."""
    targets = scan_table(spark, data_dir, "branch_targets")
    written = split_by_branch(targets, new_scratch_path(spark, "targets")).table
    return written.groupBy(
        "d_branch",
        safe_branch_name("d_branch").alias("safe_name"),
        col(BRANCH_OUTPUT).alias("output_name"),
    ).agg(
        count("*").alias("row_count"),
        sum_or_zero("target_amount").alias("target_total"),
    )
