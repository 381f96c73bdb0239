"""Streaming ingestion of policy workbooks, deduplicated by content so each is loaded once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, when

from coverledger.functions.money import TOTAL_TYPE, null_to_zero
from coverledger.functions.names import is_workbook_path
from coverledger.operators import file_status
from coverledger.operators.joins import join_on
from coverledger.plans.intake.policy_workbooks import ingest_batch_status
from coverledger.plans.policies import rules
from coverledger.sinks.versions import JobResult, OutputFolder, Version
from coverledger.sources.files import filter_by_folder, scan_workbooks
from coverledger.sources.sheets import data_rows, extract_columns
from coverledger.storage import materialize, new_scratch_path
from coverledger.streaming.runner import replay_table, run_stream


def load_arriving_workbooks(
    files: DataFrame,
    output_dir: str,
    load_date: date | None = None,
    interval: str | None = None,
) -> JobResult:
    """Append the rows of each new, valid policy workbook to a table, and log every delivery.

    Files are deduplicated by SHA-256 content hash. Writes three tables to ``output_dir``:
    ``deliveries``, ``verdicts`` (validation results with rejection reasons), and ``policies``.
    """

    def write_batch(version: Version, batch_df: DataFrame) -> None:
        deliveries_df = version.append(
            "deliveries",
            batch_df.groupBy("content").agg(
                F.min("file_id").alias("file_id"), count("*").alias("deliveries")
            ),
        )
        new_deliveries_df = version.not_yet_in("verdicts", ["content"], deliveries_df)
        # Decode one file per new content hash. Semi-join on the unique file_id to get its bytes.
        new_files_df = join_on(
            batch_df, new_deliveries_df.select("file_id"), ["file_id"], "left_semi"
        )
        file_rows_df = materialize(scan_workbooks(new_files_df))
        status_df = version.append("verdicts", ingest_batch_status(file_rows_df))

        valid_rows_df = data_rows(
            file_status.filter_valid_file_rows(file_rows_df, status_df)
        )
        raw_df = extract_columns(
            valid_rows_df,
            {name: name for name in (*rules.REQUIRED_COLUMNS, *rules.OPTIONAL_COLUMNS)},
        )
        version.append(
            "policies",
            rules.build_reporting_rows(
                raw_df.drop("error", "header", "cells"), load_date
            ),
        )

    workbooks_df = files.filter(is_workbook_path("file_path"))
    hashed_df = workbooks_df.withColumn("content", sha2("file_bytes", 256))
    output = run_stream(hashed_df, output_dir, write_batch, interval=interval)
    summary = file_status.count_file_outcomes(output.read("verdicts"))
    return JobResult(output.latest_path(), read_load_log(output), summary)


def read_load_log(output: OutputFolder) -> DataFrame:
    """Return the delivery count, status, and loaded rows and premium for each distinct workbook."""
    deliveries_df = (
        output.read("deliveries")
        .groupBy("content")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
    loaded_totals_df = (
        output.read("policies")
        .groupBy("content")
        .agg(count("*").alias("rows"), F.sum("gross_premium").alias("premium"))
    )
    was_loaded = col("status") == file_status.OK
    return (
        deliveries_df.join(output.read("verdicts"), "content")
        .join(loaded_totals_df, "content", "left")
        .select(
            "first_file_id",
            "deliveries",
            when(was_loaded, "loaded").otherwise("rejected").alias("status"),
            null_to_zero("rows").alias("rows_loaded"),
            null_to_zero("premium").cast(TOTAL_TYPE).alias("premium_loaded"),
        )
    )


def stream_policy_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox's policy workbooks as a stream and return the load log."""
    files_df = filter_by_folder(replay_table(spark, data_dir, "inbox_files"), "policy")
    output_dir = new_scratch_path(spark, "inbox")
    return load_arriving_workbooks(files_df, output_dir, rules.DEFAULT_LOAD_DATE).table
