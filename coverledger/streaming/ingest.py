"""Streaming ingestion and cleaning of raw policy rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count_if, isnull, lit, when

from coverledger.functions.cells import is_bad_amount
from coverledger.functions.money import sum_or_zero
from coverledger.functions.policy_fields import DIRECT_CODE
from coverledger.plans.policies import rules
from coverledger.sinks.versions import JobResult, OutputFolder, Version
from coverledger.storage import new_scratch_path
from coverledger.streaming.runner import replay_table, run_stream


def ingest_policy_rows(
    exports: DataFrame,
    output_dir: str,
    load_date: date | None = None,
    interval: str | None = None,
) -> JobResult:
    """Append cleaned, typed rows to ``policies`` and raw invalid rows to ``quarantine``.

    A stream can't tell when a file is complete, so an invalid amount quarantines only that row.
    """
    invalid_columns = (when(is_bad_amount(name), name) for name in rules.AMOUNT_COLUMNS)
    reason = concat(lit("not a number: "), concat_ws(", ", *invalid_columns))
    is_invalid = rules.has_bad_amount()

    def write_batch(version: Version, batch: DataFrame) -> None:
        version.append(
            "policies", rules.build_reporting_rows(batch.filter(~is_invalid), load_date)
        )
        version.append(
            "quarantine", batch.filter(is_invalid).withColumn("reason", reason)
        )

    output = run_stream(exports, output_dir, write_batch, interval=interval)
    file_summary = summarise_by_file(output)
    count_columns = ("loaded_rows", "quarantined_rows")
    summary = file_summary.agg(*(F.sum(name).alias(name) for name in count_columns))
    return JobResult(output.latest_path(), file_summary, summary)


def summarise_by_file(output: OutputFolder) -> DataFrame:
    """Aggregate loaded and quarantined row counts and loaded amounts by source file."""
    loaded_df = output.read("policies").withColumn("is_loaded", lit(True))
    quarantined_df = output.read("quarantine").select(
        "source_file", lit(False).alias("is_loaded")
    )
    is_loaded = col("is_loaded")
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            count_if(is_loaded).alias("loaded_rows"),
            count_if(~is_loaded).alias("quarantined_rows"),
            count_if(is_loaded & isnull("start_date_a")).alias("undated_rows"),
            count_if(col("rm_code") == DIRECT_CODE).alias("direct_rows"),
            sum_or_zero("gross_premium").alias("total_premium"),
            sum_or_zero("retention").alias("total_retention"),
        )
    )


def stream_policy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged exports as a stream and summarise loaded and quarantined rows by file."""
    exports = replay_table(spark, data_dir, "policy_exports")
    output_dir = new_scratch_path(spark, "ingest")
    return ingest_policy_rows(exports, output_dir, rules.DEFAULT_LOAD_DATE).table
