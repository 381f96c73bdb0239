"""Sessionize each agent's sales into spells of continuous activity to identify dormant agents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    sort_array,
    struct,
)

from coverledger.functions.money import sum_or_zero
from coverledger.operators.filters import filter_agent_sales_not_null
from coverledger.sinks.versions import JobResult, OutputFolder, Version
from coverledger.storage import materialize, new_scratch_path
from coverledger.streaming.runner import replay_table, run_stream

_AGENT_KEY = ["ref_pos_code"]
_SALE_COLUMNS = [*_AGENT_KEY, "start_date_a", "gross_premium"]


def merge_spells(date_ranges_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each agent's date ranges that are at most ``max_gap_days`` apart.

    Expects daily aggregates and existing spells rather than individual sales, so each agent's
    window partition is bounded by the number of calendar days.
    """
    agent_window = Window.partitionBy(*_AGENT_KEY).orderBy("first_day", "last_day")
    prev_max_last_day = F.max("last_day").over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_ranges_df.withColumn(
            "after_gap", datediff("first_day", prev_max_last_day) > max_gap_days
        )
        .withColumn("spell", count_if("after_gap").over(agent_window))
        .groupBy(*_AGENT_KEY, "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("row_count").alias("row_count"),
            sum_or_zero("gross_premium").alias("gross_premium"),
        )
        .drop("spell")
    )


def track_selling_spells(
    policies: DataFrame,
    output_dir: str,
    max_gap_days: int = 60,
    interval: str | None = None,
) -> JobResult:
    """Incrementally update each agent's selling spells; a late-arriving sale can merge two spells.

    The table has one row per agent, and each micro-batch upserts only the agents it contains. A
    streaming session window could retain late rows only by rewriting all spells after every batch.
    """

    def write_batch(version: Version, batch_df: DataFrame) -> None:
        date_ranges_df = materialize(
            batch_df.groupBy(*_AGENT_KEY, col("start_date_a").alias("first_day")).agg(
                col("start_date_a").alias("last_day"),
                count("*").alias("row_count"),
                sum_or_zero("gross_premium").alias("gross_premium"),
            )
        )
        if "spells" in version.before:
            date_ranges_df = date_ranges_df.unionByName(
                _explode_spells(
                    version.previous_rows("spells", _AGENT_KEY, date_ranges_df)
                )
            )
        spells_df = merge_spells(date_ranges_df, max_gap_days)
        spells_array = sort_array(
            collect_list(struct(*spells_df.drop(*_AGENT_KEY).columns))
        )
        agent_spells_df = spells_df.groupBy(*_AGENT_KEY).agg(
            spells_array.alias("spells")
        )
        version.upsert("spells", _AGENT_KEY, agent_spells_df, split_by=_AGENT_KEY)

    sales_df = filter_agent_sales_not_null(policies, "start_date_a").select(
        *_SALE_COLUMNS
    )
    output = run_stream(sales_df, output_dir, write_batch, interval=interval)
    return JobResult.counting_rows(
        output.latest_path(), read_spells(output, max_gap_days)
    )


def read_spells(output: OutputFolder, max_gap_days: int = 60) -> DataFrame:
    """Return one row per spell; ``is_open`` means a sale on the latest date would continue it."""
    spells_df = _explode_spells(output.read("spells"))
    idle_days = datediff(spells_df.agg(F.max("last_day")).scalar(), "last_day")
    return spells_df.withColumn("is_open", idle_days <= max_gap_days)


def _explode_spells(agent_spells_df: DataFrame) -> DataFrame:
    return agent_spells_df.select(*_AGENT_KEY, inline("spells"))


def stream_pos_selling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the policy table as a stream and return each agent's selling spells."""
    policies_df = replay_table(
        spark, data_dir, "policy_facts", "biz_type", *_SALE_COLUMNS
    )
    return track_selling_spells(policies_df, new_scratch_path(spark, "spells")).table
