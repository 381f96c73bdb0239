"""Incremental refresh of the monthly metrics table, without reprocessing old policy rows.

Five of the six metrics are additive. The distinct agent count is not, so the output also stores
each group's agents, and a batch appends only new ones. Both tables are partitioned by month, so a
batch reads only the months in which it has sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from coverledger.functions.money import TOTAL_TYPE, null_to_zero, total
from coverledger.operators.filters import filter_biz_type, filter_not_null
from coverledger.operators.metrics import SALES_METRICS, policy_count, premium_totals
from coverledger.operators.schema import require_columns
from coverledger.plans.sales.monthly import METRIC_INPUTS, RM_MONTH_KEYS
from coverledger.sinks.versions import JobResult, OutputFolder, Version
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

_AGENT_KEYS = (*RM_MONTH_KEYS, "ref_pos_code")
_AMOUNT_COLUMNS = ("gp", "pii", "po")
_MONTH_KEY = ["month_period"]
_LOAD_ORDER = ("entry_date_db", "load_id")


def add_sales(version: Version, sales: DataFrame) -> None:
    """Merge a batch of sales into the stored metrics, upserting only the affected groups.

    Each row also records the version numbers that inserted it and last updated it.
    """
    agent_totals = materialize(
        sales.groupBy(*_AGENT_KEYS).agg(policy_count(), *premium_totals())
    )
    agents = filter_not_null(agent_totals, "ref_pos_code").select(*_AGENT_KEYS)
    new_agents = version.append(
        "agents", version.not_yet_in("agents", _AGENT_KEYS, agents), _MONTH_KEY
    )

    version_number = lit(version.name.number)
    partial_aggregates = (
        agent_totals.withColumns(
            {"first_version": version_number, "last_version": version_number}
        )
        .unionByName(new_agents.withColumn("active_pos", lit(1).cast("long")), True)
        .unionByName(
            version.previous_rows("metrics", RM_MONTH_KEYS, agent_totals), True
        )
    )
    updated_metrics = partial_aggregates.groupBy(*RM_MONTH_KEYS).agg(
        null_to_zero(F.sum("active_pos")).alias("active_pos"),
        F.sum("nop").alias("nop"),
        *(total(name).alias(name) for name in _AMOUNT_COLUMNS),
        (F.sum("pii") - F.sum("po")).cast(TOTAL_TYPE).alias("ret"),
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
    )
    version.upsert("metrics", RM_MONTH_KEYS, updated_metrics, _MONTH_KEY)


def read_metrics(output: OutputFolder) -> DataFrame:
    """Read the stored metrics, labelling each row as inserted, updated or kept by the latest batch."""
    latest_version = output.latest().number
    action = (
        when(col("first_version") == latest_version, "inserted")
        .when(col("last_version") == latest_version, "updated")
        .otherwise("kept")
    )
    metrics = output.read("metrics")
    return metrics.select(
        *RM_MONTH_KEYS, *SALES_METRICS, action.alias("refresh_action")
    )


def refresh_metrics(
    policies: DataFrame, table_dir: str, through: date | None = None
) -> JobResult:
    """Refresh the stored metrics through an entry date, by default the latest in the input.

    Each version is labelled with its high-water mark: an entry date and a maximum ``load_id``. Only
    rows beyond either value are processed, so an interrupted or repeated refresh never double-counts,
    and late-arriving rows for an already processed date are still included.
    """
    require_columns(
        policies, (*RM_MONTH_KEYS, *METRIC_INPUTS, "biz_type", *_LOAD_ORDER)
    )
    output = OutputFolder(policies.sparkSession, table_dir)
    max_entry_date, max_load_id = policies.agg(*map(F.max, _LOAD_ORDER)).first()
    cutoff_date = through or max_entry_date or date.min
    cutoff_id = max_load_id or 0

    def is_within_watermark(entry_date: date, load_id: int) -> Column:
        return (col("entry_date_db") <= entry_date.isoformat()) & (
            col("load_id") <= load_id
        )

    if latest_version := output.latest():
        watermark_date, _, watermark_id = latest_version.label.partition("_")
        watermark = date.fromisoformat(watermark_date), int(watermark_id or cutoff_id)
        cutoff_date, cutoff_id = map(max, (cutoff_date, cutoff_id), watermark)
        policies = policies.filter(~is_within_watermark(*watermark))
    new_rows = policies.filter(is_within_watermark(cutoff_date, cutoff_id))
    with output.publish(label=f"{cutoff_date.isoformat()}_{cutoff_id}") as version:
        add_sales(version, filter_biz_type(new_rows))

    metrics = read_metrics(output)
    actions = ("inserted", "updated", "kept")
    summary = metrics.agg(
        *(count_if(col("refresh_action") == a).alias(a) for a in actions)
    )
    return JobResult(version.path, metrics, summary)


def rm_metrics_incremental_refresh(
    spark: SparkSession, data_dir: str, first_through: date = date(2025, 10, 31)
) -> DataFrame:
    """Build monthly metrics through an entry date, then refresh them with the remaining rows."""
    policies = scan_table(spark, data_dir, "policy_facts")
    table_dir = new_scratch_path(spark, "metrics")
    refresh_metrics(policies, table_dir, first_through)
    return refresh_metrics(policies, table_dir).table
