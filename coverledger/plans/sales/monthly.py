"""The six monthly sales metrics per relationship manager, in long and wide format."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverledger.functions.periods import Period
from coverledger.operators.filters import SALE_TYPES, filter_biz_type, filter_date_range
from coverledger.operators.metrics import sales_metrics
from coverledger.operators.reshape import conditional_pivot
from coverledger.operators.schema import require_columns
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import new_scratch_path

# Reporting period for the standard sales reports.
SALES_PERIOD = Period(date(2025, 4, 1), date(2025, 10, 31))

RM_KEYS = ("d_branch", "rm_code", "rm_name")
RM_MONTH_KEYS = (*RM_KEYS, "month_period")
METRIC_INPUTS = (
    "ref_pos_code",
    "nop",
    "gross_premium",
    "payin_amount",
    "payout_amount",
)
SALES_COLUMNS = (*RM_MONTH_KEYS, "start_date_a", "biz_type", *METRIC_INPUTS)

# Column name prefix for each metric in the wide report.
METRIC_HEADINGS = {
    "active_pos": "ActivePOS",
    "nop": "NOP",
    "gp": "GP",
    "pii": "PII",
    "po": "PO",
    "ret": "RET",
}


def filter_sales(
    policies: DataFrame, period: Period, biz_types: Sequence[str] = SALE_TYPES
) -> DataFrame:
    """Filter to rows of the given business types with a start date in the period."""
    return filter_biz_type(
        filter_date_range(policies, "start_date_a", period), biz_types
    )


def compute_monthly_metrics(
    policies: DataFrame,
    period: Period = SALES_PERIOD,
    biz_types: Sequence[str] = SALE_TYPES,
    group_keys: Sequence[str] = RM_MONTH_KEYS,
) -> DataFrame:
    """Aggregate the six sales metrics, filtering by start date but grouping by booking month."""
    return (
        filter_sales(policies, period, biz_types)
        .groupBy(*group_keys)
        .agg(*sales_metrics())
    )


def sort_by_branch(df: DataFrame) -> DataFrame:
    """Sort by branch, nulls first. The secondary keys let a large branch span multiple partitions."""
    return df.repartitionByRange(*RM_KEYS).sortWithinPartitions(*RM_KEYS)


def monthly_pivot(metrics: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pivot to one row per manager and branch, with a column like ``GP_Apr-25`` per metric and month.

    Months without sales are null, not 0. The long-format input is sorted by branch first, so the
    pivot and the final ordering share a single shuffle.
    """
    pivot_columns = {
        f"{heading}_{month}": (metric, month)
        for metric, heading in METRIC_HEADINGS.items()
        for month in months
    }
    pivoted = conditional_pivot(
        sort_by_branch(metrics), RM_KEYS, "month_period", pivot_columns
    )
    return pivoted.sortWithinPartitions(*RM_KEYS)


def publish_monthly_pivot(
    policies: DataFrame,
    output_dir: str,
    period: Period = SALES_PERIOD,
    months: Sequence[str] | None = None,
    biz_types: Sequence[str] = SALE_TYPES,
    file_format: str = "parquet",
) -> JobResult:
    """Write each manager's six sales metrics by month, one column per metric and month."""
    metrics = compute_monthly_metrics(
        require_columns(policies, SALES_COLUMNS), period, biz_types
    )
    report = monthly_pivot(metrics, months or period.labels)
    with OutputFolder(policies.sparkSession, output_dir).publish() as version:
        written = version.write("report", report, file_format)
    return JobResult.counting_rows(version.path, written)


def rm_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate agents, policies, premium, pay-in, pay-out and retention by branch, manager and month."""
    return compute_monthly_metrics(scan_table(spark, data_dir, "policy_facts"))


def rm_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivoted monthly sales report, with column names like ``gp_apr_25``."""
    policies = scan_table(spark, data_dir, "policy_facts")
    report = publish_monthly_pivot(
        policies, new_scratch_path(spark, "monthly-pivot")
    ).table
    return report.toDF(*(name.lower().replace("-", "_") for name in report.columns))
