"""Reconcile sales metrics that differ because of calculation method or late bookings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, greatest, lit, when

from coverledger.functions.money import TOTAL_TYPE, safe_divide, sum_or_zero
from coverledger.functions.periods import (
    month_label,
    month_start,
    calendar_months_between,
)
from coverledger.operators.filters import filter_biz_type, filter_sales_not_null
from coverledger.operators.metrics import group_retention
from coverledger.sources.tables import scan_table


def reconcile_retention(policies: DataFrame) -> DataFrame:
    """Compare the sum of row-level retention with total pay-in minus total pay-out.

    The row-level sum skips rows where one amount is null, while the totals include them, so the
    gap equals ``payin_only`` minus ``payout_only``.
    """
    payin = col("payin_amount")
    payout = col("payout_amount")
    row_retention_sum = sum_or_zero(payin - payout)
    return (
        filter_biz_type(policies)
        .groupBy("d_branch", "month_period")
        .agg(
            row_retention_sum.alias("row_retention"),
            group_retention().alias("group_retention"),
            sum_or_zero(when(payout.isNull(), payin)).alias("payin_only"),
            sum_or_zero(when(payin.isNull(), payout)).alias("payout_only"),
            (group_retention() - row_retention_sum).cast(TOTAL_TYPE).alias("gap"),
            count_if(payin.isNull() != payout.isNull()).alias("one_sided_rows"),
        )
    )


def restate_late_bookings(policies: DataFrame) -> DataFrame:
    """Compute each start month's cumulative premium by load delay in months."""
    # Pre-aggregate so that month labels are compared once per group instead of once per row.
    bookings = (
        filter_sales_not_null(policies, "start_date_a")
        .groupBy(
            month_start("start_date_a").alias("month_start"),
            month_start("entry_date_db").alias("entry_month"),
            "month_period",
        )
        .agg(count("*").alias("rows"), F.sum("gross_premium").alias("premium"))
    )
    months_late = greatest(
        calendar_months_between("month_start", "entry_month"), lit(0)
    )
    label_matches = equal_null("month_period", month_label("month_start"))
    totals_by_delay = bookings.groupBy(
        "month_start", months_late.alias("months_late")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(label_matches, 0).otherwise(col("rows"))).alias("mislabelled_rows"),
        sum_or_zero("premium").alias("gross_premium"),
    )
    month_window = Window.partitionBy("month_start")
    cumulative_premium = F.sum("gross_premium").over(
        month_window.orderBy("months_late")
    )
    return totals_by_delay.select(
        "*",
        cumulative_premium.cast(TOTAL_TYPE).alias("premium_so_far"),
        safe_divide(
            cumulative_premium, F.sum("gross_premium").over(month_window)
        ).alias("share_so_far"),
    )


def retention_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row-level and group-level retention by branch and month."""
    return reconcile_retention(scan_table(spark, data_dir, "policy_facts"))


def late_booking_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly premium for late-arriving rows and count mislabelled rows."""
    return restate_late_bookings(scan_table(spark, data_dir, "policy_facts"))
