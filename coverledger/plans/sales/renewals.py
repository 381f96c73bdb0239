"""Policy terms and their renewal status."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    unix_date,
    when,
)

from coverledger.functions.money import safe_divide, sum_or_zero
from coverledger.functions.periods import month_start
from coverledger.operators.filters import filter_sales_not_null
from coverledger.sources.tables import scan_table

# Maximum number of days, in either direction, between a term's expiry and its renewal's start.
RENEWAL_WINDOW_DAYS = 30


def build_policy_terms(
    policies: DataFrame, *extra_aggs: Column, through: date, since: date | None = None
) -> DataFrame:
    """Return one row per policy number and expiry date, with ``renewed`` and any extra aggregates.

    Includes terms expiring between ``since`` (if given) and ``through``, inclusive. A term is
    renewed if its policy has a renewal row that expires later and starts within
    ``RENEWAL_WINDOW_DAYS`` of the term's expiry. Terms and renewal starts are unioned and matched
    with a sliding range window per policy. This avoids a self-join, and each window partition has
    at most two rows per day, regardless of the policy's input row count.
    """

    def is_in_range(date_col: str, margin: timedelta) -> Column:
        within_upper_bound = col(date_col) <= through + margin
        return (
            within_upper_bound & (col(date_col) >= since - margin)
            if since
            else within_upper_bound
        )

    sales = filter_sales_not_null(policies, "expiry_date").filter(
        col("policy_no") != ""
    )
    terms = (
        sales.filter(is_in_range("expiry_date", timedelta(0)))
        .groupBy("policy_no", "expiry_date")
        .agg(unix_date("expiry_date").alias("_day"), *extra_aggs)
    )
    renewals = (
        sales.filter(col("biz_type") == "R")
        .filter(is_in_range("start_date_a", timedelta(RENEWAL_WINDOW_DAYS)))
        .groupBy("policy_no", unix_date("start_date_a").alias("_day"))
        .agg(F.max("expiry_date").alias("_renewed_until"))
    )
    policy_window = Window.partitionBy("policy_no").orderBy("_day")
    renewal_window = policy_window.rangeBetween(
        -RENEWAL_WINDOW_DAYS, RENEWAL_WINDOW_DAYS
    )
    is_renewed = F.max("_renewed_until").over(renewal_window) > col("expiry_date")
    return (
        terms.unionByName(renewals, allowMissingColumns=True)
        .withColumn("renewed", coalesce(is_renewed, lit(False)))
        .filter(isnotnull("expiry_date"))
        .drop("_day", "_renewed_until")
    )


def compute_renewal_rates(
    policies: DataFrame, expiring_through: date = date(2025, 10, 31)
) -> DataFrame:
    """Compute term counts, renewal rate and lapsed premium by selling branch and expiry month."""
    terms = build_policy_terms(
        policies,
        min_by("d_branch", "load_id").alias("d_branch"),
        F.sum("gross_premium").alias("premium"),
        through=expiring_through,
    )
    return terms.groupBy(
        "d_branch", month_start("expiry_date").alias("expiry_month")
    ).agg(
        count("*").alias("terms_due"),
        count_if("renewed").alias("terms_renewed"),
        safe_divide(count_if("renewed"), count("*")).alias("renewal_rate"),
        sum_or_zero(when(~col("renewed"), col("premium"))).alias("lapsed_premium"),
    )


def policy_renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal rates and lapsed premium by branch and month."""
    return compute_renewal_rates(scan_table(spark, data_dir, "policy_facts"))
