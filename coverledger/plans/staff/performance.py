"""Relationship manager (RM) performance: top RMs per branch and retention decline streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, max_by, min_by, row_number

from coverledger.functions.money import net_commission, sum_or_zero
from coverledger.functions.periods import fiscal_year, month_start
from coverledger.functions.policy_fields import is_personal_code
from coverledger.operators.filters import filter_sales_not_null
from coverledger.operators.metrics import policy_count
from coverledger.operators.reshape import distinct_months, fill_months
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize


def find_top_managers(policies: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` RMs by retention per branch and fiscal year, excluding direct sales."""
    branch_year_keys = ["fiscal_year", "d_branch"]
    rm_totals = materialize(
        filter_sales_not_null(policies, "d_branch", "start_date_a")
        .filter(is_personal_code("rm_code"))
        .groupBy(
            fiscal_year("start_date_a").alias("fiscal_year"), "d_branch", "rm_code"
        )
        .agg(sum_or_zero(net_commission()).alias("retention"), policy_count())
    )
    # Spark also applies the row_number filter before the shuffle, so each task shuffles only its
    # local top N rows per group, even for the largest branch.
    rank_window = Window.partitionBy(*branch_year_keys).orderBy(
        desc("retention"), "rm_code"
    )
    top_rms = rm_totals.withColumn("rm_rank", row_number().over(rank_window)).filter(
        col("rm_rank") <= top_n
    )
    rm_counts = rm_totals.groupBy(*branch_year_keys).agg(count("*").alias("branch_rms"))
    return top_rms.join(rm_counts, branch_year_keys).select(
        *branch_year_keys, "rm_rank", "rm_code", "retention", "nop", "branch_rms"
    )


def find_decline_streaks(policies: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive monthly retention declines per RM code.

    Only months with at least one sale overall are considered. An RM code with no sales in such a
    month gets a retention of 0.
    """
    monthly = materialize(
        filter_sales_not_null(policies, "rm_code", "start_date_a")
        .groupBy("rm_code", month_start("start_date_a").alias("month"))
        .agg(sum_or_zero(net_commission()).alias("retention"))
    )
    filled = fill_months(
        monthly, ["rm_code"], "month", distinct_months(monthly, "month")
    )

    rm_window = Window.partitionBy("rm_code").orderBy("month_no")
    declines = filled.withColumn("before", lag("retention").over(rm_window)).filter(
        col("retention") < col("before")
    )
    # Gaps and islands: month_no minus row_number is constant across consecutive declines.
    return (
        declines.withColumn("streak", col("month_no") - row_number().over(rm_window))
        .groupBy("rm_code", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("streak_length"),
            min_by("before", "month_no").alias("retention_before"),
            max_by("retention", "month_no").alias("retention_after"),
        )
        .filter(col("streak_length") >= min_length)
        .drop("streak")
    )


def top_rms_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three RMs by retention for each branch and fiscal year."""
    return find_top_managers(scan_table(spark, data_dir, "policy_facts"))


def rm_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks where an RM's retention declined for three or more consecutive months."""
    return find_decline_streaks(scan_table(spark, data_dir, "policy_facts"))
