"""Incrementally maintain monthly manager metrics and employee efficiency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from coverledger.functions.efficiency import efficiency_band, efficiency_ratio
from coverledger.functions.money import net_commission, sum_or_zero
from coverledger.functions.periods import Period
from coverledger.operators.filters import SALE_TYPES, filter_biz_type, filter_not_null
from coverledger.plans.sales.incremental import add_sales, read_metrics
from coverledger.plans.sales.monthly import SALES_COLUMNS, SALES_PERIOD, filter_sales
from coverledger.plans.staff.payscale import EMPLOYEE_MONTH_KEYS
from coverledger.sinks.versions import JobResult, Version
from coverledger.storage import new_scratch_path
from coverledger.streaming.runner import replay_table, run_stream


def track_monthly_metrics(
    policies: DataFrame,
    output_dir: str,
    period: Period = SALES_PERIOD,
    biz_types: Sequence[str] = SALE_TYPES,
    interval: str | None = None,
) -> JobResult:
    """Maintain each manager's six monthly metrics, with exact distinct agent counts."""
    sales = filter_sales(policies, period, biz_types).select(*SALES_COLUMNS)
    output = run_stream(sales, output_dir, add_sales, interval=interval)
    metrics = read_metrics(output).drop("refresh_action")
    return JobResult.counting_rows(output.latest_path(), metrics)


def track_efficiency(
    policies: DataFrame, salary: DataFrame, output_dir: str, interval: str | None = None
) -> JobResult:
    """Maintain each employee's monthly efficiency from the policy and payroll streams.

    The streams are unioned into one stateful aggregation instead of a stream-stream join, so the
    state is only a few totals per employee and month, and arrival order doesn't matter.
    """
    sales = filter_biz_type(policies).select(
        col("emp_id").alias("employee_code"),
        "month_period",
        lit(False).alias("is_pay"),
        net_commission().alias("retention"),
    )
    payroll = salary.select(
        *EMPLOYEE_MONTH_KEYS, lit(True).alias("is_pay"), "overall_salary"
    )
    match_status = (
        when(bool_and("is_pay"), "salary_only")
        .when(bool_or("is_pay"), "both")
        .otherwise("sales_only")
    )
    efficiency = (
        filter_not_null(
            sales.unionByName(payroll, allowMissingColumns=True), *EMPLOYEE_MONTH_KEYS
        )
        .groupBy(*EMPLOYEE_MONTH_KEYS)
        .agg(
            match_status.alias("sides"),
            sum_or_zero("overall_salary").alias("salary"),
            sum_or_zero("retention").alias("retention"),
        )
        .withColumn("efficiency", efficiency_ratio("retention", "salary"))
        .withColumn("band", efficiency_band("efficiency"))
    )

    def write_batch(version: Version, changes: DataFrame) -> None:
        version.upsert("efficiency", EMPLOYEE_MONTH_KEYS, changes)

    output = run_stream(efficiency, output_dir, write_batch, "update", interval)
    return JobResult.counting_rows(output.latest_path(), output.read("efficiency"))


def stream_rm_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the policy table as a stream and return each manager's six monthly metrics."""
    policies = replay_table(spark, data_dir, "policy_facts", *SALES_COLUMNS)
    return track_monthly_metrics(policies, new_scratch_path(spark, "metrics")).table


def stream_rm_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay policies and payroll as streams and return each employee's monthly efficiency."""
    input_columns = (
        "emp_id",
        "month_period",
        "biz_type",
        "payin_amount",
        "payout_amount",
    )
    policies = replay_table(spark, data_dir, "policy_facts", *input_columns)
    salary = replay_table(spark, data_dir, "salary_data")
    return track_efficiency(
        policies, salary, new_scratch_path(spark, "efficiency")
    ).table
