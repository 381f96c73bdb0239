"""Efficiency computed directly from the policy and salary tables, bypassing the manual sheet.

Sales and pay are unioned and aggregated instead of joined, which avoids double counting when an
employee has several branches or cost centres.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from coverledger.errors import ReconciliationError
from coverledger.functions.efficiency import (
    DEFAULT_THRESHOLDS,
    BandLimits,
    efficiency_band,
    efficiency_ratio,
)
from coverledger.functions.money import TOTAL_TYPE, sum_or_zero
from coverledger.functions.periods import Period
from coverledger.operators.filters import filter_date_range
from coverledger.operators.metrics import policy_count
from coverledger.operators.reshape import fill_months, calendar_from_months, mom_decline
from coverledger.operators.schema import require_columns
from coverledger.plans.sales.monthly import filter_sales
from coverledger.plans.staff.payscale import (
    EMPLOYEE_SALES_COLUMNS,
    PAY_PERIOD,
    SALARY_COLUMNS,
)
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

_AMOUNTS = ("gross_premium", "payin", "payout", "salary")
_RECONCILED = ("salary", "gross_premium")


def attribute_to_codes(
    policies: DataFrame, salary: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the period's sales and pay by employee-month and attribute each to one RM code.

    Uses the employee's smallest payroll code, falling back to their smallest sales code. Rows
    without an employee keep their own code. ``left_out`` holds the reason a row is excluded from
    the report, or null if it is included.
    """
    sales = filter_sales(policies, period).select(
        col("emp_id").alias("employee_code"),
        "month_period",
        col("rm_code").alias("sales_code"),
        "nop",
        "gross_premium",
        col("payin_amount").alias("payin"),
        col("payout_amount").alias("payout"),
    )
    pay = filter_date_range(salary, "dt_month_period", period).select(
        "employee_code",
        "month_period",
        col("rm_code").alias("pay_code"),
        col("overall_salary").alias("salary"),
    )
    fallback_key = when(isnull("employee_code"), coalesce("pay_code", "sales_code"))
    attributed = (
        sales.unionByName(pay, allowMissingColumns=True)
        .groupBy("employee_code", "month_period", fallback_key.alias("own_code"))
        .agg(
            coalesce(F.min("pay_code"), F.min("sales_code")).alias("rm_code"),
            policy_count(),
            *(F.sum(name).alias(name) for name in _AMOUNTS),
        )
    )
    in_period = coalesce(col("month_period").isin(period.labels), lit(False))
    exclusion_reason = when(~in_period, "other_month").when(
        isnull("rm_code"), "no_rm_code"
    )
    return attributed.drop("own_code").withColumn("left_out", exclusion_reason)


def efficiency_by_code(
    attributed: DataFrame, period: Period, limits: BandLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute efficiency, band and a retention decline flag per RM code and month of the period."""
    monthly = (
        attributed.filter(isnull("left_out"))
        .groupBy("rm_code", "month_period")
        .agg(
            F.sum("nop").alias("nop"),
            *(sum_or_zero(name).alias(name) for name in _AMOUNTS),
        )
        .withColumn("retention", (col("payin") - col("payout")).cast(TOTAL_TYPE))
    )
    calendar = calendar_from_months(
        attributed.sparkSession, "month_period", period.labels
    )
    filled = fill_months(monthly, ["rm_code"], "month_period", calendar)
    efficiency = efficiency_ratio("retention", "salary")
    metric_cols = ("nop", "gross_premium", "payin", "payout", "retention", "salary")
    return mom_decline(filled, ["rm_code"], ["retention"]).select(
        "rm_code",
        "month_period",
        *metric_cols,
        efficiency.alias("efficiency"),
        efficiency_band(efficiency, limits).alias("band"),
        "retention_declined",
    )


def get_source_amounts(
    policies: DataFrame, salary: DataFrame, period: Period
) -> DataFrame:
    """Return the period's row-level premium and salary amounts from the two source tables."""
    pay = filter_date_range(salary, "dt_month_period", period)
    return pay.select(col("overall_salary").alias("salary")).unionByName(
        filter_sales(policies, period).select("gross_premium"), allowMissingColumns=True
    )


def reconcile_report(
    source_amounts: DataFrame, attributed: DataFrame, report: DataFrame
) -> DataFrame:
    """Return one row with the input, reported and excluded totals of salary and premium."""
    parts = {
        "input": source_amounts,
        "reported": report,
        "left_out": attributed.filter(isnotnull("left_out")),
    }
    inputs, reported, excluded = (
        df.select(lit(part).alias("part"), *_RECONCILED) for part, df in parts.items()
    )
    totals = (
        sum_or_zero(when(col("part") == part, col(name))).alias(f"{part}_{name}")
        for name in _RECONCILED
        for part in parts
    )
    return inputs.union(reported).union(excluded).agg(*totals)


def publish_efficiency_from_policies(
    policies: DataFrame,
    salary: DataFrame,
    output_dir: str,
    period: Period = PAY_PERIOD,
    limits: BandLimits = DEFAULT_THRESHOLDS,
    file_format: str = "parquet",
) -> JobResult:
    """Publish monthly efficiency if it reconciles with the policy and payroll totals."""
    require_columns(policies, EMPLOYEE_SALES_COLUMNS, "The policy table")
    require_columns(salary, SALARY_COLUMNS, "The salary table")
    attributed = materialize(attribute_to_codes(policies, salary, period))
    report = efficiency_by_code(attributed, period, limits)

    with OutputFolder(policies.sparkSession, output_dir).publish() as version:
        written = version.write("report", report, file_format)
        control_totals = reconcile_report(
            get_source_amounts(policies, salary, period), attributed, written
        )
        reconciliation = version.write("reconciliation", control_totals)
        totals = reconciliation.first()
        for name in _RECONCILED:
            if (
                totals[f"input_{name}"]
                != totals[f"reported_{name}"] + totals[f"left_out_{name}"]
            ):
                raise ReconciliationError(
                    f"The report's {name} doesn't add up: {totals.asDict()}"
                )
    return JobResult(version.path, written, reconciliation)


def rm_efficiency_from_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly efficiency, bands and decline flags by RM code, without double counting."""
    policies = scan_table(spark, data_dir, "policy_facts")
    salary = scan_table(spark, data_dir, "salary_data")
    output_dir = new_scratch_path(spark, "efficiency")
    return publish_efficiency_from_policies(policies, salary, output_dir).table
