"""Monthly sales joined to salary for each employee, and an audit of that join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from coverledger.concurrency import run_concurrently
from coverledger.functions.money import TOTAL_TYPE, null_to_zero, total
from coverledger.functions.periods import Period
from coverledger.operators.filters import SALE_TYPES, filter_date_range, filter_not_null
from coverledger.operators.joins import join_lookup
from coverledger.operators.schema import require_columns
from coverledger.plans.sales.monthly import (
    RM_MONTH_KEYS,
    SALES_COLUMNS,
    compute_monthly_metrics,
)
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

# Default reporting period for the pay reports.
PAY_PERIOD = Period(date(2025, 4, 1), date(2025, 8, 31))

PAY_GROUP_KEYS = (
    "cost_centre",
    "employee_code",
    "rm_code",
    "employee_name",
    "month_period",
)
SALARY_COLUMNS = (*PAY_GROUP_KEYS, "dt_month_period", "overall_salary")
EMPLOYEE_SALES_COLUMNS = ("emp_id", *SALES_COLUMNS)
EMPLOYEE_MONTH_KEYS = ("employee_code", "month_period")
# The sales-side branch and RM code identify a sales group for deduplication after the join.
SALES_COLUMN_ALIASES = {"sales_branch": "d_branch", "sales_rm_code": "rm_code"}


def roll_up_salary(salary: DataFrame, period: Period = PAY_PERIOD) -> DataFrame:
    """Sum salary paid in the period by cost centre, employee, RM code, name and month earned."""
    pay = filter_date_range(salary, "dt_month_period", period)
    return pay.groupBy(*PAY_GROUP_KEYS).agg(
        total("overall_salary").alias("total_salary")
    )


def roll_up_sales(
    policies: DataFrame,
    period: Period = PAY_PERIOD,
    biz_types: Sequence[str] = SALE_TYPES,
) -> DataFrame:
    """Compute the six sales metrics by branch, employee, RM code, name and booking month."""
    metrics = compute_monthly_metrics(
        policies, period, biz_types, ("emp_id", *RM_MONTH_KEYS)
    )
    return metrics.withColumnRenamed("emp_id", "employee_code")


def full_join_salary(pay: DataFrame, sales: DataFrame) -> DataFrame:
    """Full outer join the pay and sales rollups on employee and month. Null keys never match.

    Spark can't split skewed partitions in a full outer join, and all direct sales have a null
    employee. This instead uses an inner join, which supports skew handling on both sides, and
    unions in the unmatched rows from each side.
    """
    pay = pay.withColumnRenamed("rm_code", "pay_rm_code")
    pay, sales = run_concurrently(pay.sparkSession, materialize, [pay, sales])
    keyed_pay, keyed_sales = (
        filter_not_null(df, *EMPLOYEE_MONTH_KEYS) for df in (pay, sales)
    )

    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        right_keys = right.select(*EMPLOYEE_MONTH_KEYS).distinct()
        return join_lookup(left, right_keys, EMPLOYEE_MONTH_KEYS, "left_anti")

    return (
        join_lookup(keyed_sales, keyed_pay, EMPLOYEE_MONTH_KEYS, "inner")
        .unionByName(anti_join(sales, keyed_pay), allowMissingColumns=True)
        .unionByName(anti_join(pay, keyed_sales), allowMissingColumns=True)
    )


def coalesce_join_keys(joined: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the report columns, preferring the branch from sales and the RM code from payroll."""
    return joined.select(
        coalesce("d_branch", "cost_centre").alias("branch"),
        "employee_code",
        coalesce("pay_rm_code", "rm_code").alias("rm_code"),
        "employee_name",
        "month_period",
        "total_salary",
        "rm_name",
        "active_pos",
        "nop",
        "gp",
        col("pii").alias("payin"),
        col("po").alias("payout"),
        col("ret").alias("retentions"),
        *extra_cols,
    )


def payscale(
    policies: DataFrame,
    salary: DataFrame,
    period: Period = PAY_PERIOD,
    biz_types: Sequence[str] = SALE_TYPES,
) -> DataFrame:
    """Join pay groups to sales groups, keeping unmatched rows from both sides.

    The join can fan out: salary is duplicated for an employee who sold in two branches, and sales
    for one paid by two cost centres. ``audit_payroll_match`` measures the duplicated amounts.
    """
    pay = roll_up_salary(
        require_columns(salary, SALARY_COLUMNS, "The salary table"), period
    )
    require_columns(policies, EMPLOYEE_SALES_COLUMNS, "The policy table")
    joined = full_join_salary(pay, roll_up_sales(policies, period, biz_types))
    return coalesce_join_keys(
        joined,
        *(col(source).alias(name) for name, source in SALES_COLUMN_ALIASES.items()),
    )


def publish_payscale(
    policies: DataFrame,
    salary: DataFrame,
    output_dir: str,
    period: Period = PAY_PERIOD,
    biz_types: Sequence[str] = SALE_TYPES,
    file_format: str = "parquet",
) -> JobResult:
    """Publish each employee's monthly sales joined to their salary."""
    report = payscale(policies, salary, period, biz_types)
    with OutputFolder(policies.sparkSession, output_dir).publish() as version:
        written = version.write("report", report, file_format)
    return JobResult.counting_rows(version.path, written)


def audit_payroll_match(
    policies: DataFrame, salary: DataFrame, period: Period = PAY_PERIOD
) -> DataFrame:
    """Return each employee-month's match status and the amounts the salary join would duplicate."""
    pay = roll_up_salary(salary, period).select(
        *EMPLOYEE_MONTH_KEYS, lit(True).alias("is_pay"), "total_salary"
    )
    sales = roll_up_sales(policies, period).select(
        *EMPLOYEE_MONTH_KEYS, lit(False).alias("is_pay"), "gp"
    )
    groups = filter_not_null(
        pay.unionByName(sales, allowMissingColumns=True), *EMPLOYEE_MONTH_KEYS
    )

    pay_groups = count_if("is_pay")
    sales_groups = count_if(~col("is_pay"))
    total_salary = null_to_zero(F.sum("total_salary"))
    total_premium = null_to_zero(F.sum("gp"))
    status = (
        when(sales_groups == 0, "salary_only")
        .when(pay_groups == 0, "sales_only")
        .when(pay_groups + sales_groups == 2, "matched")
        .otherwise("repeated")
    )
    return groups.groupBy(*EMPLOYEE_MONTH_KEYS).agg(
        status.alias("status"),
        pay_groups.alias("pay_groups"),
        sales_groups.alias("sales_groups"),
        total_salary.cast(TOTAL_TYPE).alias("salary"),
        total_premium.cast(TOTAL_TYPE).alias("gross_premium"),
        (total_salary * greatest(sales_groups - 1, lit(0)))
        .cast(TOTAL_TYPE)
        .alias("excess_salary"),
        (total_premium * greatest(pay_groups - 1, lit(0)))
        .cast(TOTAL_TYPE)
        .alias("excess_premium"),
    )


def rm_payscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales joined to salary, including unmatched rows from both sides."""
    policies = scan_table(spark, data_dir, "policy_facts")
    salary = scan_table(spark, data_dir, "salary_data")
    result = publish_payscale(policies, salary, new_scratch_path(spark, "payscale"))
    return result.table.drop(*SALES_COLUMN_ALIASES)


def payroll_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag employee-months with only pay, only sales, or amounts duplicated by the salary join."""
    policies = scan_table(spark, data_dir, "policy_facts")
    return audit_payroll_match(policies, scan_table(spark, data_dir, "salary_data"))
