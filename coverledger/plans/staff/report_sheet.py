"""Generate the efficiency report's input sheet from sales and payroll, replacing manual entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from coverledger.functions.money import TOTAL_TYPE, total
from coverledger.functions.periods import Period
from coverledger.operators.attributes import UNKNOWN, modal_attributes
from coverledger.operators.filters import filter_not_null
from coverledger.operators.joins import join_lookup
from coverledger.operators.metrics import active_pos, policy_count, premium_totals
from coverledger.operators.schema import require_columns
from coverledger.plans.sales.monthly import filter_sales
from coverledger.plans.staff import efficiency_report, payscale
from coverledger.plans.staff.pay_sheet import union_sales_and_pay
from coverledger.plans.staff.payscale import EMPLOYEE_MONTH_KEYS, PAY_PERIOD
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

_PAY_COLUMN_MAP = {
    "cost_centre": "d_branch",
    "employee_name": "rm_name",
    "total_salary": "overall_salary",
}
_AMOUNT_COLUMN_MAP = {"gp": "gross_premium", "pii": "payin", "po": "payout"}
_SALES_GROUP_KEYS = (*EMPLOYEE_MONTH_KEYS, "d_branch", "sales_code", "rm_name")


def build_report_sheet(
    policies: DataFrame, salary: DataFrame, period: Period = PAY_PERIOD
) -> DataFrame:
    """Build a sheet with one row per pay group and per sales group booked in the period's months.

    As in the pay report, sales are attributed to the payroll RM code (the minimum if there are
    several). Unlike the pay report, salaries are never duplicated, and each RM's distinct agents
    are counted once per month in a separate row. The region is the most frequent one in the
    branch's sales.
    """
    in_period = col("month_period").isin(period.labels)
    pay = materialize(payscale.roll_up_salary(salary, period).filter(in_period))
    payroll_rm_codes = (
        filter_not_null(pay, "employee_code")
        .groupBy(*EMPLOYEE_MONTH_KEYS)
        .agg(F.min("rm_code").alias("pay_code"))
    )
    sales_by_agent = materialize(
        filter_sales(policies, period)
        .filter(in_period)
        .withColumnsRenamed({"emp_id": "employee_code", "rm_code": "sales_code"})
        .groupBy(*_SALES_GROUP_KEYS, "ref_pos_code")
        .agg(policy_count(), *premium_totals())
    )
    attributed_sales = join_lookup(
        sales_by_agent, payroll_rm_codes, EMPLOYEE_MONTH_KEYS
    ).withColumn("rm_code", coalesce("pay_code", "sales_code"))
    sales = attributed_sales.groupBy("rm_code", *_SALES_GROUP_KEYS).agg(
        F.sum("nop").alias("nop"),
        *(total(name).alias(alias) for name, alias in _AMOUNT_COLUMN_MAP.items()),
        (F.sum("pii") - F.sum("po")).cast(TOTAL_TYPE).alias("retention"),
    )
    agent_counts = attributed_sales.groupBy("rm_code", "month_period").agg(active_pos())
    sales_and_pay = union_sales_and_pay(
        materialize(sales), pay.withColumnsRenamed(_PAY_COLUMN_MAP)
    )

    branch_sales = filter_not_null(filter_sales(policies, period), "d_branch")
    branch_regions = materialize(
        modal_attributes(branch_sales, "d_branch", ["d_region"])
    )
    return (
        join_lookup(sales_and_pay, branch_regions, ["d_branch"])
        .withColumn("d_region", nullif("d_region", lit(UNKNOWN)))
        .withColumnRenamed("employee_code", "emp_id")
        .unionByName(agent_counts, allowMissingColumns=True)
        .select(*efficiency_report.REQUIRED)
    )


def publish_report_sheet(
    policies: DataFrame, salary: DataFrame, output_dir: str, period: Period = PAY_PERIOD
) -> JobResult:
    """Build and publish the efficiency report's input sheet from policies and payroll."""
    require_columns(
        policies, ("d_region", *payscale.EMPLOYEE_SALES_COLUMNS), "The policy table"
    )
    require_columns(salary, payscale.SALARY_COLUMNS, "The salary table")
    with OutputFolder(policies.sparkSession, output_dir).publish() as version:
        sheet = version.write("sheet", build_report_sheet(policies, salary, period))
    return JobResult.counting_rows(version.path, sheet)


def rm_efficiency_from_payscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full efficiency report, with all seven metrics, from policies and payroll."""
    policies = scan_table(spark, data_dir, "policy_facts")
    salary = scan_table(spark, data_dir, "salary_data")
    sheet = publish_report_sheet(
        policies, salary, new_scratch_path(spark, "sheet")
    ).table
    return efficiency_report.compute_monthly_efficiency(sheet, by_calendar=True)
