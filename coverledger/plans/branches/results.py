"""Branch profit and target attainment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    isnotnull,
    lit,
    make_date,
    when,
)

from coverledger.functions.cells import coerce_amount, is_missing, stripped
from coverledger.functions.money import (
    TOTAL_TYPE,
    net_commission,
    safe_divide,
    total,
    sum_or_zero,
)
from coverledger.functions.periods import (
    FISCAL_YEAR_START_MONTH,
    fiscal_year,
    month_start,
)
from coverledger.functions.segments import upper_segment
from coverledger.operators.dedup import dedup_keep_latest
from coverledger.operators.filters import filter_not_null, filter_sales_not_null
from coverledger.plans.expenses.layout import RESTATEMENT_ORDER
from coverledger.plans.expenses.restatements import extract_keyed_rows
from coverledger.sources.tables import scan_table


def compute_monthly_profit(
    policies: DataFrame, salary: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Compute retention minus salaries and operating expenses, by trimmed branch name and month.

    A branch can report under several cost codes; only the latest report for each code is used.
    """
    keys = ["d_branch", "month_start"]
    retention = filter_sales_not_null(policies, "start_date_a").select(
        stripped("d_branch").alias("d_branch"),
        month_start("start_date_a").alias("month_start"),
        net_commission().alias("retention"),
    )
    salary_costs = salary.select(
        stripped("cost_centre").alias("d_branch"),
        month_start("dt_month_period").alias("month_start"),
        col("overall_salary").alias("salary"),
    )
    expense_reports = extract_keyed_rows(sheets).select(
        stripped("actual_branch").alias("d_branch"),
        "month_start",
        "branch_name",
        "total_exp",
        *RESTATEMENT_ORDER,
    )
    expenses = dedup_keep_latest(
        expense_reports, [*keys, "branch_name"], RESTATEMENT_ORDER
    ).select(*keys, coerce_amount("total_exp").alias("expenses"))

    entries = retention.unionByName(salary_costs, True).unionByName(expenses, True)
    totals = (
        entries.filter(~is_missing("d_branch") & isnotnull("month_start"))
        .groupBy(*keys)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("retention", "salary", "expenses")
            )
        )
    )
    costs = col("salary") + col("expenses")
    return totals.select(
        "*",
        (col("retention") - costs).cast(TOTAL_TYPE).alias("profit"),
        safe_divide("retention", costs).alias("cost_cover"),
    )


def compute_target_attainment(
    policies: DataFrame, targets: DataFrame, as_of: date = date(2025, 10, 31)
) -> DataFrame:
    """Compute fiscal year-to-date premium by branch and line of business.

    Includes the annual target and the same period of the prior year for comparison.
    """
    as_of_col = lit(as_of)
    year_start = make_date(fiscal_year(as_of_col), lit(FISCAL_YEAR_START_MONTH), lit(1))
    # Offset from the next day so that a month end still maps to a month end in a leap year.
    prior_ytd_end = date_sub(add_months(date_add(as_of_col, 1), -12), 1)
    is_current_ytd = col("start_date_a").between(year_start, as_of_col)
    is_prior_ytd = col("start_date_a").between(
        add_months(year_start, -12), prior_ytd_end
    )

    actuals = (
        filter_sales_not_null(policies, "d_branch", "segment")
        .filter(is_current_ytd | is_prior_ytd)
        .select(
            "d_branch",
            upper_segment().alias("lob"),
            when(is_current_ytd, col("biz_type")).otherwise("prior").alias("kind"),
            col("gross_premium").alias("amount"),
        )
    )
    current_targets = (
        filter_not_null(targets, "d_branch", "lob")
        .filter(col("fiscal_year") == fiscal_year(as_of_col))
        .select("d_branch", upper_segment("lob"), lit("target"), "target_amount")
    )
    amount_by_kind = {
        kind: when(col("kind") == kind, col("amount"))
        for kind in ("target", "prior", "N", "R")
    }
    totals = (
        actuals.union(current_targets)
        .groupBy("d_branch", "lob")
        .agg(
            total(amount_by_kind["target"]).alias("target_amount"),
            sum_or_zero(amount_by_kind["prior"]).alias("py_achieved"),
            sum_or_zero(amount_by_kind["N"]).alias("ytd_fresh"),
            sum_or_zero(amount_by_kind["R"]).alias("ytd_renewals"),
        )
    )
    ytd_total = (col("ytd_fresh") + col("ytd_renewals")).cast(TOTAL_TYPE)
    return totals.select(
        "*",
        ytd_total.alias("ytd_total"),
        (ytd_total - col("target_amount")).cast(TOTAL_TYPE).alias("ytd_variance"),
        safe_divide(ytd_total * 100, "target_amount").alias("achieved_pct"),
    )


def branch_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's monthly retention, salaries, operating expenses and profit."""
    tables = ("policy_facts", "salary_data", "expense_sheets")
    return compute_monthly_profit(
        *(scan_table(spark, data_dir, name) for name in tables)
    )


def branch_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-to-date new and renewal premium against the target and the prior year."""
    policies = scan_table(spark, data_dir, "policy_facts")
    return compute_target_attainment(
        policies, scan_table(spark, data_dir, "branch_targets")
    )
