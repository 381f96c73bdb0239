"""Trace the steps from the policy and salary tables to the monthly pivot and the pay report."""

from pyspark.sql import Column, DataFrame, SparkSession

from coverledger.operators import dedup, filters, metrics, reshape
from coverledger.plans.sales import monthly, rollups
from coverledger.plans.staff import payscale
from coverledger.sources.tables import scan_table


def _read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "policy_facts")


def _aggregate_by_branch_and_month(
    spark: SparkSession, data_dir: str, *agg_exprs: Column
) -> DataFrame:
    sales = filters.filter_biz_type(_read_policies(spark, data_dir))
    return sales.groupBy("d_branch", "month_period").agg(*agg_exprs)


def trace_filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy rows with a start date in the sales period."""
    policies = _read_policies(spark, data_dir)
    return filters.filter_date_range(policies, "start_date_a", monthly.SALES_PERIOD)


def trace_filter_biz_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy rows whose business type counts as a sale."""
    return filters.filter_biz_type(_read_policies(spark, data_dir))


def trace_filter_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy rows for the head office, where direct sales are booked."""
    return filters.filter_branch(_read_policies(spark, data_dir), "Head Office")


def trace_active_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct agents by branch and booking month."""
    return _aggregate_by_branch_and_month(spark, data_dir, metrics.active_pos())


def trace_policy_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policies by branch and booking month."""
    return _aggregate_by_branch_and_month(spark, data_dir, metrics.policy_count())


def trace_premium_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum premium, pay-in and pay-out by branch and booking month."""
    return _aggregate_by_branch_and_month(spark, data_dir, *metrics.premium_totals())


def trace_group_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention (total pay-in minus total pay-out) by branch and booking month."""
    return _aggregate_by_branch_and_month(spark, data_dir, metrics.group_retention())


def trace_conditional_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each branch's premium to one column per month of the sales period."""
    month_labels = monthly.SALES_PERIOD.labels
    pivot_spec = {
        f"gp_{label.lower().replace('-', '_')}": ("gp", label) for label in month_labels
    }
    premium = trace_premium_totals(spark, data_dir)
    return reshape.conditional_pivot(premium, ["d_branch"], "month_period", pivot_spec)


def trace_sort_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly metrics in the published report's sort order."""
    return monthly.sort_by_branch(
        monthly.compute_monthly_metrics(_read_policies(spark, data_dir))
    )


def trace_pincode_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by postal code, excluding endorsements and cancellations."""
    return rollups.roll_up_by_pincode(trace_filter_biz_type(spark, data_dir))


def trace_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by policy number, keeping the first loaded row."""
    return dedup.dedup_keep_first(
        _read_policies(spark, data_dir), ["policy_no"], ["load_id"]
    )


def trace_salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary rollup used by the pay report."""
    return payscale.roll_up_salary(scan_table(spark, data_dir, "salary_data"))


def trace_full_join_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of pay and sales, keeping each side's branch and RM code."""
    sales = payscale.roll_up_sales(_read_policies(spark, data_dir))
    return payscale.full_join_salary(trace_salary_rollup(spark, data_dir), sales)


def trace_coalesce_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the branch and RM code of the joined pay and sales, without writing the result."""
    return payscale.coalesce_join_keys(trace_full_join_salary(spark, data_dir))
