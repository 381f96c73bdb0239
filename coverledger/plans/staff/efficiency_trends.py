"""Staff efficiency over time, by branch and by line of business."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    when,
)

from coverledger.functions.efficiency import BANDS, efficiency_band, efficiency_ratio
from coverledger.functions.money import (
    TOTAL_TYPE,
    null_to_zero,
    safe_divide,
    sum_or_zero,
)
from coverledger.functions.periods import fiscal_year
from coverledger.functions.segments import SEGMENTS, upper_segment
from coverledger.operators import windows
from coverledger.operators.joins import join_lookup
from coverledger.plans.staff.employee_months import (
    scan_employee_months,
    stack_pay_and_sales,
)
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize


def compute_ytd_efficiency(employee_months: DataFrame) -> DataFrame:
    """Compute each employee's fiscal year-to-date efficiency, starting in April.

    ``share_below`` is the fraction of that month's staff with a lower year-to-date efficiency.
    """
    ytd_window = Window.partitionBy(
        "employee_code", fiscal_year("month_start")
    ).orderBy("month_start")
    cumulative = employee_months.select(
        "employee_code",
        "month_start",
        "salary",
        "retention",
        F.sum("salary").over(ytd_window).cast(TOTAL_TYPE).alias("ytd_salary"),
        F.sum("retention").over(ytd_window).cast(TOTAL_TYPE).alias("ytd_retention"),
    )
    ytd_metrics = materialize(
        cumulative.withColumn(
            "ytd_efficiency", efficiency_ratio("ytd_retention", "ytd_salary")
        )
    )

    keys = ["month_start", "ytd_efficiency"]
    distribution = _add_cumulative_counts(
        ytd_metrics.groupBy(*keys).agg(count("*").alias("staff")), *keys
    )
    share_below = safe_divide(col("staff_so_far") - col("staff"), "all_staff").alias(
        "share_below"
    )
    return join_lookup(
        ytd_metrics, materialize(distribution.select(*keys, share_below)), keys
    )


def count_band_transitions(employee_months: DataFrame) -> DataFrame:
    """Count employees per month-over-month band transition.

    ``from_band`` is ``unpaid`` if the employee has no row for the previous month.
    """
    employee_window = Window.partitionBy("employee_code").orderBy("month_start")
    is_consecutive = lag("month_start").over(employee_window) == add_months(
        "month_start", -1
    )
    transitions = (
        employee_months.withColumn(
            "to_band", efficiency_band(efficiency_ratio("retention", "salary"))
        )
        .withColumn(
            "from_band",
            when(is_consecutive, lag("to_band").over(employee_window)).otherwise(
                "unpaid"
            ),
        )
        .groupBy("month_start", "from_band", "to_band")
        .agg(count("*").alias("employees"))
    )
    from_band_total = F.sum("employees").over(
        Window.partitionBy("month_start", "from_band")
    )
    return transitions.withColumn(
        "transition_share", safe_divide("employees", from_band_total)
    )


def compute_efficiency_mix(employee_months: DataFrame) -> DataFrame:
    """Compute the efficiency distribution for each cost centre and month.

    Returns the headcount per band, the exact median efficiency and the poor band's total salary.
    """
    keys = ["cost_centre", "month_start"]
    efficiency = efficiency_ratio("retention", "salary").alias("efficiency")
    histogram = employee_months.groupBy(*keys, efficiency).agg(
        count("*").alias("staff"), F.sum("salary").alias("salary")
    )
    # A value contributes to the median if at most half the staff are on either side of it.
    count_below = col("staff_so_far") - col("staff")
    count_above = col("all_staff") - col("staff_so_far")
    is_median = greatest(count_below, count_above) * 2 <= col("all_staff")
    band = efficiency_band("efficiency")
    return (
        _add_cumulative_counts(histogram, *keys, "efficiency")
        .groupBy(*keys)
        .agg(
            *(
                F.sum(when(band == name, col("staff")).otherwise(0)).alias(
                    f"{name}_count"
                )
                for name in BANDS
            ),
            avg(when(is_median, col("efficiency"))).alias("median_efficiency"),
            sum_or_zero(when(band == "poor", col("salary"))).alias("poor_salary"),
        )
    )


def _add_cumulative_counts(histogram: DataFrame, *window_cols: str) -> DataFrame:
    *partition_cols, order_col = window_cols
    return windows.SlicedWindow(partition_cols, [order_col]).apply(
        histogram,
        staff_so_far=windows.running_sum("staff"),
        all_staff=windows.group_sum("staff"),
    )


def allocate_salary_to_segments(policies: DataFrame, salary: DataFrame) -> DataFrame:
    """Allocate monthly pay equally across each employee's sales and compute efficiency by segment.

    Pay with no sales that month is ``UNALLOCATED``, so allocations sum to the monthly payroll.
    """
    segment = when(upper_segment().isin(*SEGMENTS), upper_segment()).otherwise("OTHER")
    segment_totals = (
        stack_pay_and_sales(policies, salary)
        .withColumn("segment", when(col("is_pay"), "UNALLOCATED").otherwise(segment))
        .groupBy("employee_code", "month_start", "segment")
        .agg(
            count_if(~col("is_pay")).alias("sales"),
            F.sum("retention").alias("retention"),
            null_to_zero(F.sum("salary")).alias("salary"),
        )
    )
    employee_month_window = Window.partitionBy("employee_code", "month_start")
    allocation_base = segment_totals.withColumns(
        {
            "pay": F.sum("salary").over(employee_month_window),
            "all_sales": F.sum("sales").over(employee_month_window),
        }
    ).filter((col("sales") > 0) | (col("all_sales") == 0))

    # Sum the shares as decimals so that a payment and its clawback net to exactly 0.
    salary_share = col("pay") * coalesce(safe_divide("sales", "all_sales"), lit(1.0))
    allocated_salary = F.sum(salary_share.cast("decimal(38,15)")).cast("double")
    return allocation_base.groupBy("month_start", "segment").agg(
        sum_or_zero("retention").alias("retention"),
        allocated_salary.alias("allocated_salary"),
        null_to_zero(safe_divide(sum_or_zero("retention"), allocated_salary)).alias(
            "efficiency"
        ),
    )


def rm_ytd_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's fiscal year-to-date efficiency and the share of staff below it."""
    return compute_ytd_efficiency(scan_employee_months(spark, data_dir))


def efficiency_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly employee transitions between the poor, average and good bands."""
    return count_band_transitions(scan_employee_months(spark, data_dir))


def branch_efficiency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount per efficiency band and the poor band's salary, by branch and month."""
    return compute_efficiency_mix(scan_employee_months(spark, data_dir))


def segment_salary_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention against allocated salary for each line of business."""
    policies = scan_table(spark, data_dir, "policy_facts")
    return allocate_salary_to_segments(
        policies, scan_table(spark, data_dir, "salary_data")
    )
