"""Regional breakdowns and spike detection for branch expenses."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, row_number, when

from coverledger.functions.cells import is_missing
from coverledger.functions.money import safe_divide, total
from coverledger.operators.reshape import unpivot_metrics
from coverledger.operators.sizing import partitions_for
from coverledger.plans.expenses.layout import CATEGORIES
from coverledger.plans.expenses.restatements import BRANCH_MONTH_KEYS, get_current_costs
from coverledger.sources.tables import scan_table

# Keep partitions small: sorting the unpivoted rows takes many times the input's stored size.
_COST_BYTES_PER_TASK = 2 * 1024 * 1024


def find_spikes(
    costs: DataFrame, factor: int | Decimal = 5, min_months: int = 6
) -> DataFrame:
    """Find amounts over ``factor`` times the median positive amount for their branch and category.

    ``costs`` has one row per branch and month, so the number of months bounds each window's size.
    Rows are repartitioned by branch before being unpivoted to one row per category.
    """
    by_branch = costs.repartition(
        partitions_for(costs, _COST_BYTES_PER_TASK), "branch_name"
    )
    amounts = unpivot_metrics(
        by_branch, BRANCH_MONTH_KEYS, CATEGORIES, "category", "amount"
    )
    window = Window.partitionBy("branch_name", "category").orderBy("amount")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = amounts.filter(col("amount") > 0).withColumns(
        {
            "position": row_number().over(window),
            "months_seen": count("*").over(full_window),
        }
    )
    # Keep the median as a decimal so that comparisons at the threshold are exact.
    is_middle = (col("position") * 2 - col("months_seen")).between(0, 2)
    return (
        ranked.withColumn(
            "usual_amount", avg(when(is_middle, col("amount"))).over(full_window)
        )
        .filter(col("months_seen") >= min_months)
        .filter(col("amount") > col("usual_amount") * factor)
        .select(
            *BRANCH_MONTH_KEYS,
            "category",
            "amount",
            col("usual_amount").cast("double"),
            "months_seen",
        )
    )


def break_down_by_region(costs: DataFrame) -> DataFrame:
    """Compute the amount, cost share and cost per employee by region, month and category."""
    region = when(is_missing("region_name"), "").otherwise(col("region_name"))
    region_totals = costs.groupBy(region.alias("region_name"), "month_start").agg(
        total(col("no_of_emp").cast("decimal(18,0)")).alias("employees"),
        *(total(name).alias(name) for name in CATEGORIES),
    )
    id_columns = ["region_name", "month_start", "employees", "all_costs"]
    region_totals = region_totals.withColumn("all_costs", sum(map(col, CATEGORIES)))
    return unpivot_metrics(
        region_totals, id_columns, CATEGORIES, "category", "amount"
    ).select(
        "region_name",
        "month_start",
        "category",
        "amount",
        safe_divide("amount", "all_costs").alias("cost_share"),
        safe_divide("amount", "employees").alias("per_employee"),
    )


def expense_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly expenses far above the branch's median for that category."""
    return find_spikes(
        get_current_costs(scan_table(spark, data_dir, "expense_sheets"), CATEGORIES)
    )


def region_expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly operating cost by category, after restatements."""
    return break_down_by_region(
        get_current_costs(scan_table(spark, data_dir, "expense_sheets"))
    )
