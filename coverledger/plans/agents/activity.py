"""Active agent counts over time.

The monthly reports first aggregate to one row per agent and month, and the rolling counts
pre-aggregate skewed managers to one row per day. Window partition sizes are then bounded by the
date range, regardless of a single agent's or manager's sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    create_map,
    date_from_unix_date,
    desc,
    equal_null,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    unix_date,
    when,
)

from coverledger.functions.money import null_to_zero, safe_divide, sum_or_zero
from coverledger.functions.periods import month_start, calendar_months_between
from coverledger.operators.filters import (
    filter_agent_sales_not_null,
    filter_sales_not_null,
)
from coverledger.operators.joins import HOT_KEY_FRACTION
from coverledger.operators.metrics import policy_count
from coverledger.operators.sizing import partitions_for
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize

_ACTIVITY_STATUSES = ("new", "retained", "returned", "lapsed")
# Sorting sales by agent and day needs several times their on-disk size.
_POLICY_BYTES_PER_TASK = 4 * 1024 * 1024
# Caps the list of skewed managers. Any manager beyond the cap has under 0.1% of all sales.
_MAX_SKEWED_MANAGERS = 1000


def compute_activity_flow(policies: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed agents per branch and month."""
    active_months = (
        filter_agent_sales_not_null(policies, "d_branch", "start_date_a")
        .select("d_branch", "ref_pos_code", month_start("start_date_a").alias("month"))
        .distinct()
    )
    agent_window = Window.partitionBy("d_branch", "ref_pos_code").orderBy("month")
    prev_active = lag("month").over(agent_window)
    next_active = lead("month").over(agent_window)
    next_month = add_months("month", 1)
    status = (
        when(prev_active.isNull(), "new")
        .when(prev_active == add_months("month", -1), "retained")
        .otherwise("returned")
    )
    next_status = when(~next_active.eqNullSafe(next_month), "lapsed")
    transitions = active_months.select(
        "d_branch", create_map("month", status, next_month, next_status).alias("moves")
    )
    flows = materialize(
        transitions.select("d_branch", explode("moves").alias("month_start", "flow"))
        .filter(isnotnull("flow"))
        .groupBy("d_branch", "month_start")
        .agg(
            count_if(col("flow") != "lapsed").alias("active_pos"),
            *(
                count_if(col("flow") == flow).alias(f"{flow}_pos")
                for flow in _ACTIVITY_STATUSES
            ),
        )
    )
    # Drop the month after the data ends, where every agent would falsely appear lapsed.
    return flows.filter(col("month_start") < flows.agg(F.max("month_start")).scalar())


def compute_cohort_activity(policies: DataFrame) -> DataFrame:
    """Compute monthly active agents and premium for each cohort, defined by month of first sale."""
    monthly = (
        filter_agent_sales_not_null(policies, "start_date_a")
        .groupBy("ref_pos_code", month_start("start_date_a").alias("month"))
        .agg(F.sum("gross_premium").alias("premium"))
    )
    cohorts = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("ref_pos_code"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_pos"),
            sum_or_zero("premium").alias("gross_premium"),
        )
    )
    size = first("active_pos").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_pos",
        safe_divide("active_pos", size).alias("active_share"),
        "gross_premium",
    )


def count_rolling_active_agents(
    policies: DataFrame, spans: Sequence[int] = (30, 90)
) -> DataFrame:
    """Count exact distinct agents per RM code and sale date over each trailing span of days.

    Policies are counted over the longest span. Each agent's sales are sessionized: a session
    expires once a full span passes without a sale. An agent's sessions never overlap, so the
    distinct count is a running sum of session starts minus expirations, with no need to collect
    sets of agents.

    Sales are shuffled once by manager, and all windows reuse that partitioning. A skewed manager
    would cause a straggler task, so a first pass detects them; their sales are partitioned by
    agent instead and aggregated to daily totals before the per-manager window.
    """
    sales = filter_sales_not_null(policies, "rm_code", "start_date_a").select(
        "rm_code", "ref_pos_code", unix_date("start_date_a").alias("day"), "nop"
    )
    num_partitions = partitions_for(policies, _POLICY_BYTES_PER_TASK)
    is_skewed = col("rm_code").isin(
        _find_skewed_managers(sales, min(HOT_KEY_FRACTION, 1 / num_partitions))
    )
    non_skewed = (
        sales.filter(~is_skewed)
        .withColumn("nop", isnotnull("nop").cast("long"))
        .repartition(num_partitions, "rm_code")
    )
    skewed = (
        sales.filter(is_skewed)
        .groupBy("rm_code", "ref_pos_code", "day")
        .agg(policy_count())
    )

    boundary_flags = _session_boundary_flags(spans)
    by_sale = non_skewed.withColumns(boundary_flags)
    by_day = (
        skewed.withColumns(boundary_flags)
        .groupBy("rm_code", "day")
        .agg(*(F.sum(name).alias(name) for name in ("nop", *boundary_flags)))
    )
    return _compute_running_counts(by_sale, spans).unionByName(
        _compute_running_counts(by_day, spans)
    )


def _find_skewed_managers(sales: DataFrame, share_threshold: float) -> list[str]:
    """Return RM codes whose share of sales exceeds the threshold. Codes must be non-null."""
    sorted_counts = sales.rollup("rm_code").count().orderBy(desc("count"))
    sale_counts = dict(sorted_counts.take(1 + _MAX_SKEWED_MANAGERS))
    total_sales = sale_counts.pop(None, 0)
    return [
        code
        for code, count in sale_counts.items()
        if count > share_threshold * total_sales
    ]


def _session_boundary_flags(spans: Sequence[int]) -> dict[str, Column]:
    """Build 0/1 flags marking the first and last sale of each agent session, for each span."""
    agent_window = Window.partitionBy("rm_code", "ref_pos_code").orderBy("day")
    gaps = {
        "first": col("day") - lag("day").over(agent_window),
        "last": lead("day").over(agent_window) - col("day"),
    }
    return {
        f"{boundary}_{span}": when(isnull("ref_pos_code") | (gap <= span), 0).otherwise(
            1
        )
        for boundary, gap in gaps.items()
        for span in spans
    }


def _compute_running_counts(
    flagged_sales: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Compute rolling counts from ``nop`` and the session boundary flags.

    Accepts any number of rows per manager and day, and returns one row for each.
    """
    rm_window = Window.partitionBy("rm_code").orderBy("day")

    def rolling_count(start_col: str, end_col: str, span: int) -> Column:
        expired_window = rm_window.rangeBetween(Window.unboundedPreceding, -span)
        return F.sum(start_col).over(rm_window) - null_to_zero(
            F.sum(end_col).over(expired_window)
        )

    counts = {
        f"active_pos_{n}": rolling_count(f"first_{n}", f"last_{n}", n) for n in spans
    }
    counts[f"nop_{max(spans)}"] = rolling_count("nop", "nop", max(spans))
    # Range frames cover whole days, so all rows for a day get the same counts.
    return (
        flagged_sales.withColumns(
            {**counts, "previous_day": lag("day").over(rm_window)}
        )
        .filter(~equal_null("day", "previous_day"))
        .select("rm_code", date_from_unix_date("day").alias("sale_date"), *counts)
    )


def pos_activity_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's new, retained, returned and lapsed agents by month."""
    return compute_activity_flow(scan_table(spark, data_dir, "policy_facts"))


def pos_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active agents and premium over time for each monthly cohort."""
    return compute_cohort_activity(scan_table(spark, data_dir, "policy_facts"))


def rolling_active_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manager's distinct active agents over the trailing 30 and 90 days."""
    return count_rolling_active_agents(scan_table(spark, data_dir, "policy_facts"))
