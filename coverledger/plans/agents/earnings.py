"""Agent commission losses and premium concentration by branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, max_by, when

from coverledger.functions.money import safe_divide, total
from coverledger.operators import windows
from coverledger.operators.filters import filter_agent_sales_not_null
from coverledger.sources.tables import scan_table


def find_agents_with_losses(policies: DataFrame) -> DataFrame:
    """Find agents with a sale where pay-out exceeded pay-in, and identify each one's worst loss."""
    retention = col("payin_amount") - col("payout_amount")
    # Pre-aggregate by loss amount to break ties without a sort.
    by_loss = (
        filter_agent_sales_not_null(policies, "payin_amount", "payout_amount")
        .filter(col("gross_premium") > 0)
        .groupBy("ref_pos_code", when(retention < 0, -retention).alias("loss"))
        .agg(
            count("*").alias("rows"),
            F.sum(retention).alias("retention"),
            F.min("load_id").alias("load_id"),
        )
    )
    is_loss = isnotnull("loss")
    return (
        by_loss.groupBy("ref_pos_code")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_loss, col("rows"))).alias("loss_rows"),
            total(when(is_loss, -col("retention"))).alias("loss_amount"),
            total("retention").alias("net_retention"),
            max_by("load_id", "loss").alias("worst_load_id"),
        )
        .filter(col("loss_rows") > 0)
    )


def compute_premium_concentration(policies: DataFrame, percent: int = 80) -> DataFrame:
    """Find each branch's top agent and the fewest agents that cover ``percent`` of agent premium.

    Only agents with a positive total premium at the branch are included.
    """
    agents = (
        filter_agent_sales_not_null(policies, "d_branch")
        .groupBy("d_branch", "ref_pos_code")
        .agg(F.sum("gross_premium").alias("premium"))
        .filter(col("premium") > 0)
    )
    ranked = windows.SlicedWindow(
        ["d_branch"], [desc("premium"), "ref_pos_code"]
    ).apply(
        agents,
        so_far=windows.running_sum("premium"),
        in_all=windows.group_sum("premium"),
    )
    preceding_sum = col("so_far") - col("premium")
    return ranked.groupBy("d_branch").agg(
        count("*").alias("agents"),
        total("premium").alias("agent_premium"),
        F.min(when(preceding_sum == 0, col("ref_pos_code"))).alias("top_pos_code"),
        safe_divide(F.max("premium"), F.sum("premium")).alias("top_share"),
        count_if(preceding_sum * 100 < col("in_all") * percent).alias(
            f"agents_for_{percent}"
        ),
    )


def loss_making_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's losses on sales where commission paid exceeded commission received."""
    return find_agents_with_losses(scan_table(spark, data_dir, "policy_facts"))


def pos_premium_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each branch's premium is among its top agents."""
    return compute_premium_concentration(scan_table(spark, data_dir, "policy_facts"))
