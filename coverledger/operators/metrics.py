"""Aggregate expressions for the six sales metrics over policy rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from coverledger.functions.money import TOTAL_TYPE, null_to_zero, total

SALES_METRICS = ("active_pos", "nop", "gp", "pii", "po", "ret")


def active_pos() -> Column:
    """Return the exact count of distinct agent codes, including the direct sales code."""
    return count_distinct("ref_pos_code").alias("active_pos")


def policy_count() -> Column:
    """Count policies, defined as rows with a non-null ``nop``."""
    return count("nop").alias("nop")


def premium_totals() -> list[Column]:
    """Sum gross premium, pay-in and pay-out. A total is null if all its inputs are null."""
    return [
        total("gross_premium").alias("gp"),
        total("payin_amount").alias("pii"),
        total("payout_amount").alias("po"),
    ]


def group_retention() -> Column:
    """Return total pay-in minus total pay-out, including pay-ins on rows with a null pay-out."""
    return (
        (F.sum("payin_amount") - F.sum("payout_amount")).cast(TOTAL_TYPE).alias("ret")
    )


def sales_metrics() -> list[Column]:
    """Return all six aggregates, aliased as in ``SALES_METRICS``.

    Spark first aggregates by group and agent, so a large group is distributed across its agents,
    and a high-volume agent is partially aggregated before the shuffle.
    """
    return [active_pos(), policy_count(), *premium_totals(), group_retention()]


def metrics_of_agent_totals() -> list[Column]:
    """All six from a group's policy rows and one more row that already holds its ``active_pos``."""
    agent_count = null_to_zero(F.sum("active_pos")).alias("active_pos")
    return [agent_count, policy_count(), *premium_totals(), group_retention()]
