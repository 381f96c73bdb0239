"""Estimate missing pay-outs, which otherwise overstate retention."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from coverledger.functions.cells import stripped
from coverledger.functions.money import null_to_zero, safe_divide
from coverledger.functions.policy_fields import is_personal_code
from coverledger.functions.segments import upper_segment
from coverledger.operators.filters import filter_not_null, filter_sales_not_null
from coverledger.operators.joins import join_lookup
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize

_PRODUCT_KEYS = ("channel", "segment")
# Prior weight, in rows, for shrinking product and agent rates toward the global rate.
_PRIOR_WEIGHT = 0.5
# Rates outside this range are data entry errors and are clipped to the nearest bound.
_PLAUSIBLE_RATE_RANGE = (0.0, 1.5)


def estimate_payouts(
    policies: DataFrame, known_before: date = date(2025, 10, 1)
) -> DataFrame:
    """Estimate the pay-out of each sale that has a pay-in but isn't a training row.

    Training rows have a pay-out and start before ``known_before``. The ratio of pay-out to pay-in
    is modelled as a global rate, plus an offset per sales channel and segment, plus an offset per
    agent. Groups unseen in training get a zero offset.
    """
    has_agent = is_personal_code("ref_pos_code")
    is_direct = ~has_agent & ~is_personal_code("rm_code")
    is_training = isnotnull("payout_amount") & (col("start_date_a") < known_before)
    sales = filter_sales_not_null(policies, "payin_amount").select(
        "load_id",
        "payin_amount",
        "payout_amount",
        when(is_direct, "direct").otherwise("agent").alias("channel"),
        upper_segment(stripped("segment")).alias("segment"),
        when(has_agent, col("ref_pos_code")).alias("agent"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )

    min_rate, max_rate = map(lit, _PLAUSIBLE_RATE_RANGE)
    rate = greatest(
        min_rate, least(max_rate, safe_divide("payout_amount", "payin_amount"))
    )
    rate_stats = materialize(
        sales.filter(col("is_training") & (col("payin_amount") != 0))
        .groupBy(*_PRODUCT_KEYS, "agent")
        .agg(count("*").alias("rows"), avg(rate).alias("rate"))
    )
    weighted_rate = F.sum(col("rate") * col("rows"))
    [global_rate] = rate_stats.agg(
        null_to_zero(safe_divide(weighted_rate, F.sum("rows")))
    ).first()

    rate_stats = rate_stats.withColumn("rate", col("rate") - global_rate)
    product_offsets = _fit_group_offsets(rate_stats, _PRODUCT_KEYS, "product_offset")
    rate_stats = join_lookup(
        filter_not_null(rate_stats, "agent"), product_offsets, _PRODUCT_KEYS
    )
    rate_stats = rate_stats.withColumn("rate", col("rate") - col("product_offset"))
    agent_offsets = _fit_group_offsets(rate_stats, ["agent"], "agent_offset")

    scoring_rows = join_lookup(
        sales.filter(~col("is_training")), product_offsets, _PRODUCT_KEYS
    )
    expected_rate = (
        global_rate + null_to_zero("product_offset") + null_to_zero("agent_offset")
    )
    return join_lookup(scoring_rows, agent_offsets, ["agent"]).select(
        "load_id",
        "payout_amount",
        (col("payin_amount") * greatest(expected_rate, min_rate) + 0.0).alias(
            "estimated_payout"
        ),
    )


def _fit_group_offsets(
    residuals: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    shrunk_mean = F.sum(col("rate") * col("rows")) / (F.sum("rows") + _PRIOR_WEIGHT)
    return materialize(residuals.groupBy(*keys).agg(shrunk_mean.alias(output_col)))


def payout_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay-outs for sales that lack one, and for the latest sales as a holdout set."""
    return estimate_payouts(scan_table(spark, data_dir, "policy_facts"))
