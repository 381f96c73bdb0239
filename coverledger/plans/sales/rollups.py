"""Sales rollups by organisational hierarchy and by postal code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, get, isnotnull, lit, when

from coverledger.functions.cells import coerce_int, stripped
from coverledger.functions.money import total
from coverledger.functions.policy_fields import PINCODE_PATTERN, validate_pincode
from coverledger.functions.segments import upper_segment
from coverledger.operators.filters import filter_biz_type, filter_not_null
from coverledger.operators.metrics import (
    SALES_METRICS,
    active_pos,
    metrics_of_agent_totals,
    policy_count,
    premium_totals,
)
from coverledger.operators.sizing import partitions_for
from coverledger.sources.tables import scan_table

_HIERARCHY = ("d_region", "d_branch", "rm_code")
# A level's index is its depth: the number of hierarchy columns it groups by.
_LEVELS = ("company", "region", "branch", "rm")
_MANAGER_MONTH_KEYS = ("month_period", *_HIERARCHY)
_GROUP_KEYS = ("month_period", "depth", *_HIERARCHY)
# Counting distinct agents at four levels needs about 20x the policies' on-disk size.
_POLICY_BYTES_PER_TASK = 4 * 1024 * 1024


def roll_up_hierarchy(policies: DataFrame) -> DataFrame:
    """Compute the six monthly sales metrics at company, region, branch and manager level.

    Policy counts and amounts are additive, so they are aggregated map-side for every level. Only
    the distinct agent count needs agent-level rows, which are shuffled without the amount columns.
    """
    sales = filter_biz_type(policies)
    amounts = sales.select(
        *_MANAGER_MONTH_KEYS, "nop", "gross_premium", "payin_amount", "payout_amount"
    )
    level = get(lit(list(_LEVELS)), "depth").alias("rollup_level")
    return (
        _explode_hierarchy_levels(amounts, lit(list(range(len(_LEVELS)))))
        .unionByName(_count_agents_by_level(sales), allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(*metrics_of_agent_totals())
        .select("month_period", level, *_HIERARCHY, *SALES_METRICS)
    )


def _count_agents_by_level(sales: DataFrame) -> DataFrame:
    """Count distinct agents separately at each level, since one can sell for several managers.

    Rows are shuffled at region and manager level, then exploded to their parent levels. Shuffling
    one row for all four levels would cause skew: every manager of a company-wide agent would land
    in one task. Each task holds its agents in memory, so the partition count scales with the input.
    """
    agents = filter_not_null(sales, "ref_pos_code").select(
        *_MANAGER_MONTH_KEYS, "ref_pos_code"
    )
    exploded = _explode_hierarchy_levels(
        agents.distinct(), lit([_LEVELS.index("region"), _LEVELS.index("rm")])
    )
    num_partitions = partitions_for(sales, _POLICY_BYTES_PER_TASK)
    partitioned = exploded.repartition(
        num_partitions, "month_period", "d_branch", "ref_pos_code"
    )
    # Neither parent level changes d_branch. Leaving it untouched preserves the partitioning and
    # avoids another shuffle.
    all_levels = _explode_hierarchy_levels(
        partitioned, array("depth", col("depth") - 1), ("d_region", "rm_code")
    )
    return all_levels.groupBy(*_GROUP_KEYS).agg(active_pos())


def _explode_hierarchy_levels(
    df: DataFrame, depths: Column, columns: Sequence[str] = _HIERARCHY
) -> DataFrame:
    """Explode each row into one per ``depth``, setting the ``columns`` below that depth to null."""
    return df.withColumn("depth", explode(depths)).withColumns(
        {
            name: when(col("depth") > _HIERARCHY.index(name), col(name))
            for name in columns
        }
    )


def roll_up_by_pincode(
    policies: DataFrame, pattern: str = PINCODE_PATTERN
) -> DataFrame:
    """Aggregate row count, policy count and premium by segment and postal code.

    Invalid postal codes are grouped under null.
    """
    return _aggregate_by_pincode(
        policies.withColumn("segment", upper_segment()), "segment", pattern
    )


def roll_up_life_by_pincode(
    policies: DataFrame, pattern: str = PINCODE_PATTERN
) -> DataFrame:
    """Aggregate Life business by postal code for each of four reporting variants.

    A Life policy is paid in instalments over many years, so plain totals mix new business with
    payments on existing policies. A row can belong to more than one variant:

    ``all_business``
        every row, including endorsements and cancellations
    ``new_policies``
        first instalments of new business; a missing or unparseable number counts as the first
    ``later_instalments``
        subsequent instalments of new business
    ``renewals``
        renewals, at any instalment

    The segment filter ignores case and surrounding whitespace.
    """
    biz_type = col("biz_type")
    sale_variant = (
        when(biz_type == "R", "renewals")
        .when((biz_type == "N") & (coerce_int("inst_no") > 1), "later_instalments")
        .when(biz_type == "N", "new_policies")
    )
    life_variants = (
        policies.filter(upper_segment(stripped("segment")) == "LIFE")
        .withColumn("variant", explode(array(lit("all_business"), sale_variant)))
        .filter(isnotnull("variant"))
    )
    return _aggregate_by_pincode(life_variants, "variant", pattern)


def _aggregate_by_pincode(
    policies: DataFrame, group_col: str, pattern: str
) -> DataFrame:
    validated = policies.withColumn("pincode", validate_pincode("pincode", pattern))
    return validated.groupBy(group_col, "pincode").agg(
        isnotnull("pincode").alias("is_valid"),
        count("*").alias("row_count"),
        policy_count(),
        total("gross_premium").alias("gross_premium"),
    )


def sales_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales metrics at every hierarchy level, with exact distinct agent counts."""
    return roll_up_hierarchy(scan_table(spark, data_dir, "policy_facts"))


def pincode_premium_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy count and premium by segment and validated postal code."""
    return roll_up_by_pincode(scan_table(spark, data_dir, "policy_facts"))


def pincode_life_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Life business by postal code: new policies, later instalments, renewals and total."""
    return roll_up_life_by_pincode(scan_table(spark, data_dir, "policy_facts"))
