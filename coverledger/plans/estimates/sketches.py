"""Single-pass approximate aggregations that shuffle only Spark's mergeable sketches."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from coverledger.functions.policy_fields import validate_pincode
from coverledger.functions.segments import SEGMENTS, upper_segment
from coverledger.operators.filters import (
    filter_agent_sales_not_null,
    filter_not_null,
    filter_sales_not_null,
)
from coverledger.operators.schema import require_columns
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import new_scratch_path

# 2^14 registers or samples give distinct counts a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# A frequent item's count error is at most 3.5 * row count / _MAX_ITEMS_TRACKED.
_MAX_ITEMS_TRACKED = 10_000

_REGION_MONTH_KEYS = ("d_region", "month_period")


def build_agent_sketches(policies: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of agent codes (at most 8 KB) per region and booking month."""
    # Hash the codes first because the sketch ignores empty strings.
    agent_sketch = hll_sketch_agg(xxhash64("ref_pos_code"), _HLL_LG_CONFIG_K)
    return (
        filter_sales_not_null(policies, "ref_pos_code")
        .groupBy(*_REGION_MONTH_KEYS)
        .agg(count("*").alias("row_count"), agent_sketch.alias("agents"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate active agents per region-month, region, month and overall."""
    level = get(
        lit(["region_month", "region", "month", "total"]), grouping_id().cast("int")
    )
    return (
        sketches.cube(*_REGION_MONTH_KEYS)
        .agg(
            level.alias("rollup_level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("agents")).alias("active_pos"),
        )
        .select("rollup_level", *_REGION_MONTH_KEYS, "row_count", "active_pos")
    )


def publish_agent_sketches(policies: DataFrame, output_dir: str) -> JobResult:
    """Publish mergeable sketches of active agents for distinct counts in dashboards."""
    require_columns(policies, (*_REGION_MONTH_KEYS, "biz_type", "ref_pos_code"))
    with OutputFolder(policies.sparkSession, output_dir).publish() as version:
        sketches = version.write("sketches", build_agent_sketches(policies))
    summary = sketches.agg(count("*").alias("sketches"))
    return JobResult(version.path, roll_up_sketches(sketches), summary)


def estimate_premium_quantiles(
    policies: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate gross premium percentiles by segment and booking month."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("gross_premium", fractions, _QUANTILE_ACCURACY)
    premium_by_percentile = map_from_arrays(lit(list(percentiles)), quantiles)
    return (
        filter_sales_not_null(policies, "gross_premium")
        .groupBy(upper_segment().alias("segment"), "month_period")
        .agg(count("*").alias("row_count"), premium_by_percentile.alias("by_percent"))
        .select("*", explode("by_percent").alias("pct", "premium"))
        .select("segment", "month_period", "pct", "row_count", "premium")
    )


def find_frequent_pincodes(
    policies: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find valid postal codes whose share of a segment's rows exceeds ``min_support``.

    Counts are approximate, so the threshold is lowered by 10% to avoid false negatives. Some codes
    just below ``min_support`` may also be returned.
    """
    threshold = 0.9 * min_support
    k = math.ceil(1 / (0.8 * min_support))
    top_k = call_function(
        "approx_top_k", "pincode", lit(k), lit(max(_MAX_ITEMS_TRACKED, 40 * k))
    )
    segment_pincodes = policies.select(
        upper_segment().alias("segment"), validate_pincode("pincode").alias("pincode")
    )
    return (
        filter_not_null(segment_pincodes, "pincode")
        .groupBy("segment")
        .agg(count("*").alias("segment_rows"), top_k.alias("top"))
        .select("*", inline("top").alias("pincode", "estimated_rows"))
        .filter(col("estimated_rows") >= col("segment_rows") * threshold)
        .select("segment", "pincode", "segment_rows", "estimated_rows")
    )


def estimate_segment_overlap(
    policies: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Estimate the union and intersection counts of agents for each region and segment pair."""
    sketches = (
        filter_agent_sales_not_null(policies)
        .withColumn("segment", upper_segment())
        .filter(col("segment").isin(*segments))
        .groupBy("d_region")
        .agg(
            *(
                theta_sketch_agg(
                    when(col("segment") == name, col("ref_pos_code")), _HLL_LG_CONFIG_K
                ).alias(name)
                for name in segments
            )
        )
    )
    pairs = (
        struct(
            lit(first).alias("segment_a"),
            lit(second).alias("segment_b"),
            theta_sketch_estimate(theta_union(first, second, _HLL_LG_CONFIG_K)).alias(
                "pos_either"
            ),
            theta_sketch_estimate(theta_intersection(first, second)).alias("pos_both"),
        )
        for first, second in combinations(sorted(segments), 2)
    )
    return sketches.select("d_region", inline(array(*pairs))).withColumn(
        "pos_both", least("pos_both", "pos_either")
    )


def approx_active_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active agents across regions and months using only the stored sketches."""
    policies = scan_table(spark, data_dir, "policy_facts")
    return publish_agent_sketches(policies, new_scratch_path(spark, "sketches")).table


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate premium percentiles for each segment and month."""
    return estimate_premium_quantiles(scan_table(spark, data_dir, "policy_facts"))


def approx_frequent_pincodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's most frequent postal codes, with approximate counts."""
    return find_frequent_pincodes(scan_table(spark, data_dir, "policy_facts"))


def approx_pos_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many agents cross-sell each pair of segments, by region."""
    return estimate_segment_overlap(scan_table(spark, data_dir, "policy_facts"))
