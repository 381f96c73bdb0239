"""Reproducible random sampling, stratified by branch, for manual reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from coverledger.functions.money import safe_divide
from coverledger.operators import windows
from coverledger.operators.joins import join_lookup
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize

# Candidate thresholds for pre-filtering each branch, as multiples of the sampling rate.
_OVERSAMPLING_FACTORS = (1.1, 2, 8)


def sample_branches(policies: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly one in ``one_in`` rows from each branch, rounded up.

    Rows are ranked by a hash of ``load_id`` and the seed, and the lowest are selected, so the
    sample is independent of partitioning and row order. A first pass finds a per-branch threshold
    guaranteed to retain enough rows, so only those candidates need to be sorted.
    """
    sample_key = xxhash64(lit(seed), "load_id") / 2.0**64 + 0.5
    rows = policies.select(
        "load_id", "d_branch", "gross_premium", sample_key.alias("lot")
    )

    sample_size = ceil(count("*") / one_in)
    thresholds = (
        when(count_if(col("lot") <= factor / one_in) >= sample_size, factor / one_in)
        for factor in _OVERSAMPLING_FACTORS
    )
    quotas = rows.groupBy("d_branch").agg(
        count("*").alias("branch_rows"),
        sample_size.alias("wanted"),
        coalesce(*thresholds, lit(1.0)).alias("cut_off"),
    )
    candidates = join_lookup(rows, materialize(quotas), ["d_branch"], "inner").filter(
        col("lot") <= col("cut_off")
    )
    ranked = windows.SlicedWindow(["d_branch"], ["lot", "load_id"]).apply(
        materialize(candidates), draw=windows.row_number()
    )
    return ranked.filter(col("draw") <= col("wanted")).select(
        "load_id",
        "d_branch",
        "gross_premium",
        "branch_rows",
        safe_divide("branch_rows", "wanted").alias("sample_weight"),
    )


def policy_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1% of each branch's policy rows, with weights that sum to the table's row count."""
    return sample_branches(scan_table(spark, data_dir, "policy_facts"))
