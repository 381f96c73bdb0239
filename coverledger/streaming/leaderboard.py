"""Incrementally maintain the branch ranking by weighted premium."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from coverledger.functions.money import sum_or_zero
from coverledger.functions.segments import SEGMENT_WEIGHTS, Weights, segment_weight
from coverledger.operators.filters import filter_sales_not_null
from coverledger.plans.branches.ranking import rank_branches
from coverledger.sinks.versions import JobResult, Version
from coverledger.storage import materialize, new_scratch_path
from coverledger.streaming.runner import replay_table, run_stream

# Load metadata: the only columns that differ between a reloaded row and the original.
_LOAD_COLUMNS = ("load_id", "entry_date_db")


def deduplicate_sales(
    policies: DataFrame, weights: Weights = SEGMENT_WEIGHTS
) -> DataFrame:
    """Return an update-mode stream of each batch's distinct sales, with ``is_new`` if first seen.

    ``dropDuplicates`` would shuffle all duplicates of a sale to one task, whereas an aggregation
    combines them map-side. A sale is new if it was first and last seen in the same micro-batch.
    The state store holds a SHA-256 hash of each sale rather than the full row.
    """
    sales = filter_sales_not_null(policies, "d_branch", "segment").drop(*_LOAD_COLUMNS)
    hashed_sales = sales.select(
        unhex(sha2(to_json(struct("*")), 256)).alias("sale"),
        "d_branch",
        (col("gross_premium") * segment_weight("segment", weights)).alias(
            "weighted_total"
        ),
        current_timestamp().alias("batch_time"),
    )
    return hashed_sales.groupBy("sale", "d_branch", "weighted_total").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


def track_leaderboard(
    policies: DataFrame,
    output_dir: str,
    weights: Weights = SEGMENT_WEIGHTS,
    interval: str | None = None,
) -> JobResult:
    """Publish the full branch ranking after each micro-batch, deduplicating reloaded rows."""
    sales = deduplicate_sales(policies, weights)
    output = run_stream(sales, output_dir, _write_batch, "update", interval)
    return JobResult.counting_rows(output.latest_path(), output.read("ranking"))


def _write_batch(version: Version, sales: DataFrame) -> None:
    partial_totals = sales.filter("is_new").select(
        "d_branch", lit(1).alias("sale_count"), "weighted_total"
    )
    if (previous_ranking := version.previous("ranking")) is not None:
        partial_totals = partial_totals.unionByName(
            previous_ranking.drop("branch_rank")
        )
    totals = partial_totals.groupBy("d_branch").agg(
        F.sum("sale_count").alias("sale_count"),
        sum_or_zero("weighted_total").alias("weighted_total"),
    )
    version.write("ranking", rank_branches(materialize(totals), []))


def stream_branch_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the policy table as a stream and return the branch ranking by weighted premium."""
    policies = replay_table(spark, data_dir, "policy_facts")
    return track_leaderboard(policies, new_scratch_path(spark, "leaderboard")).table
