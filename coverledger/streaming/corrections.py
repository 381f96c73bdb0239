"""Incrementally maintain branch totals as corrections supersede earlier policy versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnull, lit, struct

from coverledger.functions.cells import is_missing, parse_amount, parse_date
from coverledger.functions.money import sum_or_zero
from coverledger.functions.periods import month_start
from coverledger.operators.dedup import dedup_keep_latest
from coverledger.operators.filters import filter_biz_type
from coverledger.operators.joins import join_on
from coverledger.plans.policies import rules
from coverledger.sinks.versions import JobResult, Version
from coverledger.storage import materialize, new_scratch_path
from coverledger.streaming.runner import replay_table, run_stream

_PRIMARY_KEY = ["pk"]
_RECENCY_COLUMNS = ["received_at", "row_id"]
_BRANCH_MONTH_KEY = ["d_branch", "month_start"]
_AMOUNT_COLUMNS = dict(
    zip(("gross_premium", "payin", "payout"), rules.AMOUNT_COLUMNS, strict=True)
)


def track_corrected_totals(
    exports: DataFrame, output_dir: str, interval: str | None = None
) -> JobResult:
    """Maintain each policy's latest version in ``current`` and monthly branch sums in ``totals``.

    Each micro-batch updates only the keys it contains. When a policy is superseded, the old amounts
    are retracted from the old branch and month, and the new amounts are added to the new ones.
    """
    policy_versions = exports.filter(
        ~is_missing("c_no") & ~rules.has_bad_amount()
    ).select(
        rules.policy_key().alias("pk"),
        *_RECENCY_COLUMNS,
        "biz_type",
        "d_branch",
        month_start(parse_date("start_date")).alias("month_start"),
        *(parse_amount(source).alias(name) for name, source in _AMOUNT_COLUMNS.items()),
    )
    output = run_stream(policy_versions, output_dir, _write_batch, interval=interval)
    totals = output.read("totals").filter(col("current_rows") > 0)
    return JobResult.counting_rows(output.latest_path(), totals)


def _write_batch(version: Version, batch: DataFrame) -> None:
    incoming_df = materialize(dedup_keep_latest(batch, _PRIMARY_KEY, _RECENCY_COLUMNS))
    existing_df = version.previous_rows("current", _PRIMARY_KEY, incoming_df)
    # The recency columns come first, so struct comparison orders records by recency.
    record_struct = struct(*incoming_df.drop(*_PRIMARY_KEY).columns)
    changes = materialize(
        join_on(
            incoming_df.select(*_PRIMARY_KEY, record_struct.alias("new")),
            existing_df.select(*_PRIMARY_KEY, record_struct.alias("old")),
            _PRIMARY_KEY,
            "left",
        ).filter(isnull("old") | (col("new") > col("old")))
    )
    version.upsert(
        "current",
        _PRIMARY_KEY,
        changes.select(*_PRIMARY_KEY, "new.*"),
        split_by=_PRIMARY_KEY,
    )

    signed_rows = explode(create_map(lit(1), "new", lit(-1), "old")).alias(
        "current_rows", "row"
    )
    deltas = filter_biz_type(
        changes.select(signed_rows).select("current_rows", "row.*")
    ).select(
        *_BRANCH_MONTH_KEY,
        "current_rows",
        *((col(name) * col("current_rows")).alias(name) for name in _AMOUNT_COLUMNS),
    )
    totals = (
        deltas.unionByName(version.previous_rows("totals", _BRANCH_MONTH_KEY, deltas))
        .groupBy(*_BRANCH_MONTH_KEY)
        .agg(
            F.sum("current_rows").alias("current_rows"),
            *(sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
    )
    version.upsert("totals", _BRANCH_MONTH_KEY, totals, split_by=["month_start"])


def stream_corrected_branch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exports and return monthly branch totals over each policy's latest version."""
    input_columns = (
        "c_no",
        "inst_no",
        "biz_type",
        "d_branch",
        "start_date",
        *rules.AMOUNT_COLUMNS,
        *_RECENCY_COLUMNS,
    )
    exports = replay_table(spark, data_dir, "policy_exports", *input_columns)
    return track_corrected_totals(exports, new_scratch_path(spark, "corrections")).table
