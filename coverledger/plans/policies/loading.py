"""Load staged exports into the reporting table by append or upsert."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from coverledger.errors import InputError
from coverledger.functions.cells import is_missing
from coverledger.functions.money import row_retention
from coverledger.operators.dedup import dedup_keep_latest
from coverledger.operators.file_status import count_file_outcomes
from coverledger.operators.joins import join_lookup, join_on
from coverledger.operators.schema import require_columns
from coverledger.operators.sizing import use_all_cores
from coverledger.plans.policies import rules
from coverledger.plans.policies.exports import (
    STAGED_COLUMNS,
    filter_accepted_rows,
    filter_rejected_rows,
)
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

_MERGE_KEY = ["pk"]
# Sort order that determines the latest version of a policy. Seed rows have a null received_at,
# and nulls sort first, so any export takes precedence over them.
_RECENCY_ORDER = ["received_at", "source_id"]


def load_exports(
    exports: DataFrame, table_dir: str, load_date: date | None = None
) -> JobResult:
    """Append unprocessed export files to the reporting table.

    Rows from accepted files (``policies``), rows from rejected files (``quarantine``) and the file
    log (``files``) are published atomically, so an interrupted load is safe to retry: no file is
    lost or loaded twice. A corrected file must use a new path. ``load_id`` increases across loads
    and follows the staged ``row_id`` within a load.
    """
    pending = require_columns(exports, STAGED_COLUMNS)
    output = OutputFolder(exports.sparkSession, table_dir)
    max_load_id = 0
    if output.latest():
        max_load_id = output.read("policies").agg(F.max("load_id")).first()[0] or 0
        processed_files = output.read("files").select("source_file")
        pending = join_lookup(pending, processed_files, ["source_file"], "left_anti")

    row_id = (
        col("row_id") if "row_id" in exports.columns else monotonically_increasing_id()
    )
    with output.publish() as version:
        statuses = version.append(
            "files", rules.compute_control_totals(pending, "source_file")
        )
        accepted = use_all_cores(filter_accepted_rows(pending, statuses), "source_row")
        policies = rules.build_reporting_rows(accepted, load_date)
        policies = policies.withColumn("load_id", row_id + max_load_id + 1)
        # Reports filter on start date, so sorting the files lets them skip most pages.
        version.append("policies", policies.sortWithinPartitions("start_date_a"))
        version.append("quarantine", filter_rejected_rows(pending, statuses))
    return JobResult(
        version.path, output.read("policies"), count_file_outcomes(statuses)
    )


def seed_policy_table(policies: DataFrame, table_dir: str) -> JobResult:
    """Seed a new policy table with the most recently loaded row for each composite key."""
    require_columns(policies, ("load_id", "c_no", "inst_no", *rules.AMOUNT_COLUMNS))
    output = OutputFolder(policies.sparkSession, table_dir)
    if output.latest():
        raise InputError(f"{table_dir} already holds a policy table")

    keyed = (
        policies.filter(~is_missing("c_no"))
        .withColumnRenamed("load_id", "source_id")
        .withColumn("pk", rules.policy_key())
    )
    latest = dedup_keep_latest(keyed, _MERGE_KEY, ["source_id"]).withColumns(
        {
            "retention": row_retention(),
            "received_at": lit(None).cast("timestamp_ntz"),
            "outcome": lit("kept"),
        }
    )
    with output.publish() as version:
        version.upsert("policies", _MERGE_KEY, latest)
        version.write("seed_quarantine", _reject_missing_case_number(policies))
    return JobResult.counting_rows(version.path, output.read("policies"))


def merge_exports(
    exports: DataFrame, table_dir: str, load_date: date | None = None
) -> JobResult:
    """Upsert new and corrected exports into a seeded table, keeping the latest row per key.

    The merge is idempotent and writes only changed rows. ``outcome`` records whether a row was
    ``kept`` from the seed, ``updated`` or ``inserted``. ``quarantine`` holds the rows rejected by
    this merge.
    """
    require_columns(exports, ("row_id", "received_at", *STAGED_COLUMNS))
    output = OutputFolder(exports.sparkSession, table_dir)
    table_schema = output.read("policies").schema

    with output.publish() as version:
        statuses = version.write(
            "files", rules.compute_control_totals(exports, "source_file")
        )
        accepted, rejected = filter_accepted_rows(
            exports, statuses
        ), filter_rejected_rows(exports, statuses)
        rejected = rejected.withColumn("reason", lit("bad_amount_in_file"))
        version.write(
            "quarantine", rejected.unionByName(_reject_missing_case_number(accepted))
        )

        valid_rows = use_all_cores(accepted.filter(~is_missing("c_no")), "row_id")
        incoming = rules.build_reporting_rows(valid_rows, load_date)
        incoming = incoming.withColumnRenamed("row_id", "source_id").to(table_schema)
        candidates = materialize(
            dedup_keep_latest(incoming, _MERGE_KEY, _RECENCY_ORDER)
        )
        existing = version.previous_rows("policies", _MERGE_KEY, candidates)
        version.upsert(
            "policies", _MERGE_KEY, _select_upsert_rows(candidates, existing)
        )
    merged = output.read("policies")
    return JobResult(version.path, merged, count_file_outcomes(statuses))


def _reject_missing_case_number(df: DataFrame) -> DataFrame:
    return df.filter(is_missing("c_no")).withColumn("reason", lit("missing_c_no"))


def _select_upsert_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return candidates that have a new key or are newer than the existing row, with ``outcome``."""
    existing_state = existing.select(
        *_MERGE_KEY,
        struct(*_RECENCY_ORDER).alias("_recency"),
        col("outcome").alias("_outcome"),
    )
    was_seeded = col("_outcome").isin("kept", "updated")
    return (
        join_on(candidates, existing_state, _MERGE_KEY, "left")
        .filter(isnull("_recency") | (struct(*_RECENCY_ORDER) > col("_recency")))
        .withColumn("outcome", when(was_seeded, "updated").otherwise("inserted"))
        .drop("_recency", "_outcome")
    )


def policy_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files that pass validation into a new typed reporting table."""
    exports = scan_table(spark, data_dir, "policy_exports")
    result = load_exports(
        exports, new_scratch_path(spark, "policies"), rules.DEFAULT_LOAD_DATE
    )
    date_columns = ("start_date_a", "tp_expiry_date", "month_period")
    return result.table.select(
        "row_id",
        "pk",
        *rules.CODE_COLUMNS,
        *date_columns,
        "nop",
        *rules.AMOUNT_COLUMNS,
        "retention",
    )


def policy_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged exports into the policy table and return one row per composite key."""
    table_dir = new_scratch_path(spark, "policies")
    seed_policy_table(scan_table(spark, data_dir, "policy_facts"), table_dir)
    exports = scan_table(spark, data_dir, "policy_exports")
    result = merge_exports(exports, table_dir, rules.DEFAULT_LOAD_DATE)
    return result.table.select(
        "pk", "outcome", "source_id", "start_date_a", *rules.AMOUNT_COLUMNS
    )
