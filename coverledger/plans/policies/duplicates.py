"""Find and remove duplicate loads in the reporting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, min_by, when

from coverledger.functions.cells import fill_blank
from coverledger.functions.money import TOTAL_TYPE, null_to_zero
from coverledger.functions.policy_fields import composite_key
from coverledger.operators.dedup import dedup_keep_first, duplicate_keys
from coverledger.operators.schema import require_columns
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import new_scratch_path

_LOAD_ORDER = ["entry_date_db", "load_id"]


def find_duplicate_keys(policies: DataFrame) -> DataFrame:
    """Return duplicate composite keys and the surplus premium from their extra rows.

    A collision occurs when different (case, instalment) pairs concatenate to the same key, such
    as (12, 3) and (1, 23). Any other duplicate is a reload.
    """
    # Pairs with the same key are distinct if and only if their case numbers differ in length.
    keyed = policies.withColumns(
        {"pk": composite_key("c_no", "inst_no"), "split_at": length(fill_blank("c_no"))}
    )
    distinct_pairs = count_distinct("split_at")
    surplus = null_to_zero(F.sum("gross_premium")) - null_to_zero(
        min_by("gross_premium", "load_id")
    )
    return duplicate_keys(
        keyed,
        ["pk"],
        distinct_pairs.alias("distinct_pairs"),
        (distinct_pairs > 1).alias("is_collision"),
        F.min("load_id").alias("first_load_id"),
        surplus.cast(TOTAL_TYPE).alias("surplus_premium"),
    )


def deduplicate_policies(policies: DataFrame) -> DataFrame:
    """Keep the first load of each case and instalment, with the original row count in ``copies``.

    Rows without a case number cannot be identified as duplicates, so all of them are kept.
    """
    fallback_key = when(fill_blank("c_no") == "", col("load_id"))
    deduplicated = dedup_keep_first(
        policies.withColumn("_own_key", fallback_key),
        ["c_no", "inst_no", "_own_key"],
        _LOAD_ORDER,
        count("*").alias("copies"),
    )
    return deduplicated.select(*policies.columns, "copies")


def remove_reloads(policies: DataFrame, output_dir: str) -> JobResult:
    """Write the deduplicated reporting table and count the removed rows."""
    require_columns(policies, ("c_no", "inst_no", *_LOAD_ORDER))
    with OutputFolder(policies.sparkSession, output_dir).publish() as version:
        deduplicated = version.write(
            "policies", deduplicate_policies(policies.drop("copies"))
        )
    summary = deduplicated.agg(
        count("*").alias("kept_rows"),
        null_to_zero(F.sum(col("copies") - 1)).alias("removed_rows"),
    )
    return JobResult(version.path, deduplicated, summary)


def policy_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy table's duplicate composite keys, classified as reloads or collisions."""
    return find_duplicate_keys(scan_table(spark, data_dir, "policy_facts"))


def policy_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the policy table, keeping the first load of each case and instalment."""
    policies = scan_table(spark, data_dir, "policy_facts")
    deduplicated = remove_reloads(
        policies, new_scratch_path(spark, "first-loads")
    ).table
    return deduplicated.select(
        "load_id", "c_no", "inst_no", "entry_date_db", "gross_premium", "copies"
    )
