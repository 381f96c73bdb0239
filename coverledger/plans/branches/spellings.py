"""Detection of name variants that make one branch appear as several."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, upper

from coverledger.functions.cells import stripped
from coverledger.operators.joins import join_lookup
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize


def audit_branch_names(
    policies: DataFrame, salary: DataFrame, targets: DataFrame
) -> DataFrame:
    """Map every branch name in the three tables to its most frequent variant.

    Names are variants if they differ only in case or in leading or trailing whitespace.
    """
    count_cols = ("policy_rows", "salary_rows", "target_rows")
    occurrences = (
        policies.select("d_branch", lit(count_cols[0]).alias("source"))
        .union(salary.select("cost_centre", lit(count_cols[1])))
        .union(targets.select("d_branch", lit(count_cols[2])))
    )
    name_counts = materialize(
        occurrences.groupBy("d_branch").agg(
            *(count_if(col("source") == name).alias(name) for name in count_cols),
            count("*").alias("all_rows"),
            upper(stripped("d_branch")).alias("folded"),
        )
    )
    most_frequent = F.min(struct(-col("all_rows"), "d_branch"))["d_branch"]
    variant_groups = name_counts.groupBy("folded").agg(
        count("*").alias("variants"), most_frequent.alias("preferred_name")
    )
    return join_lookup(name_counts, variant_groups, ["folded"]).drop(
        "all_rows", "folded"
    )


def branch_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each branch name in sales, payroll and targets to its preferred spelling."""
    tables = ("policy_facts", "salary_data", "branch_targets")
    return audit_branch_names(*(scan_table(spark, data_dir, name) for name in tables))
