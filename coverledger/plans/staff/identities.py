"""Identity resolution for RM codes across staff transfers, rehires and code reassignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, split, when

from coverledger.functions.policy_fields import is_personal_code
from coverledger.operators.attributes import attribute_votes
from coverledger.operators.filters import filter_not_null
from coverledger.operators.graph import connected_components
from coverledger.operators.joins import join_lookup
from coverledger.sources.tables import scan_table


def build_master_records(policies: DataFrame) -> DataFrame:
    """Return each RM code's most frequent employee id, name, region and branch.

    Also includes its row count and the number of distinct employee ids, names and branches.
    """
    attributes = ("emp_id", "rm_name", "d_region", "d_branch")
    return attribute_votes(
        filter_not_null(policies, "rm_code"), "rm_code", attributes
    ).select(
        "rm_code",
        *attributes,
        "row_count",
        "emp_id_variants",
        col("rm_name_variants").alias("name_variants"),
        col("d_branch_variants").alias("branch_variants"),
    )


def resolve_identity_groups(policies: DataFrame, salary: DataFrame) -> DataFrame:
    """Group employee ids and RM codes into connected components linked by sales or payroll rows.

    ``group_id`` is the smallest employee id in the component.
    """
    id_pairs = policies.select("emp_id", "rm_code").union(
        salary.select("employee_code", "rm_code")
    )
    # Prefix each node with its type so an employee id and an identical RM code don't collide.
    edges = id_pairs.filter((col("emp_id") != "") & is_personal_code("rm_code")).select(
        concat(lit("employee:"), "emp_id").alias("a"),
        concat(lit("rm_code:"), "rm_code").alias("b"),
    )
    node_parts = split("node", ":", 2)
    members = connected_components(edges).select(
        "component", node_parts[0].alias("id_kind"), node_parts[1].alias("id_value")
    )
    is_employee = col("id_kind") == "employee"
    groups = members.groupBy("component").agg(
        F.min(when(is_employee, col("id_value"))).alias("group_id"),
        count_if(is_employee).alias("employee_ids"),
        count_if(~is_employee).alias("rm_codes"),
    )
    return join_lookup(members, groups, ["component"]).drop("component")


def rm_master_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per RM code, with distinct value counts that expose conflicts."""
    return build_master_records(scan_table(spark, data_dir, "policy_facts"))


def rm_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of employee ids and RM codes linked by rehires and code reassignments."""
    policies = scan_table(spark, data_dir, "policy_facts")
    return resolve_identity_groups(policies, scan_table(spark, data_dir, "salary_data"))
