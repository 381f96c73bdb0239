"""Networks of branches that share agents. Agent counts are not additive within a network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from coverledger.operators.filters import filter_agent_sales_not_null
from coverledger.operators.graph import connected_components, count_neighbours
from coverledger.operators.joins import join_lookup
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize


def find_branch_networks(policies: DataFrame, min_sales: int = 2) -> DataFrame:
    """Find each branch's network (connected component) and count its directly linked branches.

    An agent belongs to every branch where they have at least ``min_sales`` sales, and branches
    that share an agent are linked. The network ID is the minimum branch name in the component.
    """
    memberships = materialize(
        filter_agent_sales_not_null(policies)
        .filter(col("d_branch") != "")
        .groupBy("ref_pos_code", "d_branch")
        .count()
        .filter(col("count") >= min_sales)
        .drop("count")
    )
    # Link each agent's branches to one hub branch to avoid generating all pairwise edges.
    hubs = materialize(
        memberships.groupBy("ref_pos_code").agg(F.min("d_branch").alias("home"))
    )
    edges = join_lookup(memberships, hubs, ["ref_pos_code"], "inner").select(
        "d_branch", "home"
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "d_branch", "component"
    )

    degrees = count_neighbours(memberships.toDF("group", "member")).toDF(
        "d_branch", "linked_branches"
    )
    agent_counts = hubs.groupBy(col("home").alias("d_branch")).agg(
        count("*").alias("agents")
    )
    branches = materialize(
        components.join(degrees, "d_branch").join(agent_counts, "d_branch", "left")
    )
    networks = branches.groupBy("component").agg(
        F.min("d_branch").alias("network_id"),
        count("*").alias("network_branches"),
        F.sum("agents").alias("network_pos"),
    )
    return join_lookup(branches, networks, ["component"]).select(
        "d_branch", "network_id", "network_branches", "network_pos", "linked_branches"
    )


def branch_pos_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the networks of branches connected by shared agents."""
    return find_branch_networks(scan_table(spark, data_dir, "policy_facts"))
