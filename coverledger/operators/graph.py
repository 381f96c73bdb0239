"""Connected components and neighbour counts for graphs with very large hubs."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from coverledger.operators.joins import join_lookup
from coverledger.operators.sizing import fits_broadcast, shuffle_partitions
from coverledger.storage import materialize

# Groups up to this size are self-joined; larger groups are treated as hubs.
MAX_SMALL_GROUP_SIZE = 16
# Members of more hubs than this also use the self-join. Neither threshold affects the result.
HUB_COUNT_THRESHOLD = 32
# Approximate number of equivalence classes per block when comparing classes within a hub.
HUB_BLOCK_SIZE = 512


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``.

    The label is one of the component's nodes. Each iteration merges every node into the node with
    the lowest hash among itself and its neighbours. The hash is reseeded per iteration, so even a
    long chain shrinks by a constant fraction each time (randomised contraction; Bögeholz,
    Brand and Todor, 2020). Iterations therefore get progressively cheaper.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b").distinct())
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_merge_targets(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    # Compose the mappings in reverse order. Those small enough to broadcast are chained
    # without materializing intermediate results.
    chain: list[DataFrame] = []
    for mapping in reversed(mappings):
        chain.insert(0, mapping)
        if mapping is mappings[0] or not fits_broadcast(mapping):
            chain = [materialize(reduce(_propagate_labels, chain))]
    return chain[0]


def _propagate_labels(labels: DataFrame, later: DataFrame) -> DataFrame:
    joined = join_lookup(labels, later.toDF("component", "moved_to"), ["component"])
    return joined.select("node", coalesce("moved_to", "component").alias("component"))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        joined = join_lookup(
            joined,
            targets.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            "inner",
            keys_in=edges,
        )
    return (
        joined.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def count_neighbours(
    memberships: DataFrame,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
    max_hubs: int = HUB_COUNT_THRESHOLD,
    block_size: int = HUB_BLOCK_SIZE,
) -> DataFrame:
    """Return the exact number of other members that share a ``group`` with each ``member``.

    ``memberships`` must contain distinct, non-null pairs. Members of hubs (large groups) are
    counted without enumerating member pairs. Only two kinds of membership are joined to the rest
    of their group: those in small groups, which produce few pairs, and those of the rare
    high-degree members with too many hubs to collect into an array.
    """
    group_sizes = materialize(
        memberships.groupBy("group").agg(count("*").alias("size"))
    )
    sized_memberships = materialize(
        join_lookup(memberships, group_sizes, ["group"], "inner")
    )
    hub_memberships = sized_memberships.filter(col("size") > max_small_group_size)

    hub_rank = row_number().over(
        Window.partitionBy("member").orderBy(desc("size"), "group")
    )
    hub_lists = materialize(
        hub_memberships.withColumn("place", hub_rank)
        .filter(col("place") <= max_hubs + 1)
        .groupBy("member")
        .agg(sort_array(collect_list(struct("place", "group")))["group"].alias("hubs"))
    )
    low_degree_members = hub_lists.filter(size("hubs") <= max_hubs)
    high_degree_members = hub_lists.filter(size("hubs") > max_hubs).select("member")

    pairwise_memberships = sized_memberships.filter(
        col("size") <= max_small_group_size
    ).unionByName(
        join_lookup(hub_memberships, high_degree_members, ["member"], "left_semi")
    )
    partial_counts = _count_hub_neighbours(low_degree_members, block_size).unionByName(
        _count_pairwise_neighbours(
            sized_memberships, pairwise_memberships, low_degree_members
        )
    )
    # Subtract 1 because each member is counted as its own neighbour exactly once.
    return partial_counts.groupBy("member").agg(
        (F.sum("reached") - 1).alias("neighbours")
    )


def _count_hub_neighbours(hub_lists: DataFrame, block_size: int) -> DataFrame:
    """Count each hub neighbour once, in the largest hub the two members share.

    Within a hub, members with the same larger hubs are interchangeable and are aggregated into
    one equivalence class. The largest hub has a single class regardless of its size.
    """
    memberships = hub_lists.select(
        "member", "hubs", posexplode("hubs").alias("position", "hub")
    ).select("member", "hub", F.slice("hubs", 1, col("position")).alias("larger"))
    classes = materialize(
        memberships.groupBy("hub", "larger").agg(count("*").alias("members"))
    )
    neighbour_counts = materialize(
        pair_classes(classes, block_size)
        .filter(~arrays_overlap("larger", "other_larger"))
        .groupBy("hub", "larger")
        .agg(F.sum("members").alias("reached"))
    )
    return join_lookup(
        memberships, neighbour_counts, ["hub", "larger"], "inner"
    ).select("member", "reached")


def pair_classes(classes: DataFrame, block_size: int = HUB_BLOCK_SIZE) -> DataFrame:
    """Return all pairs of classes (``larger``, ``other_larger``) within each ``hub``.

    ``members`` is the size of the second class. A hub's classes are hashed into blocks, and each
    pair of blocks has its own join key, which distributes a large hub across many tasks.
    """
    block_counts = classes.groupBy("hub").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    with_block_counts = join_lookup(
        classes, materialize(block_counts), ["hub"], "inner"
    )
    block_id = pmod(xxhash64("larger"), col("blocks"))
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    join_keys = ["hub", "block", "other_block"]
    left = with_block_counts.select("hub", block_id, all_block_ids, "larger").toDF(
        *join_keys, "larger"
    )
    right = with_block_counts.select(
        "hub", all_block_ids, block_id, "larger", "members"
    )
    right = right.toDF(*join_keys, "other_larger", "members")
    # Each join key has few input rows but many output pairs, so AQE must not coalesce partitions.
    left, right = (
        side.repartition(shuffle_partitions(side), *join_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), join_keys)


def _count_pairwise_neighbours(
    memberships: DataFrame, pairwise_df: DataFrame, hub_lists: DataFrame
) -> DataFrame:
    """Count neighbours of ``pairwise_df`` in both directions, skipping pairs counted via a hub."""
    joined = join_lookup(
        memberships,
        pairwise_df.select("group", col("member").alias("b")),
        ["group"],
        "inner",
    )
    both_directions = array(array("member", "b"), array("b", "member"))
    pairs = materialize(
        joined.select(explode(both_directions).alias("pair"))
        .select(get("pair", 0).alias("member"), get("pair", 1).alias("other"))
        .distinct()
    )
    with_hubs = join_lookup(pairs, hub_lists, ["member"])
    with_hubs = join_lookup(
        with_hubs, hub_lists.toDF("other", "other_hubs"), ["other"], keys_in=pairs
    )
    has_shared_hub = coalesce(arrays_overlap("hubs", "other_hubs"), lit(False))
    return with_hubs.filter(~has_shared_hub).select("member", lit(1).alias("reached"))
