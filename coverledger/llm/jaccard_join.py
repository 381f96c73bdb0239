"""Group near-duplicate texts with an exact Jaccard similarity join on word shingles.

1. ``shingle_index`` finds the posting lists that each document shares with others. Documents with
   too little overlap are pruned, and documents with the same lists are collapsed into one node.
2. The remaining nodes are split into shards of bounded size, co-locating similar documents.
3. Prefix filtering: each document probes the shards that hold one of its rarest lists. A pair must
   share such a list to reach the threshold, so a widely quoted passage triggers no probes.
4. ``divide_skip`` finds the matches in each shard, and ``components`` merges them into groups.

Exact link counts require pairwise comparison of the distinct texts in a group. That work is spread
over tasks of bounded size, and the pairs are never shuffled. Deduplication needs no counts, so it
skips comparisons between texts already known to be in the same group.
"""

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    row_number,
    sort_array,
    when,
)

from coverledger.errors import InputError
from coverledger.llm.components import (
    LINK_SUMMARY_SCHEMA,
    merge_partial_components,
    get_linked_rows,
    add_group_columns,
)
from coverledger.llm.divide_skip import search_shard
from coverledger.llm.expressions import hash128, integer_divide, record, total
from coverledger.llm.rows import KeyedRows
from coverledger.llm.shingle_index import ShingleIndex
from coverledger.operators.joins import join_on
from coverledger.operators.sizing import shuffle_partitions
from coverledger.operators.windows import SlicedWindow, running_sum
from coverledger.storage import materialize

# Fixed per-document overhead, in postings, added to its list count when sizing shards.
_DOCUMENT_LOAD = 32
# A posting list that spans more shards than this belongs to a very large group.
_FIRST_HOSTS = 4
_NODE = ("node", "copies", "size", "lists")


def group_similar_texts(
    docs: DataFrame,
    min_jaccard: float = 0.75,
    shingle_words: int = 5,
    shard_load: int = 65_536,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_jaccard``.

    Adds ``n_shingles``; ``n_links``, the number of other rows linked directly; ``component_id``,
    the smallest id in the connected component; and ``kept``, true for each component's first row.
    ``shard_load`` bounds the postings that a task searches at once and doesn't affect the result.

    Words are split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by
    hash. A text shorter than ``shingle_words`` yields one shingle. A text that is null or has no
    words yields none and is never linked. Long texts are not truncated. Duplicate rows link like
    any other copies, and one of them is kept. Null ids sort last, and other columns pass through.
    """
    keyed = KeyedRows.of(docs)
    sizes, linked = _similarity_join(
        keyed, min_jaccard, shingle_words, shard_load, _find_all_links
    )
    return add_group_columns(
        keyed, sizes.join(linked, "key", "left"), n_shingles="size"
    )


def drop_similar_texts(
    docs: DataFrame,
    min_jaccard: float = 0.75,
    shingle_words: int = 5,
    shard_load: int = 65_536,
) -> DataFrame:
    """Return the rows that ``group_similar_texts`` keeps, with only the input columns."""
    keyed = KeyedRows.of(docs)
    _, linked = _similarity_join(
        keyed, min_jaccard, shingle_words, shard_load, _find_spanning_links
    )
    duplicate_keys = linked.filter(col("key") != col("component")).select("key")
    return keyed.attach(materialize(duplicate_keys), "left_anti")


def _similarity_join(
    keyed: KeyedRows,
    min_jaccard: float,
    shingle_words: int,
    shard_load: int,
    find_links: Callable[[DataFrame, Fraction, int], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count and the result of ``get_linked_rows``."""
    threshold = Fraction(min_jaccard).limit_denominator()
    if not 0 < threshold <= 1 or min(shingle_words, shard_load) < 1:
        raise InputError(
            "The similarity must be above 0 and at most 1, and the sizes positive"
        )
    index = ShingleIndex.of(keyed.select("text"), shingle_words)

    size = col("size")
    copies = col("copies")
    overlap = total(col("lists.weight"))
    members = materialize(
        index.shared.filter(_meets_threshold(overlap, threshold, size)).withColumn(
            "profile", hash128("size", "lists.id")
        )
    )
    copies_match = _meets_threshold(overlap, threshold, 2 * size - overlap)
    nodes = materialize(
        members.groupBy("profile", "size", "lists")
        .agg(F.min("key").alias("node"), count("*").alias("copies"))
        .withColumn("own_links", when(copies_match, copies - 1).otherwise(0))
        .withColumn("lists", F.filter("lists", lambda entry: entry["length"] > copies))
    )
    # List ids are min-hashes, so sorting by the smallest ones co-locates similar documents.
    sharded = _assign_shards(
        nodes.filter(_meets_threshold(overlap, threshold, size)).withColumn(
            "group", col("node")
        ),
        F.slice(sort_array("lists.id"), 1, 4),
        shard_load,
    )
    return index.sizes, get_linked_rows(
        members, nodes, find_links(sharded, threshold, shard_load)
    )


def _find_all_links(
    sharded: DataFrame, threshold: Fraction, shard_load: int
) -> DataFrame:
    """Summarize all links between nodes that differ in ``group``, counting each link once."""
    visits = _plan_shard_probes(
        sharded, _find_candidate_shards(sharded, threshold), threshold, shard_load
    )
    return _search(sharded, visits, threshold)


def _find_spanning_links(
    sharded: DataFrame, threshold: Fraction, shard_load: int
) -> DataFrame:
    """Summarize a subset of links that yields the same connected components as the full set.

    The first pass probes only a few shards per posting list. That covers every shard of a typical
    list and connects most of a very large group. Documents on lists that exceed the limit are then
    resharded by the groups found so far, and searched exhaustively for links between groups.
    """
    smallest_first = Window.partitionBy("list").orderBy("smallest", "host")
    candidate_shards = materialize(
        _find_candidate_shards(sharded, threshold)
        .withColumn("turn", row_number().over(smallest_first))
        .filter(col("turn") <= _FIRST_HOSTS + 1)
    )
    is_first_pass = col("turn") <= _FIRST_HOSTS
    visits = _plan_shard_probes(
        sharded, candidate_shards.filter(is_first_pass), threshold, shard_load
    )
    link_summaries = _search(sharded, visits, threshold)
    hot_lists = candidate_shards.filter(~is_first_pass).select("list")
    if not hot_lists.count():
        return link_summaries

    link_summaries = materialize(link_summaries)
    prefix_lists = sharded.select(
        "node", explode(_prefix_list_ids(threshold)).alias("list")
    )
    deferred_nodes = (
        join_on(prefix_lists, hot_lists, ["list"], "left_semi")
        .select("node")
        .distinct()
    )
    unresolved = (
        sharded.join(deferred_nodes, "node", "left_semi")
        .join(merge_partial_components(link_summaries), "node", "left")
        .withColumn("group", coalesce("component", "node"))
    )
    resharded = _assign_shards(unresolved, col("group"), shard_load)
    return link_summaries.union(_find_all_links(resharded, threshold, shard_load))


def _meets_threshold(overlap: Column, threshold: Fraction, size: Column) -> Column:
    return overlap * threshold.denominator >= size * threshold.numerator


def _assign_shards(nodes: DataFrame, sort_key: Column, shard_load: int) -> DataFrame:
    """Add ``load`` and ``shard``, keeping nodes with the same sort key adjacent."""
    load = F.size("lists") + _DOCUMENT_LOAD
    with_load = nodes.select(
        *_NODE, "group", load.alias("load"), sort_key.alias("likeness")
    )
    window = SlicedWindow([], ["likeness", "size", "node"])
    shard = integer_divide(col("filled") - 1, shard_load).alias("shard")
    with_running_load = window.apply(with_load, filled=running_sum("load"))
    return materialize(with_running_load.select(*_NODE, "group", "load", shard))


def _prefix_list_ids(threshold: Fraction) -> Column:
    """Return the ids of a document's shortest posting lists, for prefix filtering.

    The prefix ends once the remaining lists can no longer meet the threshold on their own.
    """

    def advance_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = _meets_threshold(acc["left"], threshold, col("size"))
        return record(
            left=acc["left"] - weight, count=acc["count"] + in_prefix.cast("int")
        )

    initial = record(left=total(col("lists.weight")), count=lit(0))
    return F.slice(
        "lists.id", 1, aggregate("lists.weight", initial, advance_prefix)["count"]
    )


def _single_group_or_null() -> Column:
    """Aggregate to the nodes' common ``group``, or null if their groups differ."""
    return when(F.min("group") == F.max("group"), F.min("group"))


def _find_candidate_shards(sharded: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the shards (``host``) that may contain a match for each posting ``list``.

    At threshold t, linked sets overlap in at least a fraction t of the larger and 2t / (1 + t) of
    the smaller. That much of each must remain at their rarest common list, which prunes most lists.
    """
    return (
        sharded.withColumn(
            "list", explode(_prefix_list_ids(2 * threshold / (1 + threshold)))
        )
        .groupBy("list", col("shard").alias("host"))
        .agg(
            F.min("size").alias("smallest"), _single_group_or_null().alias("host_group")
        )
    )


def _plan_shard_probes(
    sharded: DataFrame,
    candidate_shards: DataFrame,
    threshold: Fraction,
    shard_load: int,
) -> DataFrame:
    """Return the ``nodes`` that probe each shard (``host``), in bounded batches (``party``)."""
    probes = (
        sharded.withColumn("list", explode(_prefix_list_ids(threshold)))
        .groupBy("list", "shard")
        .agg(
            collect_list("node").alias("nodes"),
            F.max("load").alias("heaviest"),
            _single_group_or_null().alias("group"),
        )
    )
    may_cross_groups = coalesce(col("group") != col("host_group"), lit(True))

    load = least(
        F.size("nodes").cast("long") * col("heaviest"), col("heaviest") + shard_load
    )
    running_load = F.sum(load).over(Window.partitionBy("host").orderBy("shard"))
    return materialize(
        probes.join(candidate_shards, "list")
        .filter(may_cross_groups)
        .groupBy("host", "shard")
        .agg(
            array_distinct(flatten(collect_list("nodes"))).alias("nodes"),
            F.max("heaviest").alias("heaviest"),
        )
        .select(
            "host",
            integer_divide(running_load - load, shard_load).alias("party"),
            "nodes",
        )
    )


def _search(sharded: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Co-locate each probe batch with a copy of its target shard and summarize their links."""
    probe_nodes = (
        visits.select("host", "party", explode("nodes").alias("node"))
        .join(sharded, "node")
        .select("host", "party", *_NODE, lit(True).alias("visitor"))
    )
    indexed_nodes = (
        visits.select("host", "party")
        .distinct()
        .join(sharded.withColumnRenamed("shard", "host"), "host")
        .select("host", "party", *_NODE, lit(False).alias("visitor"))
    )

    def search_batch(batch: pa.Table) -> pa.Table:
        return search_shard(batch, threshold)

    return (
        probe_nodes.union(indexed_nodes)
        # Batches are small but compute-heavy, so AQE must not coalesce their partitions by size.
        .repartition(shuffle_partitions(sharded), "host", "party")
        .groupBy("host", "party")
        .applyInArrow(search_batch, LINK_SUMMARY_SCHEMA)
    )
