"""Compute link counts and connected components without materializing the similar pairs.

Equivalent rows share a ``profile`` and are compared as a single ``node``, identified by their
minimum key. Each task emits one row per linked node rather than one row per link.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from coverledger.functions.columns import ColumnOrName
from coverledger.llm.rows import KeyedRows
from coverledger.operators.joins import join_lookup, join_on
from coverledger.storage import materialize

LINK_SUMMARY_SCHEMA = "node long, lowest long, n_links long"


class LinkAccumulator:
    """Tracks a link count and a union-find label for each node within a single task."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._copies = copies
        self._lowest = np.arange(len(self._nodes))
        self._links = np.zeros(len(self._nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at these indices. Each link must be added only once."""
        a, b = self._slots[left], self._slots[right]
        np.add.at(self._links, a, self._copies[right])
        np.add.at(self._links, b, self._copies[left])
        while (unmerged := self._lowest[a] != self._lowest[b]).any():
            a = self._lowest[a[unmerged]]
            b = self._lowest[b[unmerged]]
            np.minimum.at(self._lowest, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self._lowest[self._lowest]) != self._lowest).any():
                self._lowest = grandparents

    def table(self) -> pa.Table:
        """Return each linked ``node`` with its task-local root (``lowest``) and ``n_links``."""
        linked = np.flatnonzero(self._links)
        columns = [
            self._nodes[linked],
            self._nodes[self._lowest[linked]],
            self._links[linked],
        ]
        return pa.table(columns, names=["node", "lowest", "n_links"])


def label_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected ``component``.

    Edges point from a ``node`` to a ``lower`` one. Component roots are omitted from the result.
    In each iteration, a node's parent is its minimum neighbor. Edges to parents are redirected to
    the grandparent, and all other edges to the parents of their endpoints (Liu and Tarjan, 2019).
    The edge count never grows, and the number of iterations is logarithmic in the path length.
    """
    edges = edges.select("node", "lower")
    while True:
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        joined = join_on(edges, parents, ["node"], "inner")
        joined = join_on(
            joined, parents.toDF("lower", "lower_parent"), ["lower"], "left"
        )

        src = when(col("lower") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("lower_parent", "lower")
        has_changed = (src != col("node")) | (dst != col("lower"))
        updated_edges = materialize(
            joined.filter(src != dst)
            .select(greatest(src, dst), least(src, dst), has_changed)
            .toDF("node", "lower", "moved")
            .groupBy("node", "lower")
            .agg(F.max("moved").alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if not updated_edges.filter("moved").count():
            return edges.toDF("node", "component")


def merge_partial_components(summaries: DataFrame) -> DataFrame:
    """Merge task-local components into global ones using ``label_components``."""
    edges = summaries.filter(col("lowest") < col("node"))
    return label_components(edges.withColumnRenamed("lowest", "lower"))


def get_linked_rows(
    members: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return the ``key``, ``n_links`` and ``component`` of every row with at least one link.

    ``members`` maps each ``key`` to its ``profile``. ``nodes`` maps each profile to its ``node``
    and ``own_links``, the number of links from one row to the other rows with that profile.
    """
    summaries = materialize(summaries)
    node_attrs = nodes.select("node", "profile.*", col("own_links").alias("n_links"))
    for extra_attrs in (summaries.drop("lowest"), merge_partial_components(summaries)):
        node_attrs = node_attrs.unionByName(extra_attrs, allowMissingColumns=True)
    linked = (
        node_attrs.groupBy("node")
        .agg(
            struct(F.max("high").alias("high"), F.max("low").alias("low")).alias(
                "profile"
            ),
            F.sum("n_links").alias("n_links"),
            least("node", F.min("component")).alias("component"),
        )
        .filter(col("n_links") > 0)
    )
    rows = join_lookup(
        members.select("key", "profile"), materialize(linked), ["profile"], "inner"
    )
    return rows.select("key", "n_links", "component")


def add_group_columns(
    keyed: KeyedRows, linked: DataFrame, **extra_cols: ColumnOrName
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` using the output of ``get_linked_rows``."""
    is_singleton = isnull("component")
    return keyed.attach(
        keyed.with_id(linked, "component", "first_id"),
        **extra_cols,
        n_links=coalesce("n_links", lit(0)),
        component_id=when(is_singleton, col("row")[keyed.id_column]).otherwise(
            col("first_id")
        ),
        kept=is_singleton | (col("component") == col("key")),
    )
