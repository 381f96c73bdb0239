"""Mix sources to target weights using native Spark expressions.

Each source's documents are sorted in a seeded random order, then repeated or truncated to reach the
source's target. The sequence is split into blocks of equal length. A splitting tree decides how
many blocks each shard samples from each source, a permutation decides which, and every shard
randomizes its own document order. Planning uses only keys and sizes; texts are shuffled only once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from coverledger.errors import InputError
from coverledger.llm.expressions import integer_divide
from coverledger.llm.rows import KeyedRows
from coverledger.llm.splitting_tree import permute_position, split_quotas
from coverledger.operators.joins import join_lookup, join_on
from coverledger.operators.windows import (
    SlicedWindow,
    group_sum,
    row_number,
    running_sum,
)
from coverledger.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Size and shard layout settings for a mix."""

    budget: float = 1.0
    """The size of the mix, as a multiple of the corpus word count."""
    max_epochs: int = 3
    """The maximum number of times a document may be sampled."""
    block_words: int = 2048
    blocks_per_shard: int = 16_384
    """The maximum number of blocks in a shard, which bounds how much one task shuffles."""
    min_shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.max_epochs,
            self.block_words,
            self.blocks_per_shard,
            self.min_shards,
        )
        if self.budget < 0 or min(sizes) < 1:
            raise InputError(f"Not usable: {self}")


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a mix of sources."""

    keyed: KeyedRows
    sizes: DataFrame
    """For each ``key``: ``size``, ``source_size`` and ``target``, in words."""
    placements: DataFrame
    """For each sampled occurrence of a ``key``: ``epoch``, ``shard`` and ``position``."""

    def documents(self) -> DataFrame:
        """Return one row per sampled occurrence of a document, with its placement columns."""
        return self.keyed.attach(
            self.placements, "inner", epoch="epoch", shard="shard", position="position"
        )

    def repeated_rows(self) -> DataFrame:
        """Return the rows of ``documents`` with only the input columns."""
        return self.keyed.attach(self.placements, "inner")

    def usage(self) -> DataFrame:
        """Return each document with ``size``, ``source_size``, ``target`` and words ``taken``."""
        sample_counts = self.placements.groupBy("key").count()
        return self.keyed.attach(
            self.sizes.join(sample_counts, "key", "left"),
            size="size",
            source_size="source_size",
            target="target",
            taken=col("size") * coalesce("count", lit(0)),
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix in which each ``source`` contributes words in proportion to its ``weight``.

    Documents are never split, so a source misses its target by at most half a document. No document
    repeats until all others from its source have been sampled. The plan depends only on the rows
    and the settings, not on partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. A text that is null or has no words has size 0 and is
    never sampled; a long one is assigned entirely to the block containing its midpoint. Duplicate
    rows count separately.
    """
    keyed = KeyedRows.of(docs)
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        keyed.select("source", "text").select("key", "source", word_count.alias("size"))
    )

    sources = join_on(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    block_words = settings.block_words
    quotas = materialize(
        capped_targets(materialize(sources), settings.budget, settings.max_epochs)
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn(
            "quota", integer_divide(col("wanted") + block_words - 1, block_words)
        )
    )

    random_order = [xxhash64(lit(settings.seed), "key"), "key"]
    with_offsets = SlicedWindow(["source"], random_order).apply(
        doc_sizes, end=running_sum("size")
    )
    sizes = join_lookup(with_offsets, quotas, ["source"], keys_in=doc_sizes)

    # Force a sort-merge join: Spark would estimate this to be as small as quotas and broadcast it.
    block_shards = _assign_blocks_to_shards(quotas, settings).hint("merge")
    sampled = join_on(
        _explode_epochs(sizes, block_words), block_shards, ["source", "block"], "inner"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(settings.seed), "key", "epoch"), "key", "epoch"
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    return Mix(keyed, sizes, sampled.select("key", "epoch", "shard", position))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    ranked = SlicedWindow([], [isnull("source"), "source"]).apply(
        docs.select("source").distinct(), rank=row_number()
    )
    weight = lit(list(cycle))[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def capped_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its weighted share, capped at ``max_epochs * source_size``.

    Any excess over a cap is redistributed by weight. Sources hit their caps in order of capacity
    per unit weight. Each source gives a candidate rate: the remaining budget per unit weight if all
    earlier sources are capped. Redistribution converges at the highest of these rates.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    total_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    ordered = SlicedWindow([], [capacity / weight, "source"]).apply(
        sources.filter(weight > 0),
        supplied=running_sum(capacity),
        weighed=running_sum(weight),
        all_weights=group_sum(weight),
    )
    remaining_words = total_words - (col("supplied") - capacity)
    remaining_weight = col("all_weights") - col("weighed") + weight
    rate = ordered.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", when(weight > 0, least(capacity, weight * rate)).otherwise(0.0)
    )


def _explode_epochs(sizes: DataFrame, block_words: int) -> DataFrame:
    """Return one row per ``epoch`` in which a document's midpoint falls within the target."""
    midpoint = col("end") - col("size") + integer_divide("size", 2)
    last_epoch = integer_divide(col("wanted") - 1 - midpoint, col("source_size")).cast(
        "int"
    )
    block = integer_divide(col("epoch") * col("source_size") + midpoint, block_words)
    return (
        sizes.filter((col("size") > 0) & (midpoint < col("wanted")))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .select("key", "source", "epoch", block.alias("block"))
    )


def _assign_blocks_to_shards(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each ``source``."""
    num_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(
        settings.min_shards, math.ceil(num_blocks / settings.blocks_per_shard)
    )
    draw_indices = sequence("first_draw", col("first_draw") + col("draws") - 1)
    block = permute_position(
        col("draw"), col("quota"), xxhash64(lit(settings.seed), "source")
    )
    return (
        split_quotas(quotas, num_blocks, num_shards, settings.seed)
        .withColumn("draw", explode(draw_indices))
        .select("source", block.alias("block"), "shard")
    )
