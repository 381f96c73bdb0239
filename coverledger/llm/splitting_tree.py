"""Randomly allocate each source's exact block quota to equal-sized shards, without UDFs.

Shuffling all blocks and splitting them into shards would give each half of the shards a
multivariate hypergeometric sample of the sources. The tree samples those counts directly by
recursively halving the shard range.

Within a node, blocks are ordered by source. The number of the first x blocks assigned to the left
child is found by bisection, with one hypergeometric sample per step, seeded by the node and the
step. Each source therefore computes its allocation independently, and the allocations still sum
exactly. No row depends on another, so this scales to any number of sources and shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from coverledger.llm.expressions import let, integer_divide, record
from coverledger.operators.sizing import shuffle_partitions
from coverledger.operators.windows import SlicedWindow, running_sum

# Tail cutoff in multiples of sqrt(n). By Hoeffding's bound, the mass beyond it is below 2 ** -57.
_ROOTS_FROM_MEAN = 4.5
_LEVELS_PER_STAGE = 4
_SWAPS = 48


def split_quotas(
    quotas: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split each ``source``'s block ``quota`` across shards. The quotas sum to ``total_blocks``.

    Returns ``source``, ``quota``, ``shard``, the number of ``draws`` the shard takes from the
    source, and the index of its ``first_draw``. A source's draws are numbered contiguously from 0
    across the shards. Shard sizes differ by at most one block.
    """
    cumulative_quotas = SlicedWindow([], ["source"]).apply(
        quotas.select("source", "quota").filter(col("quota") > 0),
        end=running_sum("quota"),
    )
    nodes = cumulative_quotas.withColumns(
        {
            "shard": lit(0).cast("long"),
            "end_shard": lit(num_shards).cast("long"),
            "start": col("end") - col("quota"),
            "first_draw": lit(0).cast("long"),
        }
    )
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(shuffle_partitions(nodes), "source", "shard")
        nodes = _split_nodes(nodes, total_blocks, num_shards, seed)
    draws = (col("end") - col("start")).alias("draws")
    return nodes.select(
        "source", "quota", col("shard").cast("int"), draws, "first_draw"
    )


def _split_nodes(
    nodes: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Split each source's ``start`` to ``end`` range in a node into its range in each child."""

    def shard_offset(shard: Column) -> Column:
        return shard * (total_blocks // num_shards) + least(
            shard, lit(total_blocks % num_shards)
        )

    start_shard = col("shard")
    end_shard = col("end_shard")
    mid_shard = integer_divide(start_shard + end_shard, 2)
    to_left = transform(
        array("start", "end"),
        lambda position: _count_sampled_before(
            position,
            size=shard_offset(end_shard) - shard_offset(start_shard),
            chosen=shard_offset(mid_shard) - shard_offset(start_shard),
            seed=xxhash64(lit(seed), start_shard, end_shard),
            steps=total_blocks.bit_length(),
        ),
    )
    start = col("to_left")[0]
    end = col("to_left")[1]
    children = array(
        record(
            shard=start_shard,
            end_shard=mid_shard,
            start=start,
            end=end,
            first_draw=col("first_draw"),
        ),
        record(
            shard=mid_shard,
            end_shard=end_shard,
            start=col("start") - start,
            end=col("end") - end,
            first_draw=col("first_draw") + end - start,
        ),
    )
    non_empty = F.filter(children, lambda child: child["end"] > child["start"])
    return nodes.withColumn("to_left", to_left).select(
        "source", "quota", inline(non_empty)
    )


def _count_sampled_before(
    position: Column, size: Column, chosen: Column, seed: Column, steps: int
) -> Column:
    """Count the indices below ``position`` in a random sample of ``chosen`` out of ``size``."""

    def bisect(interval: Column, _: Column) -> Column:
        start = interval["start"]
        half = integer_divide(interval["size"], 2)

        def descend(left_count: Column) -> Column:
            left = record(
                start=start, size=half, before=interval["before"], chosen=left_count
            )
            right = record(
                start=start + half,
                size=interval["size"] - half,
                before=interval["before"] + left_count,
                chosen=interval["chosen"] - left_count,
            )
            return when(position < start + half, left).otherwise(right)

        step_seed = xxhash64(seed, start, interval["size"])
        left_count = sample_hypergeometric(
            interval["size"], interval["chosen"], half, step_seed
        )
        return when(position == start, interval).otherwise(let(left_count, descend))

    zero = lit(0).cast("long")
    full_interval = record(start=zero, size=size, before=zero, chosen=chosen)
    final_interval = aggregate(sequence(lit(0), lit(steps)), full_interval, bisect)
    return when(position == size, chosen).otherwise(final_interval["before"])


def sample_hypergeometric(
    size: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    The population has ``size`` items, including ``successes`` successes. Uses weighted reservoir
    sampling over the outcomes: each weight is derived from the previous one, and an outcome
    replaces the current sample with probability equal to its share of the cumulative weight.
    """

    def sample(params: Column) -> Column:
        size = params["size"]
        successes = params["marked"]
        draws = params["drawn"]
        mean = draws.cast("double") * successes / size
        radius = _ROOTS_FROM_MEAN * sqrt(
            least(successes, draws, size - successes, size - draws)
        )
        lower_bound = greatest(lit(0), draws + successes - size, floor(mean - radius))
        upper_bound = least(successes, draws, ceil(mean + radius))

        def update_reservoir(acc: Column, outcome: Column) -> Column:
            weight = acc["odds"]
            total_weight = acc["seen"] + acc["odds"]
            uniform = (
                shiftrightunsigned(xxhash64(params["seed"], outcome), 11) / 2.0**53
            )
            factor = (successes - outcome) / (outcome + 1) * (draws - outcome)
            return record(
                pick=when(uniform * total_weight < weight, outcome).otherwise(
                    acc["pick"]
                ),
                odds=weight * factor / (size - successes - draws + outcome + 1),
                seen=total_weight,
            )

        initial = record(pick=lower_bound, odds=lit(1.0), seen=lit(0.0))
        return aggregate(sequence(lower_bound, upper_bound), initial, update_reservoir)[
            "pick"
        ]

    return let(record(size=size, marked=successes, drawn=draws, seed=seed), sample)


def permute_position(position: Column, size: Column, seed: Column) -> Column:
    """Map ``position`` through a seeded permutation of 0 to ``size`` - 1.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(index: Column, key: Column) -> Column:
        partner = pmod(pmod(key, size) - index, size)
        return when(xxhash64(key, greatest(index, partner)) < 0, partner).otherwise(
            index
        )

    round_keys = transform(sequence(lit(1), lit(_SWAPS)), lambda n: xxhash64(seed, n))
    return aggregate(round_keys, position.cast("long"), swap_or_not)
