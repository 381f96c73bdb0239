"""Shard rows by jump consistent hashing (Lamping and Veach, 2014) in native Spark expressions.

A key's shard depends only on the key and the shard count. When shards are added, rows move only to
the new shards, and only as many as are needed to rebalance.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from coverledger.errors import InputError
from coverledger.llm.expressions import let, integer_divide, record
from coverledger.llm.rows import content_hash, number_rows, pack_rows, unpack_rows
from coverledger.llm.splitting_tree import permute_position
from coverledger.operators.sizing import shuffle_partitions
from coverledger.storage import materialize

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# Keys average ln(num_shards) jumps. With 2 ** 31 shards, one key in 10 ** 50 would exceed this.
_MAX_JUMPS = 128
_SLICES_PER_TASK = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the shard for a 64-bit key, matching other jump consistent hash implementations."""
    if not 0 < num_shards < 2**31:
        raise InputError(f"Not a usable number of shards: {num_shards}")

    def to_uint64(value: Column) -> Column:
        # Spark's long arithmetic doesn't wrap on overflow, so hold the full product in a decimal.
        return pmod(value, lit(Decimal(2**64))).cast("decimal(20,0)")

    def jump(acc: Column, _: Column) -> Column:
        def compute_next_jump(state: Column) -> Column:
            scale = lit(2.0**31) / (integer_divide(state, 2**33) + 1)
            return record(
                state=state, shard=acc["next"], next=floor((acc["next"] + 1) * scale)
            )

        next_state = to_uint64(acc["state"] * lit(Decimal(_MULTIPLIER)) + 1)
        return when(
            acc["next"] < num_shards, let(next_state, compute_next_jump)
        ).otherwise(acc)

    zero = lit(0).cast("long")
    initial_acc = record(
        state=to_uint64(key.cast("decimal(20,0)")), shard=zero, next=zero
    )
    iterations = sequence(lit(1), lit(min(num_shards, _MAX_JUMPS)))
    return aggregate(iterations, initial_acc, jump)["shard"].cast("int")


def shard_of(key: str, num_shards: int) -> Column:
    """Return the shard for a key column. Equal integers share a shard regardless of their type."""
    return jump_hash(xxhash64(col(key).cast("string")), num_shards)


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index in a deterministic shuffled order.

    To avoid numbering a whole shard in one task, a first pass over the keys counts the rows in
    slices of each shard, and each slice is then numbered from its own offset. If a hot key skews a
    slice, its rows are also range-partitioned, with the same result.

    Rows with equal keys, including nulls, share a shard. Row numbers are permuted within the shard
    so that readers don't see duplicates of a document consecutively. Text, whether null, empty or
    long, does not affect the shard, and all columns pass through.
    """
    num_partitions = shuffle_partitions(docs)
    slice_bits = (
        _SLICES_PER_TASK * num_partitions // max(num_shards, 1)
    ).bit_length() or 1
    sort_hash = xxhash64(lit("slot"), col(key).cast("string"))
    packed_df = pack_rows(
        docs,
        shard=shard_of(key, num_shards),
        shuffled=sort_hash,
        slice=shiftright(sort_hash, 64 - slice_bits),
    )
    order_by = [col("shuffled"), content_hash()]

    counts_df = materialize(packed_df.groupBy("shard", "slice").count())
    shard_window = Window.partitionBy("shard")
    offsets_df = counts_df.select(
        "shard",
        "slice",
        (F.sum("count").over(shard_window.orderBy("slice")) - col("count")).alias(
            "offset"
        ),
        F.sum("count").over(shard_window).alias("slots"),
    )
    # Safe to broadcast: at most 2 * (num_shards + _SLICES_PER_TASK * num_partitions) rows.
    joined_df = packed_df.join(broadcast(offsets_df), ["shard", "slice"], "left")

    max_slice_rows, total_rows = counts_df.agg(F.max("count"), F.sum("count")).first()
    if total_rows and max_slice_rows > total_rows / num_partitions:
        numbered_df = number_rows(joined_df, ["shard"], order_by, "number")
    else:
        index_in_slice = (
            row_number().over(Window.partitionBy("shard", "slice").orderBy(*order_by))
            - 1
        )
        numbered_df = joined_df.withColumn("number", col("offset") + index_in_slice)
    slot = permute_position(col("number"), col("slots"), seed=col("shard"))
    return unpack_rows(numbered_df, shard="shard", slot=slot)


def rows_to_move(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are added."""
    assignments_df = docs.withColumns(
        {
            "shard": shard_of(key, num_shards),
            "grown_shard": shard_of(key, new_num_shards),
        }
    )
    return assignments_df.filter(col("shard") != col("grown_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
