import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from coverledger.errors import InputError
from coverledger.llm import reports
from coverledger.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    write_shards,
)
from tests.llm.corpora import documents, shuffled


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(9)
    shard_counts = [1, 2, 16, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = documents(spark, [(key,) for key in keys], "key long")
    hashed_df = keys_df.select("key", *(jump_hash(col("key"), n) for n in shard_counts))
    for key, *shards in hashed_df.collect():
        assert shards == [reference_jump_hash(key, n) for n in shard_counts]
    with pytest.raises(InputError):
        jump_hash(col("key"), 0)


def test_resharding_moves_only_a_proportional_share_to_new_shards(spark):
    moved = rows_to_move(spark.range(20_000).toDF("doc_id"), 16, 20).collect()
    assert {row.grown_shard for row in moved} == {16, 17, 18, 19}
    assert len(moved) == pytest.approx(20_000 * 4 / 20, rel=0.06)


@pytest.mark.parametrize("hot_rows", [0, 500], ids=["even keys", "hot keys"])
def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, set_conf, hot_rows
):
    rows = [(n, f"text {n}") for n in range(1000)] + [
        (5, None),
        (5, ""),
        (6, "x" * 500_000),
    ]
    rows += [(None, f"no id {n}") for n in range(hot_rows)] + [
        (7, "repeated")
    ] * hot_rows
    first = assign_shards(documents(spark, rows), 4).collect()
    assert_contiguous_slots(first)
    assert Counter(row[:2] for row in first) == Counter(rows)
    assert len({row[::2] for row in first}) == len({row.doc_id for row in first})

    set_conf("spark.sql.shuffle.partitions", "1")
    second = assign_shards(documents(spark, shuffled(rows), partitions=1), 4).collect()
    assert Counter(second) == Counter(first)


@pytest.mark.parametrize("hot_rows", [0, 1000], ids=["even keys", "hot keys"])
def test_duplicate_documents_are_spread_uniformly_within_a_shard(spark, hot_rows):
    rows = [(n, f"text {n}") for n in range(1000)] * 2 + [(None, "no id")] * hot_rows
    sharded_df = assign_shards(documents(spark, rows), 1).filter(isnotnull("doc_id"))
    spans = sharded_df.groupBy("doc_id").agg(F.max("slot") - F.min("slot")).collect()
    distances = [distance for _, distance in spans]
    assert distances.count(1) <= 5
    assert sum(distances) / len(distances) == pytest.approx(len(rows) / 3, rel=0.1)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, [(n, str(n)) for n in range(300)]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(sharded_df.filter(col("shard") == shard).count()))


def test_manifest_records_size_checksum_and_shard_per_document(spark, tmp_path):
    texts = [None, "", "é😀", *(f"text {n}" for n in range(400))]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(reports.shard_manifest(spark, str(tmp_path)).collect())
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    for row, text in zip(rows, texts, strict=True):
        content = (text or "").encode()
        assert row[1:4] == (len(content) + 1, zlib.crc32(content), "key")
        assert row.grown_shard in (row.shard, 16)
