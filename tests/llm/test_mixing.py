import math
import random
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, lit

from coverledger.llm.mixing import MixSettings, cyclic_weights, mix_sources
from coverledger.llm.splitting_tree import (
    sample_hypergeometric,
    permute_position,
    split_quotas,
)
from tests.llm.corpora import documents, random_text, shuffled

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SMALL_BLOCK_SETTINGS = MixSettings(block_words=40, blocks_per_shard=50, min_shards=2)


def reference_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        rate = remaining / sum(weights[source] for source in pending_sources)
        capped = {
            s: 3 * sizes[s] for s in pending_sources if weights[s] * rate > 3 * sizes[s]
        }
        targets |= capped or {
            source: weights[source] * rate for source in pending_sources
        }
        remaining -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    sources = ["B"] * 6 + ["a"] * 40 + ["hot"] * 400 + ["é"] * 150 + [None] * 100
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    return [*rows, (1000, None, "a"), (1001, " \t", "a"), (1002, "", "silent")]


@pytest.fixture(scope="module")
def mix(spark, corpus):
    docs = documents(spark, corpus, SOURCE_DOCUMENT_SCHEMA)
    return mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCK_SETTINGS)


def test_source_totals_are_within_half_a_document_of_redistributed_targets(mix, corpus):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in corpus:
        sizes[source] += len((text or "").split())
    for row in mix.usage().collect():
        by_source[row.source].append(row)

    weights = {"B": 5, "a": 2, "hot": 1, "silent": 5, "é": 2, None: 1}
    for source, target in reference_targets(sizes, weights).items():
        rows = by_source[source]
        assert all(row[-3:-1] == (sizes[source], pytest.approx(target)) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= 21
        epochs = {row.taken / row.size for row in rows if row.size}
        assert (
            epochs <= {0, 1, 2, 3}
            and max(epochs, default=0) - min(epochs, default=0) <= 1
        )
    assert {row.taken / row.size for row in by_source["B"]} == {3}


def test_shards_are_balanced_contiguous_and_independent_of_input_order(
    spark, mix, corpus
):
    columns = ("shard", "position", "doc_id", "epoch", "text")
    mixed_rows = sorted(mix.documents().select(*columns).collect())
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    shards = defaultdict(list)
    for row in mixed_rows:
        shards[row.shard].append(row)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in shards.values()
    ]
    assert list(shards) == list(range(8)) and max(word_counts) < 1.2 * min(word_counts)
    assert all(
        [row.position for row in rows] == list(range(len(rows)))
        for rows in shards.values()
    )

    docs = documents(spark, shuffled(corpus), SOURCE_DOCUMENT_SCHEMA, partitions=1)
    rerun_df = mix_sources(
        docs, cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCK_SETTINGS
    ).documents()
    assert sorted(rerun_df.select(*columns).collect()) == mixed_rows


def test_handles_duplicate_rows_long_texts_and_missing_weights(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 100_000, "x"),
        (2, "d", "unweighted"),
    ]
    weight_rows = [("x", 0.5), ("x", 0.5), ("absent", 9.0)]
    weights = documents(spark, weight_rows, "source string, weight double")
    mix = mix_sources(
        documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), weights, MixSettings(budget=10)
    )
    assert Counter(map(tuple, mix.repeated_rows().collect())) == {
        rows[0]: 6,
        rows[2]: 3,
    }


def test_split_quotas_allocates_exact_quotas_with_hypergeometric_variance(spark):
    quotas = {"a": 6000, "b": 2999, None: 1001, "c": 1, "d": 0}
    num_shards = 500
    quotas_df = documents(spark, list(quotas.items()), "source string, quota long")
    rows = split_quotas(quotas_df, 10_001, num_shards, seed=1).collect()

    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.draws
    assert sizes == {shard: 20 + (shard == 0) for shard in range(num_shards)}
    for source, quota in quotas.items():
        indices = [
            r.first_draw + n for r in rows if r.source == source for n in range(r.draws)
        ]
        assert sorted(indices) == list(range(quota))
    source_a_draws = [row.draws for row in rows if row.source == "a"]
    assert pvariance(source_a_draws) == pytest.approx(20 * 0.6 * 0.4, rel=0.2)


def test_samples_follow_hypergeometric_distribution(spark):
    def sample(population, successes, draws, num_samples):
        params = (lit(n).cast("long") for n in (population, successes, draws))
        samples_df = spark.range(num_samples).select(
            sample_hypergeometric(*params, col("id"))
        )
        return [row[0] for row in samples_df.collect()]

    counts = Counter(sample(20, 7, 15, num_samples=20_000))
    for k in range(8):
        expected = math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        assert counts[k] / 20_000 == pytest.approx(
            expected, abs=0.01 if expected else 0
        )

    large_population_samples = sample(10**10, 10**5, 5 * 10**9, num_samples=400)
    assert fmean(large_population_samples) == pytest.approx(50_000, abs=30)
    assert pvariance(large_population_samples) == pytest.approx(25_000, rel=0.25)


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_blocks_are_permuted(spark, size):
    positions_df = spark.range(size).select(
        permute_position(col("id"), lit(size), lit(3))
    )
    permuted = [row[0] for row in positions_df.collect()]
    assert sorted(permuted) == list(range(size))
    assert sum(old_pos == new_pos for old_pos, new_pos in enumerate(permuted)) < 10
