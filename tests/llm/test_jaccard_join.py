import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverledger.llm import jaccard_join
from coverledger.llm.divide_skip import merge_skip
from coverledger.llm.jaccard_join import drop_similar_texts, group_similar_texts
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    brute_force_components,
    random_text,
    shuffled,
)


def shingles(text, width):
    words = text.split()
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, 1))
        if words
    }


@given(
    st.lists(st.tuples(st.sets(st.integers(0, 30), min_size=1), st.integers(1, 4))),
    st.integers(1, 12),
)
def test_merge_skip_matches_brute_force_counts(posting_lists, threshold):
    postings, spans, doc_weights = [], [], Counter()
    for doc_ids, weight in posting_lists:
        spans.append((len(postings), len(postings) + len(doc_ids), weight))
        postings += sorted(doc_ids)
        doc_weights.update(dict.fromkeys(doc_ids, weight))
    expected = sorted(entry for entry in doc_weights.items() if entry[1] >= threshold)
    assert list(merge_skip(postings, spans, threshold)) == expected


@pytest.mark.parametrize(
    ("similarity", "width", "load"), [("3/4", 5, 1500), ("2/5", 2, 9000)]
)
def test_groups_match_brute_force(spark, as_on_a_cluster, similarity, width, load):
    rng = random.Random(10)
    shared_suffix = random_text(rng, 30)
    base_text = random_text(rng, 90)
    texts = [
        f"{random_text(rng, rng.randint(0, 12))} {shared_suffix}" for _ in range(80)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(200)]
    texts += [random_text(rng, rng.randint(1, 14), vocabulary=3) for _ in range(120)]
    for _ in range(25):
        revision = random_text(rng, rng.randint(20, 150))
        texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(8)]

    def are_similar(a, b):
        return bool(a) and len(a & b) >= threshold * len(a | b)

    threshold = Fraction(similarity)
    shingles_by_id = {
        doc_id: shingles(text, width) for doc_id, text in enumerate(texts)
    }
    expected = brute_force_components(shingles_by_id, are_similar)
    docs_df = documents(spark, shuffled(list(enumerate(texts))))
    rows = group_similar_texts(docs_df, float(threshold), width, load).collect()
    assert {row.doc_id: (row.n_links, row.component_id) for row in rows} == expected
    assert all(row.n_shingles == len(shingles(row.text, width)) for row in rows)
    deduplicated_rows = drop_similar_texts(
        docs_df, float(threshold), width, load // 3
    ).collect()
    assert {row.doc_id for row in deduplicated_rows} == {
        component_id for _, component_id in expected.values()
    }


def test_dedup_avoids_all_pairs_comparison_in_large_group(spark, monkeypatch):
    rng = random.Random(16)
    probe_counts = []
    original_search = jaccard_join._search
    base_text = random_text(rng, 100)
    docs_df = documents(
        spark, [(n, apply_random_edits(rng, base_text, 2)) for n in range(3000)]
    )

    def search_spy(sharded, probes_df, threshold):
        probe_counts.extend(len(row.nodes) for row in probes_df.collect())
        return original_search(sharded, probes_df, threshold)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    assert [
        row.doc_id for row in drop_similar_texts(docs_df, shard_load=2500).collect()
    ] == [0]
    # The group spans over 100 shards; without pruning, each text would probe all of them.
    assert sum(probe_counts) < 20 * 3000


def test_near_duplicate_edge_cases(spark):
    long_text = random_text(random.Random(11), 400_000, vocabulary=10**9)
    rows = [
        (1, "a b c d e f g"),
        (
            2,
            "A  b\tc\nd e f g h",
        ),  # Shares 3 of 4 shingles with doc 1, exactly at the threshold
        (3, "a b c d e f g h i"),  # Linked to doc 1 only transitively, via doc 2
        (4, "É short"),
        (5, "é short"),
        (6, "é\u00a0short"),
        (7, None),
        (8, " "),
        (9, " "),
        *((n, "twice") for n in (10, 10, None)),
        (11, long_text),
        (12, f"another start {long_text}"),
    ]
    docs_df = documents(spark, rows)
    actual = group_similar_texts(docs_df).drop("text").collect()
    assert sorted(actual, key=lambda row: (row.doc_id or 99, row.kept)) == [
        (1, 3, 1, 1, True),
        (2, 4, 2, 1, False),
        (3, 5, 1, 1, False),
        *((n, 1, 0, n, True) for n in (4, 5, 6)),
        *((n, 0, 0, n, True) for n in (7, 8, 9)),
        (10, 1, 2, 10, False),
        (10, 1, 2, 10, True),
        (11, 399_996, 1, 11, True),
        (12, 399_998, 1, 11, False),
        (None, 1, 2, 10, False),
    ]
    deduplicated_rows = drop_similar_texts(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [1, *range(4, 12)]
