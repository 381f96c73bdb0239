import math

import numpy as np
import pytest

from coverledger.llm.embedding_dedup import (
    find_candidate_block_pairs,
    group_similar_vectors,
    rows_per_block,
)
from tests.llm.corpora import documents, brute_force_components, shuffled

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    ("dimensions", "noise", "min_cosine", "block_rows"),
    [(3, 1.0, 0.995, 20), (32, 0.3, 0.9, 700), (32, 0.3, 0.9, None)],
)
def test_groups_match_brute_force(
    spark, as_on_a_cluster, dimensions, noise, min_cosine, block_rows
):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(150, dimensions))
    vectors = centroids[rng.integers(150, size=1200)] + noise * rng.normal(
        size=(1200, dimensions)
    )
    vectors[::3] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    is_similar = (unit_vectors @ unit_vectors.T >= min_cosine).tolist()
    expected = brute_force_components(
        {n: n for n in range(1200)}, lambda a, b: is_similar[a][b]
    )

    vectors_df = documents(
        spark, shuffled(list(enumerate(vectors.tolist()))), VECTOR_SCHEMA
    )
    rows = group_similar_vectors(
        vectors_df, min_cosine, block_rows=block_rows
    ).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


@pytest.mark.parametrize("block_rows", [None, 2])
def test_vector_edge_cases(spark, block_rows):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),  # Cosine similarity to vector 1 is exactly 0.9
        (3, [1.0, 0.0]),
        (4, [1e300, 1e-300]),
        (5, None),
        (6, []),
        *((n, [0.0, 0.0]) for n in (7, 8)),
        *((n, [1.0, None]) for n in (9, 10)),
        *((n, [1.0, math.nan]) for n in (11, 12)),
        *((n, [math.inf, 0.0]) for n in (13, 14)),
        *((n, [-1.0]) for n in (15, 15, None)),
    ]
    grouped_df = group_similar_vectors(
        documents(spark, rows, VECTOR_SCHEMA), block_rows=block_rows
    )
    actual = grouped_df.drop("embedding").collect()
    assert sorted(actual, key=lambda row: (row.vec_id or 99, row.kept)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((n, 0, n, True) for n in range(5, 15)),
        (15, 2, 15, False),
        (15, 2, 15, True),
        (None, 2, 15, False),
    ]


def test_candidate_pairs_exclude_distant_blocks(spark):
    block_endpoints = [
        (block, [block + offset]) for block in range(300) for offset in (0.0, 0.9)
    ]
    blocks_df = documents(
        spark, block_endpoints, "block long, coordinates array<double>"
    )
    pairs = find_candidate_block_pairs(
        blocks_df, blocks=300, dimensions=1, epsilon=0.5
    ).collect()
    assert sorted(pairs) == [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]


def test_block_size_scales_with_row_count_up_to_memory_limit():
    assert [
        rows_per_block(row_count, 64, cores=8) for row_count in (0, 20_000, 100_000)
    ] == [
        512,
        5_000,
        25_000,
    ]
    for dimensions in (1, 64, 4096):
        assert (
            0
            < rows_per_block(10**10, dimensions, cores=8) * dimensions * 8
            <= 32 * 2**20
        )
    assert rows_per_block(10**10, 10**7, cores=8) == 1
