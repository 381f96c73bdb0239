import random

import pytest

from coverledger.llm.components import label_components
from tests.llm.corpora import documents, brute_force_components, shuffled


@pytest.mark.parametrize(
    "shape", ["sorted chain", "shuffled chain", "random with a hub"]
)
def test_components_match_brute_force(spark, shape):
    rng, nodes = random.Random(6), list(range(300))
    if shape == "random with a hub":
        pairs = [rng.sample(nodes, 2) for _ in range(120)] + [
            (299, n) for n in range(200, 299)
        ]
    else:
        chain = nodes if shape == "sorted chain" else shuffled(nodes)
        pairs = zip(chain, chain[1:])
    edges = {(max(pair), min(pair)) for pair in pairs}
    expected = brute_force_components(
        dict(enumerate(nodes)), lambda *pair: (max(pair), min(pair)) in edges
    )

    actual = label_components(
        documents(spark, list(edges), "node long, lower long")
    ).collect()
    assert sorted(actual) == [
        (n, component_id)
        for n, (_, component_id) in expected.items()
        if n != component_id
    ]
