"""Builders for small test corpora and brute-force reference implementations."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that could collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "results",
    "found",
    "size",
    "count",
    "_slice",
    "_salt",
    "Score",
    "a.b",
)


def documents(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return spark.createDataFrame(rows, schema).coalesce(partitions)


def random_text(rng, num_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def shuffled(rows, seed=0):
    return random.Random(seed).sample(rows, len(rows))


def brute_force_components(values_by_id, are_linked):
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbours = {
        node_id: [
            other_id
            for other_id in values_by_id
            if other_id != node_id and are_linked(value, values_by_id[other_id])
        ]
        for node_id, value in values_by_id.items()
    }
    component_ids = {}
    for root_id in sorted(values_by_id):
        stack = [root_id]
        while stack:
            if (current_id := stack.pop()) not in component_ids:
                component_ids[current_id] = root_id
                stack += neighbours[current_id]
    return {
        node_id: (len(neighbours[node_id]), component_ids[node_id])
        for node_id in values_by_id
    }
