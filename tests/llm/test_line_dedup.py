import random
from itertools import pairwise

import pytest

from coverledger.llm.line_dedup import MinRunLength, remove_repeated_runs
from tests.llm.corpora import documents, shuffled


def brute_force_removals(texts, min_run_length):
    """Return the line indices to remove per text, comparing every run against all earlier runs."""
    seen_runs, removals = set(), []
    for text in texts:
        trimmed = ((n, line.strip(" \t\r")) for n, line in enumerate(text.split("\n")))
        lines, removed_indices = [(n, line) for n, line in trimmed if line], set()
        for start in range(len(lines)):
            for end in range(start, len(lines)):
                run = tuple(line for _, line in lines[start : end + 1])
                if (
                    len(run) >= min_run_length.lines
                    or sum(map(len, run)) >= min_run_length.characters
                ):
                    if run in seen_runs:
                        removed_indices.update(
                            range(lines[start][0], lines[end][0] + 1)
                        )
                    seen_runs.add(run)
        for (index, _), (next_index, _) in pairwise(lines):
            if {index, next_index} <= removed_indices:
                removed_indices.update(range(index, next_index))
        removals.append(removed_indices)
    return removals


@pytest.mark.parametrize(
    "least", [MinRunLength(3, 40), MinRunLength(5, 999), MinRunLength(1, 999)], ids=str
)
def test_winnowing_matches_brute_force(spark, as_on_a_cluster, least):
    rng = random.Random(3)
    lines = ["menu"] * 6 + [
        "",
        " ",
        "menu\r",
        "a",
        "b",
        "c",
        "d",
        "é" * 25,
        "m" * 39,
        "l" * 45,
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(150)]
    rows = remove_repeated_runs(
        documents(spark, shuffled(list(enumerate(texts)))), least
    ).collect()
    expected = brute_force_removals(texts, least)
    for row, text, removed_indices in zip(sorted(rows), texts, expected, strict=True):
        remaining_lines = (
            line for n, line in enumerate(text.split("\n")) if n not in removed_indices
        )
        assert row.text == "\n".join(remaining_lines)
        assert [n for run in row.removed_runs for n in range(*run)] == sorted(
            removed_indices
        )
        assert row.n_removed == len(removed_indices)


def test_line_dedup_edge_cases(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "own\na\n\nb\nc\nd\nown too"),
        (3, "a\nb\nonly two in a row"),
        (4, None),
        (5, ""),
        (6, "x\ny\nz"),
        (6, "x\ny\nz"),
        (7, long_text),
        (8, long_text + "\nend"),
        (None, "b\nc\nd"),
    ]
    actual = remove_repeated_runs(documents(spark, rows)).collect()
    assert sorted(actual, key=lambda row: (row.doc_id or 99, row.n_removed)) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "own\nown too", 7, 5, [(1, 6)]),
        (3, "a\nb\nonly two in a row", 3, 0, []),
        (4, None, 0, 0, []),
        (5, "", 0, 0, []),
        (6, "x\ny\nz", 3, 0, []),
        (6, "", 3, 3, [(0, 3)]),
        (7, long_text, 30_000, 0, []),
        (8, "end", 30_001, 30_000, [(0, 30_000)]),
        (None, "", 3, 3, [(0, 3)]),
    ]
