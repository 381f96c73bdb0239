import random

import pytest

from coverledger.llm.decontamination import (
    SearchSettings,
    drop_contaminated,
    find_contamination,
    search_benchmark,
)
from coverledger.llm.positional_index import PositionalIndex
from tests.llm.corpora import documents, apply_random_edits, random_text

ITEM_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def brute_force_matches(words, items, window_size, slop):
    """Return the number of words covered by matching n-grams and the sorted matching item IDs."""
    covered_positions, matched_ids = set(), set()
    for item_id, text in items:
        item_words = text.split()
        for window in (
            item_words[pos : pos + window_size]
            for pos in range(max(len(item_words) - window_size + 1, 1))
        ):
            for start in (pos for pos, word in enumerate(words) if word == window[0]):
                candidates = iter(
                    enumerate(words[start : start + len(window) + slop], start)
                )
                positions = [
                    next(
                        (pos for pos, candidate in candidates if candidate == word),
                        None,
                    )
                    for word in window
                ]
                if positions[-1] is not None:
                    covered_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(str(item_id))
    return len(covered_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(4, slop=1, segment_bytes=2000, block_characters=400),
    ],
    ids=["usual", "small segments and blocks"],
)
def test_contamination_matches_brute_force(spark, settings):
    rng = random.Random(12)
    items = [(n, random_text(rng, rng.randint(3, 25), vocabulary=9)) for n in range(20)]
    quotes = [apply_random_edits(rng, rng.choice(items)[1], n % 3) for n in range(150)]
    texts = [
        f"{random_text(rng, rng.randint(0, 30), 9)} {quote} {random_text(rng, 5, 9)}"
        for quote in quotes
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    rows = find_contamination(
        docs_df, documents(spark, items, ITEM_SCHEMA), settings
    ).collect()
    assert any(row.n_near > row.n_hit for row in rows)
    for row in rows:
        words = row.text.split()
        window_size = settings.window_words
        assert (row.n_hit, row.item_ids) == brute_force_matches(
            words, items, window_size, 0
        )
        assert (
            row.n_near
            == brute_force_matches(words, items, window_size, settings.slop)[0]
        )
        assert (row.n_words, row.contaminated) == (len(words), row.n_hit > 0)


def test_decontamination_edge_cases(spark):
    items = [
        (9, TEN_WORDS),
        (10, TEN_WORDS),
        (10, TEN_WORDS),
        (None, "Été!"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (1, "So: ONE, two_three (four) five\nsix seven eight nine ten."),
        (2, "one two three four five"),
        (3, "six seven eight nine ten"),
        (4, "one two three four and then five six seven eight nine ten"),
        (5, "été l'Été"),
        (6, None),
        (7, ""),
        (None, "filler " * 700_000 + TEN_WORDS),
    ]
    docs_df = documents(spark, rows * 2, partitions=1)
    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    actual = find_contamination(docs_df, benchmark_df).drop("text").collect()
    actual.sort(key=lambda row: row.doc_id or 99)
    assert actual[::2] == actual[1::2]
    assert actual[0].matches == [(1, 11, "10", True), (1, 11, "9", True)]
    assert [row[2:] for row in actual[::2]] == [
        (11, 10, 10, ["10", "9"], True),
        (5, 0, 0, [], False),
        (5, 0, 0, [], False),
        (12, 0, 12, [], False),
        (3, 1, 1, [""], True),
        (0, 0, 0, [], False),
        (0, 0, 0, [], False),
        (700_010, 10, 10, ["10", "9"], True),
    ]
    clean_rows = drop_contaminated(
        documents(spark, rows[:-1], partitions=1), benchmark_df
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 3, 4, 6, 7]


def test_persisted_index_is_reusable_across_benchmarks(spark, output_dir):
    texts_df = documents(spark, [(7, f"zero {TEN_WORDS}")], "key int, text string")
    PositionalIndex.build(texts_df, output_dir)
    index = PositionalIndex.open(spark, output_dir)
    matches_df = search_benchmark(
        index, documents(spark, [(1, "two three")], ITEM_SCHEMA)
    )
    assert set(matches_df.collect()) == {(7, 2, 4, "1", True)}
    assert search_benchmark(index, documents(spark, [], ITEM_SCHEMA)).isEmpty()
    assert search_benchmark(index, documents(spark, [(1, None)], ITEM_SCHEMA)).isEmpty()
