import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from coverledger.llm import language_id, reports, tallies
from coverledger.llm.language_id import fit_languages, identify_languages
from coverledger.sources.tables import scan_table
from tests.llm.corpora import documents

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (
        "The children were playing in the garden, and the weather was warming nicely today.",
        "en",
    ),
    ("Die Kinder spielten im Garten, und die Zeitung lag auf dem Küchentisch.", "de"),
    ("Дети играли в саду, и погода была тёплой.", "ru"),
    ("zzz zzz zzz", None),
    (None, "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(spark, EXAMPLES, LABELLED_SCHEMA), longest_gram=3, max_entries=12_000
    )


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[pos : pos + order] for pos in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_scores(word, languages, unseen_prob):
    for order in (0, 3, 2, 1):
        feature_counts = [
            Counter(
                feature
                for text, lang in EXAMPLES
                if lang == language
                for token in re.findall(r"\w+", text.lower())
                for feature in features(token, order)
            )
            for language in languages
        ]
        if known_features := [
            f
            for f in features(word, order)
            if any(f in counts for counts in feature_counts)
        ]:
            log_ratios = [
                [
                    math.log(counts[f] / counts.total() / unseen_prob)
                    for f in known_features
                    if f in counts
                ]
                for counts in feature_counts
            ]
            return [sum(ratios) / len(known_features) for ratios in log_ratios]
    return [0.0] * len(languages)


def test_ngram_backoff_scores_match_reference(model):
    words = ["the", "garten", "singing", "leitung", "играть", "qqqwq", "xü", "漢字"]
    assert model.languages == ("en", "de", "ru")
    for word, scores in zip(words, model.score_words(pa.array(words)), strict=True):
        assert list(scores) == pytest.approx(
            reference_scores(word, model.languages, 1e-4), rel=1e-5
        )


def test_language_id_edge_cases(spark, model):
    expected_by_text = {
        None: "und",
        "": "und",
        "12 + 34 … \u0301": "und",
        "THE WEATHER": "en",
        "Leitungen": "de",
        "играть": "ru",
        "漢字": "en",
        "the " * 100_000 + "die und " * 400_000: "de",
    }
    rows = sorted(
        identify_languages(
            documents(spark, list(enumerate(expected_by_text))), model
        ).collect()
    )
    assert [row.lang_pred for row in rows] == list(expected_by_text.values())
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert rows[3].score > 0.99 and rows[6].score == pytest.approx(1 / 3)


def test_predicts_undetermined_without_training_examples(spark):
    model = fit_languages(documents(spark, EXAMPLES[3:], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, [(1, "word")]), model).first()[2:] == (
        "und",
        0,
    )


def test_model_size_respects_max_entries(spark):
    rng = random.Random(4)
    rows = [("".join(rng.choices("abcdefgh ", k=5000)), f"l{n % 3}") for n in range(30)]
    model = fit_languages(documents(spark, rows, LABELLED_SCHEMA), max_entries=2000)
    assert 0 < sum(len(table.margins) for table in model.tables.values()) <= 2000


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    predictions_df = reports.document_languages(spark, data_dir)
    rows = (
        predictions_df.join(scan_table(spark, data_dir, "documents"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) >= 0.97


def test_count_words_emits_one_row_per_bucket():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdeéж ", k=20_000)) for _ in range(6)]
    batches = [pa.record_batch({"lang": ["xx"], "text": [text]}) for text in texts]
    [packed_batch] = language_id._count_words(4, iter(batches))
    assert packed_batch["bucket"].to_pylist() == [0, 1, 2, 3]
    word_counts = tallies.FrequencyCounts.of_packed_words(packed_batch)
    actual = sorted(zip(word_counts.items.to_pylist(), word_counts.counts, strict=True))
    assert actual == sorted(Counter(" ".join(texts).split()).items())


def test_model_is_independent_of_task_buffer_size(spark, model, monkeypatch):
    monkeypatch.setattr(tallies, "HELD_BYTES", 1)
    repeated_df = documents(spark, EXAMPLES * 3, LABELLED_SCHEMA).repartition(3)
    small_buffer_model = fit_languages(repeated_df, longest_gram=3, max_entries=12_000)
    assert small_buffer_model.languages == model.languages
    for order, table in model.tables.items():
        assert (
            small_buffer_model.tables[order].features.tolist()
            == table.features.tolist()
        )
        assert (
            small_buffer_model.tables[order].margins.tolist() == table.margins.tolist()
        )
