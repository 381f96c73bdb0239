"""All insults and threats in this file are synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverledger.llm import reports
from coverledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from coverledger.llm.toxicity_grammar import Symbol, compose_grammar, parts
from coverledger.sources.tables import scan_table
from tests.llm.corpora import documents

LABEL_SCHEMA = "doc_id long, toxic int"
GRAMMAR, PARTS = compose_grammar(), parts()


def score(spark, model, texts):
    rows = score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    return {row.text: row for row in rows}


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(documents(spark, []), documents(spark, [], LABEL_SCHEMA))


@given(st.lists(st.sampled_from(Symbol)))
def test_composed_grammar_matches_transducers_applied_sequentially(symbols):
    sequence = np.array(symbols, np.int8)
    weights = np.ones(len(symbols))
    composed = GRAMMAR.run(sequence)
    for transducer in PARTS:
        sequence, step_weights = transducer.run(sequence)
        weights *= step_weights
    assert list(composed[0]) == list(sequence) and composed[1] == pytest.approx(weights)


def test_line_end_resets_grammar_to_initial_state():
    assert not GRAMMAR.following[:, Symbol.LINE_END].any()


def test_score_depends_on_clause_context_not_keywords(spark, untrained):
    toxic = [
        "You are an idiot.",
        "I'll kill you",
        "Ich werde dich töten!",
        "No, you are a total moron",
        "That is not fair, but you are an idiot",
        'She said "hello". You are an idiot.',
    ]
    harmless = [
        "You are not an idiot.",
        "You aren't an idiot.",
        "He said you are an idiot.",
        'The note read "you are an idiot".',
        "I will never kill you.",
        "We will kill the process.",
        "I will kill. You may watch the log.",
        "",
        None,
    ]
    rows = score(spark, untrained, toxic + harmless)
    assert {text for text, row in rows.items() if row.score >= 0.5} == set(toxic)
    assert rows["I'll kill you"].clauses == [("i ll kill you", True, 3.0)]
    assert [clause.text for clause in rows[toxic[-1]].clauses] == ["you are an idiot"]
    assert (
        rows[None].score
        == rows[""].score
        == rows["We will kill the process."].score
        > 0
    )


def test_detects_clause_at_end_of_very_long_text(spark, untrained):
    text = "calm words " * 300_000 + ". I will hurt you"
    assert score(spark, untrained, [text])[text].clauses == [
        ("i will hurt you", True, 3.0)
    ]


def test_insults_are_learned_from_labels(spark):
    rng = random.Random(13)
    neutral = ["".join(rng.choices("abcdefg", k=4)) for _ in range(300)] + ["jerk"] * 5

    def make_text(is_toxic):
        insults = rng.choices(["grolp", "snarfle"], k=2 * is_toxic)
        return " ".join(rng.choices(neutral, k=40) + insults)

    rows = [(n, make_text(n % 8 == 0)) for n in range(400)]
    docs = documents(spark, [*rows, (400, None), (None, "x")])
    labels = [(n, int(n % 8 == 0)) for n in range(401)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(docs, documents(spark, labels, LABEL_SCHEMA))

    unseen = [(n, make_text(n < 20)) for n in range(60)] + [
        (60, "jerk chicken"),
        (60, None),
        (60, None),
    ]
    non_toxic_rows = drop_toxic(documents(spark, unseen), model).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [*range(20, 61), 60, 60]


def test_stems_generalise_and_duplicate_texts_count_once(spark):
    rng = random.Random(15)
    neutral = ["".join(rng.choices("abcdefg", k=4)) for _ in range(300)]
    texts = [" ".join(rng.choices(neutral, k=30)) for _ in range(300)]
    toxic = [f"{text} grolp{text[:3]}" for text in texts[:30]] + [
        "a copied teapot grolpish"
    ] * 20
    docs = documents(spark, list(enumerate(toxic + texts[30:])))
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic")
    )
    rows = score(spark, model, ["such grolpery", "a copied teapot"])
    assert rows["such grolpery"].score > 0.5 and rows["a copied teapot"].clauses == []


def test_single_class_labels_leave_model_untrained(spark, untrained):
    docs = documents(spark, [(n, "kind words") for n in range(9)])
    model = fit_toxicity(
        docs, documents(spark, [(n, 1) for n in range(9)], LABEL_SCHEMA)
    )
    assert model.coefficients == untrained.coefficients
    assert model.matcher.lexicon.words == untrained.matcher.lexicon.words


def test_held_out_recall_and_precision_meet_threshold(spark, large_data_dir):
    scores = reports.toxicity_scores(spark, large_data_dir).filter("held_out")
    rows = scores.join(scan_table(spark, large_data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
