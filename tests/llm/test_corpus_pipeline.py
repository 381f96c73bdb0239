"""End-to-end corpus pipeline test. The insult and threat in this file are synthetic test data."""

import random
from collections import Counter

import corpus_pipeline
from coverledger.storage import materialize
from tests.llm.corpora import documents, apply_random_edits, random_text

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = random_text(rng, 30)
    texts = dict(enumerate(random_text(rng, 120) for _ in range(90)))
    texts |= {
        100: "You are a total idiot. I will hurt you.",
        101: texts[1],
        102: apply_random_edits(rng, texts[2], 1),
        103: f"{random_text(rng, 60)} {benchmark_text} {random_text(rng, 60)}",
        104: None,
        105: "",
        None: random_text(rng, 120),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[3]], CORPUS_SCHEMA)
    tables = {
        "documents": docs_df,
        "benchmark": documents(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
        "labels": documents(spark, [], "doc_id long, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.collect())

    expected_removals = {
        "toxicity": [100],
        "near_duplicates": [3, 101, 102],
        "decontamination": [103],
    }
    for name, stage in corpus_pipeline.STAGES[:3]:
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes and count_doc_ids(
            filtered_df
        ) + Counter(expected_removals[name]) == count_doc_ids(docs_df)
        docs_df = filtered_df

    sharded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sample_counts = Counter(row.doc_id for row in sharded_rows)
    assert (
        set(sample_counts) <= set(count_doc_ids(docs_df)) - {104, 105}
        and max(sample_counts.values()) == 2
    )
    assert Counter(row.source for row in sharded_rows) == {"a": 57, "b": 23, None: 11}
    assert all(row.text == texts[row.doc_id] for row in sharded_rows)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
