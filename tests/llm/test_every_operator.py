"""Contract tests shared by all operators and pipeline stages."""

import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from coverledger.llm import reports, sql_spec
from coverledger.llm.decontamination import find_contamination
from coverledger.llm.embedding_dedup import group_similar_vectors
from coverledger.llm.jaccard_join import group_similar_texts
from coverledger.llm.language_id import fit_languages, identify_languages
from coverledger.llm.line_dedup import remove_repeated_runs
from coverledger.llm.secret_scan import scan_secrets
from coverledger.llm.sharding import assign_shards
from coverledger.llm.toxicity import fit_toxicity, score_toxicity
from coverledger.llm.url_filter import classify_urls
from tests.llm.corpora import CONFLICTING_COLUMNS, documents
from tests.support.comparison import assert_matches_sql, get_report_sql
from tests.support.plans import get_physical_plans

COMBINED_INPUT_SCHEMA = (
    "doc_id long, vec_id long, item_id long, text string, lang string, source string,"
    " toxic int, url string, host string, path string, verdict string, embedding array<float>"
)
DEFAULT_VALUES = (
    "Some words.",
    "en",
    "web",
    0,
    "http://a.org/",
    "a.org",
    "/",
    "block",
    [1.0, 2.0],
)

OPERATORS = {
    "secrets": scan_secrets,
    "lines": remove_repeated_runs,
    "languages": lambda df: identify_languages(df, fit_languages(df)),
    "vectors": group_similar_vectors,
    "urls": lambda df: classify_urls(df, rules=df),
    "mixing": lambda df: reports.build_default_mix(df).usage(),
    "sharding": lambda df: assign_shards(df, 4),
    "similar texts": group_similar_texts,
    "benchmarks": lambda df: find_contamination(df, benchmark=df),
    "toxicity": lambda df: score_toxicity(df, fit_toxicity(df, labels=df)),
}
OVERWRITTEN_COLUMNS = {
    "languages": {"Score"},
    "toxicity": {"Score"},
    "mixing": {"size"},
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_conflicting_columns_null_rows_and_empty_input(spark, name):
    input_df = documents(
        spark, [(1, 1, 1, *DEFAULT_VALUES), (None,) * 12], COMBINED_INPUT_SCHEMA
    )
    input_df = input_df.select(
        "*", *(lit(f"own {column}").alias(column) for column in CONFLICTING_COLUMNS)
    )

    result_df = OPERATORS[name](input_df)
    actual = [row.asDict() for row in result_df.collect()]
    assert {row["doc_id"] for row in actual} == {1, None} and len(actual) == 2
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    for column in set(CONFLICTING_COLUMNS) - OVERWRITTEN_COLUMNS.get(name, set()):
        assert [row[column] for row in actual] == [f"own {column}"] * 2

    empty_result_df = OPERATORS[name](input_df.where("doc_id = 0"))
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_conflicting_columns_and_handles_empty_input(
    spark, small_data_dir, name, stage
):
    input_df = documents(
        spark, [(1, "Some words.", "web")], "doc_id long, text string, source string"
    )
    input_df = input_df.select(
        "*", *(lit(column).alias(column) for column in CONFLICTING_COLUMNS)
    )
    added_columns = ["shard", "slot"] if name == "sharding" else []

    result_df = stage(spark, input_df, small_data_dir)
    assert result_df.columns == input_df.columns + added_columns
    assert result_df.drop(*added_columns).collect() == input_df.collect()
    assert stage(spark, input_df.where("doc_id = 0"), small_data_dir).collect() == []


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # These bytes are deliberately invalid UTF-8.
    invalid_text = lit(b"a \xff\xc3 b").cast("string")
    docs_df = spark.range(2).select("id", invalid_text).toDF("doc_id", "text")
    result_df = find_contamination(docs_df, docs_df.toDF("item_id", "text")).select(
        "n_words", "n_hit"
    )
    assert result_df.collect() == [(3, 3)] * 2


@pytest.mark.parametrize(
    "report",
    [
        reports.deduplicated_lines,
        reports.embedding_groups,
        reports.url_verdicts,
        reports.near_duplicate_groups,
    ],
)
def test_report_matches_reference_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), data_dir, get_report_sql(report))


def test_exact_benchmark_overlap_matches_reference_sql(spark, data_dir):
    overlap_df = reports.benchmark_overlap(spark, data_dir).drop("n_near")
    assert_matches_sql(overlap_df, data_dir, sql_spec.EXACT_BENCHMARK_OVERLAP)


def test_source_mix_sizes_match_reference_sql(spark, data_dir):
    sizes_df = reports.source_mix(spark, data_dir).drop("target", "taken")
    assert_matches_sql(sizes_df, data_dir, sql_spec.DOCUMENT_AND_SOURCE_SIZES)


@pytest.mark.parametrize(
    ("report", "is_row_by_row"),
    [
        (reports.secret_findings, True),
        (reports.url_verdicts, True),
        (reports.deduplicated_lines, False),
        (reports.source_mix, False),
        (reports.shard_manifest, False),
    ],
)
def test_native_report_plans_have_no_python_operators(
    spark, small_data_dir, report, is_row_by_row
):
    plans = get_physical_plans(lambda: report(spark, small_data_dir))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
    assert not (is_row_by_row and re.search("Join|Exchange", plans[-1]))
