"""Standard reports that run each operator with default settings on a full input table.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    transform,
)

from coverledger.llm.decontamination import find_contamination
from coverledger.llm.embedding_dedup import group_similar_vectors
from coverledger.llm.expressions import record
from coverledger.llm.jaccard_join import group_similar_texts
from coverledger.llm.language_id import fit_languages, identify_languages
from coverledger.llm.line_dedup import remove_repeated_runs
from coverledger.llm.mixing import Mix, cyclic_weights, mix_sources
from coverledger.llm.secret_scan import ENTROPY_KIND, SECRET_PATTERNS, scan_secrets
from coverledger.llm.sharding import assign_shards, shard_of
from coverledger.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from coverledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from coverledger.sources.tables import scan_table

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans.

    An assignment's span covers the whole match, from the variable name to the end of the value.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return scan_secrets(_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, plus removal counts."""
    n_runs = size("removed_runs").cast("long").alias("n_runs")
    return remove_repeated_runs(_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed", n_runs
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = _documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine threshold of 0.9."""
    return group_similar_vectors(scan_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``, with the matching rule."""
    rule_structs = (
        record(host=lit(h), path=lit(p), verdict=lit(v)) for h, p, v in URL_RULES
    )
    rules_df = spark.range(0, 1, 1, 1).select(inline(array(*rule_structs)))
    return classify_urls(scan_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix takes from each document, with its source's target."""
    return (
        build_default_mix(_documents(spark, data_dir))
        .usage()
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard if one is added."""
    content = coalesce(col("text"), lit("")).cast("binary")
    docs = _documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, SHARDS).withColumn(
        "grown_shard", shard_of("doc_id", SHARDS + 1)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard 0.75 on five-word shingles."""
    return group_similar_texts(_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, in words and matched items."""
    benchmark_df = scan_table(spark, data_dir, "benchmark")
    return find_contamination(_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    model = fit_default_toxicity_model(spark, data_dir)
    return score_toxicity(_documents(spark, data_dir), model).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def build_default_mix(docs: DataFrame) -> Mix:
    """Build a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def fit_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out 20% for testing."""
    train_labels_df = scan_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity(_documents(spark, data_dir), train_labels_df)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
