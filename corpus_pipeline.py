"""Five-stage pipeline that turns raw documents into training shards.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve their input columns, regardless of name. See each operator for how it handles
null, empty and very long texts, null and duplicate IDs, and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from coverledger.llm.decontamination import drop_contaminated
from coverledger.llm.jaccard_join import drop_similar_texts
from coverledger.llm.reports import (
    SHARDS,
    build_default_mix,
    fit_default_toxicity_model,
)
from coverledger.llm.sharding import assign_shards, write_shards
from coverledger.llm.toxicity import drop_toxic
from coverledger.session import build_session
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labelled data. Empty texts are kept."""
    return drop_toxic(docs, fit_default_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each group of similar texts. Texts without words all stay."""
    return drop_similar_texts(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Empty texts are kept."""
    return drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, preserving its ID. Texts with no words are dropped."""
    return build_default_mix(docs).repeated_rows()


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document are shuffled within its shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared storage."""
    docs = scan_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to training shards."
    )
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument(
        "output", help="a new folder, which gets a subfolder for each shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
