"""Build a training mix: filter by quality, deduplicate, decontaminate, redact secrets, then mix.

Each stage takes the previous stage's output and the corpus directory for its auxiliary tables.
All stages except the last preserve their input columns, including any extra ones. Null text is
treated as an empty string, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from careloom import build_session
from careloom.llm.corpus import read_table
from careloom.llm.decontamination import drop_contaminated
from careloom.llm.mixing import compute_document_sizes, mix_sources
from careloom.llm.quality import keep_good_documents, train_quality_model
from careloom.llm.queries import production_rates, trusted_documents
from careloom.llm.secret_scan import redact_secrets
from careloom.llm.simhash import drop_near_duplicates
from careloom.llm.tasks import checkpoint_and_clean_shuffles


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if the trusted set is empty."""
    model, _ = train_quality_model(docs, trusted_documents(spark, sf_dir))
    return keep_good_documents(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering repeats in the ``copy`` column."""
    return mix_sources(docs, production_rates(compute_document_sizes(docs)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for a corpus directory, checkpointing each stage to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new Parquet folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus_dir).write.parquet(
        arguments.output_dir
    )
