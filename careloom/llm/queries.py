"""Queries that run each operator on a corpus directory's full tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from careloom.llm import mixing
from careloom.llm.corpus import is_held_out, read_table
from careloom.llm.decontamination import find_benchmark_leaks
from careloom.llm.language import identify_languages, learn_language_profiles
from careloom.llm.paragraphs import remove_repeated_passages
from careloom.llm.quality import DEFAULT_QUALITY_THRESHOLD, train_quality_model
from careloom.llm.repeats import remove_repeated_strings
from careloom.llm.secret_rules import SHAPE_RULES
from careloom.llm.simhash import find_near_duplicate_groups
from careloom.llm.token_ledger import TokenLedger
from careloom.llm.tokenizer import Tokenizer
from careloom.llm.top_k import quantise, top_inner_products

SOURCE_WEIGHTS = (1, 2, 3)

# Brute-force DuckDB reference query for nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantised inner product."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        col("vec_id").alias("id"), quantise("embedding", 1024).alias("vector")
    )
    neighbours = top_inner_products(vectors.filter(col("id") % 100 == 0), vectors, k=10)
    return neighbours.withColumnRenamed("id", "vec_id")


def repeated_string_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    return remove_repeated_strings(
        read_table(spark, corpus_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        (length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_totals(
    spark: SparkSession,
    corpus_dir: str,
    *,
    ledger_dir: str | None = None,
    batch: int = 0,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Commit the documents to a token ledger as one batch, and return the ledger's totals."""
    ledger = TokenLedger(spark, ledger_dir)
    docs = read_table(spark, corpus_dir, "documents")
    ledger.commit(batch, [Tokenizer.from_file(vocabulary_file)], upserts=docs)
    return ledger.totals()


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = identify_languages(
        docs, learn_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 3.
    """
    docs = read_table(spark, corpus_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, radius=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    sizes = mixing.compute_document_sizes(read_table(spark, corpus_dir, "documents"))
    sampled_words = col("size") * col("copies")
    return mixing.plan_copies(sizes, production_rates(sizes)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag contaminated documents and count the benchmark items and words each one matches."""
    docs = read_table(spark, corpus_dir, "documents")
    leaks = find_benchmark_leaks(docs, read_table(spark, corpus_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        F.sum("n_matched").alias("n_matched_words"),
        count_if("reparameterised").alias("n_reparameterised"),
    )
    return (
        docs.select("doc_id").join(leak_stats, "doc_id", "left").fillna(False).fillna(0)
    )


def repeated_passage_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that also occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        "kept_in",
        "text",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on trusted and unlabelled documents."""
    docs = read_table(spark, corpus_dir, "documents")
    _, scores = train_quality_model(docs, trusted_documents(spark, corpus_dir))
    predicted = (
        (col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def trusted_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the held-out split."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")


def production_rates(sizes: DataFrame) -> DataFrame:
    """Return sampling rates for a corpus-sized mix, upsampling each source at most 3x."""
    weighted_sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(sizes), SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(
        weighted_sources, budget_share=1.0, max_repeats=3.0
    )
