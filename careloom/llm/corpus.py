"""Helpers for reading corpus tables and selecting the document columns that all operators use.

Documents are keyed by ``doc_id``. Rows with a null id cannot be referenced, so cross-document
operators pass them through unchanged. Rows with the same id are repeated deliveries of one
document. Their texts may differ, so a text offset must also specify its ``revision``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from careloom.sources import files

TEXT_KEY = ["doc_id", "revision"]

_N_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``corpus_dir``."""
    return spark.read.parquet(files.join(corpus_dir, f"{table}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def revision_hash() -> Column:
    """Hash the text to distinguish rows with the same id but different content."""
    return xxhash64(text_or_empty()).alias("revision")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (nulls replaced by empty strings) and ``extra_cols``.

    Operators start from this projection so that other input columns cannot collide with their own.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_or_empty().alias("text"), *extra_cols)


def is_held_out() -> Column:
    """Flag documents in the fixed 20% holdout set, whose labels must not be used for training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _N_FOLDS
    return fold.eqNullSafe(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, keeping all document columns."""
    join_key = unique_column_name(docs, "unwanted_id")
    excluded_ids = excluded_docs.select(col("doc_id").alias(join_key))
    return docs.join(excluded_ids, col("doc_id") == col(join_key), "left_anti")
