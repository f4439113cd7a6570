"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Each batch subtracts the previous counts of the affected documents from the totals and adds their
new counts. Only the batch's texts are tokenized, and the totals are never recomputed from the
documents. Counts, totals and the batch number are committed atomically.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, struct, xxhash64

from careloom.llm.corpus import select_texts
from careloom.llm.tasks import map_texts, checkpoint_and_clean_shuffles
from careloom.llm.tokenizer import Tokenizer
from careloom.operators.joins import union_all
from careloom.schemas import LONG, TEXT, conform_to_schema, literal_table, schema_of
from careloom.sources.keyed_table import KeyedTable
from careloom.sources.warehouse import Warehouse

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_TOTALS, _FEED = "token_totals", "documents"
_TOTALS_SCHEMA = schema_of(
    **dict.fromkeys(GROUP_COLUMNS, TEXT), **dict.fromkeys(MEASURES, LONG)
)
_LEDGER_TABLE = KeyedTable("document_tokens", ["doc_id"])
_ENTRY_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "revision": pa.int64()}
    | dict.fromkeys(GROUP_COLUMNS, pa.string())
    | dict.fromkeys(MEASURES, pa.int64())
)


class TokenLedger:
    """Token counts stored in ``folder``, which defaults to a new folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._warehouse = Warehouse(spark, folder)

    def last_batch(self) -> int | None:
        """Return the number of the last committed batch, if any."""
        return self._warehouse.latest().stream_batches.get(_FEED)

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` for each non-empty group."""
        release = self._warehouse.latest()
        if _TOTALS not in release.tables:
            return literal_table(self._spark, [], _TOTALS_SCHEMA)
        return release.read(_TOTALS)

    def commit(
        self,
        batch: int,
        tokenizers: Sequence[Tokenizer],
        *,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes, and return whether it was new.

        Batch numbers must be consecutive; a gap raises an error. Replaying a committed batch is a
        no-op, and a failed batch leaves no partial changes.

        ``upserts`` holds new or updated documents and ``deletes`` has a ``doc_id`` column. Counts
        for other tokenizer versions are dropped if a document changed and kept otherwise. Null
        text is treated as empty, and a null source or language forms its own group. Rows are
        deduplicated by id, keeping the longest. Rows with a null id are each counted and cannot be
        updated or deleted. A delete takes precedence over an upsert in the same batch, and deleting
        an unknown id is a no-op.
        """
        draft = self._warehouse.draft()
        last_committed = draft.stream_batches.get(_FEED, batch - 1)
        if batch <= last_committed:
            return False
        if batch > last_committed + 1:
            raise ValueError(f"Batch {batch} cannot follow batch {last_committed}")

        empty_docs = literal_table(
            self._spark, [], schema_of(doc_id=LONG, text=TEXT, source=TEXT, lang=TEXT)
        )
        batch_counts = checkpoint_and_clean_shuffles(
            count_tokens(empty_docs if upserts is None else upserts, tokenizers)
        )
        deleted_ids = conform_to_schema(
            empty_docs if deletes is None else deletes, schema_of(doc_id=LONG)
        ).dropna()
        new_counts = checkpoint_and_clean_shuffles(
            _deduplicate_documents(batch_counts).join(
                deleted_ids, "doc_id", "left_anti"
            )
        )
        tombstones = conform_to_schema(
            deleted_ids.distinct(), new_counts.schema, fill_missing=True
        )

        old_counts = _LEDGER_TABLE.stored_for(draft, new_counts.unionByName(tombstones))
        old_counts = checkpoint_and_clean_shuffles(
            old_counts.dropna(subset="tokenizer")
        )
        unchanged_counts = old_counts.join(
            new_counts, ["doc_id", "revision"], "left_semi"
        )
        current_counts = new_counts.unionByName(
            unchanged_counts.join(new_counts, ["doc_id", "tokenizer"], "left_anti")
        )

        null_id_counts = batch_counts.filter(col("doc_id").isNull())
        terms = [
            (self.totals(), 1),
            (old_counts, -1),
            (current_counts, 1),
            (null_id_counts, 1),
        ]
        totals = (
            union_all(_apply_sign(df, sign) for df, sign in terms)
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
        )
        draft.overwrite(_TOTALS, totals.filter(col("n_docs") != 0))
        _LEDGER_TABLE.upsert(draft, current_counts.unionByName(tombstones))
        draft.stream_batches[_FEED] = batch
        draft.publish()
        return True


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return the group columns and measures for each input row and tokenizer version.

    ``revision`` is a hash of the text, source and language.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(
        {tokenizer.version: tokenizer for tokenizer in tokenizers}
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        tokenizers_by_version = broadcast_tokenizers.value
        metadata = batch.drop_columns("text").to_pydict()
        return {
            name: values * len(tokenizers_by_version)
            for name, values in metadata.items()
        } | {
            "tokenizer": [version for version in tokenizers_by_version for _ in texts],
            "n_tokens": [
                n
                for tokenizer in tokenizers_by_version.values()
                for n in tokenizer.count(texts)
            ],
        }

    group_cols = (col(name).cast("string").alias(name) for name in ("source", "lang"))
    texts = select_texts(docs, *group_cols).withColumns(
        {
            "revision": xxhash64("text", isnull("source"), "source", "lang"),
            "n_docs": lit(1),
            "n_bytes": octet_length("text"),
        }
    )
    return map_texts(texts, count_batch_tokens, _ENTRY_SCHEMA)


def _deduplicate_documents(counts: DataFrame) -> DataFrame:
    longest = F.max(
        struct("n_bytes", "revision", "source", "lang", "n_docs", "n_tokens")
    )
    deduplicated = (
        counts.dropna(subset="doc_id")
        .groupBy("doc_id", "tokenizer")
        .agg(longest.alias("of"))
    )
    return deduplicated.select("doc_id", "tokenizer", "of.*")


def _apply_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        *GROUP_COLUMNS, *((col(name) * sign).alias(name) for name in MEASURES)
    )
