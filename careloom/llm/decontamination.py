"""Detect benchmark contamination, including items with substituted numbers, names and units.

Items and documents are converted to templates and their token windows are hash-joined. Matches at
the same relative offset form an alignment, which is kept only if its substitutions are consistent.
A size-capped Bloom filter removes nearly all document windows before the join.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    sequence,
    size,
)

from careloom.llm.corpus import (
    TEXT_KEY,
    revision_hash,
    text_or_empty,
    select_texts,
    exclude_documents,
)
from careloom.llm.tasks import map_texts, checkpoint_and_clean_shuffles
from careloom.llm.templates import WINDOW_SCHEMA, PlaceholderType, tokenize_views
from careloom.operators.joins import lookup

# The Bloom filter grows with the window count, up to 32 MB of 64-bit words. Beyond that cap, the
# only effect is that more false positives reach the join.
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (46, 52, 58)

_ITEM_WINDOW_SCHEMA = WINDOW_SCHEMA.insert(0, pa.field("item_id", pa.int64()))
_DOCUMENT_WINDOW_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in TEXT_KEY), *WINDOW_SCHEMA]
)


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 8,
    min_item_words: int = 5,
    leaked_words: int = 13,
    leaked_share: float = 0.8,
) -> DataFrame:
    """Scan full document texts and return one row per ``doc_id`` and leaked ``item_id``.

    An item is leaked if a document matches at least ``leaked_words`` of its words, or at least the
    fraction ``leaked_share`` of them. ``n_matched`` and ``item_words`` are the matched and total
    word counts. ``start`` and ``end`` give the character span enclosing the matches.
    ``reparameterised`` is true if any placeholder has a different value. A substituted value may
    have more or fewer words than the original, and counts as one word towards ``leaked_words``.

    Items shorter than a window must match in full. Items that are null or have fewer than
    ``min_item_words`` words are not distinctive and never match, nor do null or empty documents.
    Duplicate rows in either input produce a single result. Texts that share a ``doc_id`` are
    aligned separately and also produce a single result. If either table is empty, so is the output.
    """

    def extract_item_windows(batch: pa.RecordBatch) -> dict:
        allowed_widths = range(min(min_item_words, window_words), window_words + 1)
        batches = []
        for tokens, width in product(
            tokenize_views(batch["text"].to_pylist()), allowed_widths
        ):
            text_idx, windows = tokens.windows(width, lambda keys: np.arange(len(keys)))
            matches_width = (
                np.minimum(windows["n_tokens"].to_numpy(), window_words) == width
            )
            windows = windows.add_column(0, "item_id", batch["item_id"].take(text_idx))
            batches.append(windows.filter(matches_width))
        return _concat_to_columns(batches)

    item_texts = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    )
    item_windows = checkpoint_and_clean_shuffles(
        map_texts(item_texts.distinct(), extract_item_windows, _ITEM_WINDOW_SCHEMA)
    )
    widths = item_windows.agg(collect_set(size("slots"))).first()[0] or [window_words]
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_windows))

    def extract_doc_windows(batch: pa.RecordBatch) -> dict:
        batches = []
        for tokens, width in product(tokenize_views(batch["text"].to_pylist()), widths):
            text_idx, windows = tokens.windows(
                width, lambda keys: _probe_bloom_filter(bloom.value, keys)
            )
            windows = windows.add_column(
                0, "revision", batch["revision"].take(text_idx)
            )
            batches.append(
                windows.add_column(0, "doc_id", batch["doc_id"].take(text_idx))
            )
        return _concat_to_columns(batches)

    candidates = map_texts(
        select_texts(docs, revision_hash()),
        extract_doc_windows,
        _DOCUMENT_WINDOW_SCHEMA,
    )
    alignments = _align_windows(candidates, item_windows)
    leaks = alignments.groupBy("doc_id", "item_id", "item_words").agg(
        size(_collect_union("matched")).alias("n_matched"),
        size(_collect_union("tokens")).alias("n_tokens"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("reparameterised").alias("reparameterised"),
    )
    meets_share_threshold = col("n_matched") >= col("item_words") * leaked_share
    return leaks.filter(meets_share_threshold | (col("n_tokens") >= leaked_words)).drop(
        "n_tokens"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents whose id is flagged by :func:`find_benchmark_leaks`, keeping all columns."""
    leaks = find_benchmark_leaks(docs, benchmark, **options)
    return exclude_documents(
        docs, checkpoint_and_clean_shuffles(leaks.select("doc_id").distinct())
    )


def _align_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return consistent alignments, with the item's matched word positions in ``matched``.

    ``tokens`` holds the subset of those positions that start a token. An alignment has at most two
    windows per item word, which bounds the size of the collected arrays.
    """
    item_lookup = item_windows.select(
        "key",
        "item_id",
        col("position").alias("item_position"),
        col("n_words").alias("item_words"),
        col("values").alias("item_values"),
        col("first_words").alias("tokens"),
        sequence(col("first_words")[0], "last_word").alias("matched"),
    )
    offset = (col("position") - col("item_position")).alias("shift")
    substitutions = F.filter(
        arrays_zip("slots", "item_values", "values"),
        lambda sub: ~sub["slots"].isin(
            PlaceholderType.NONE.value, PlaceholderType.PRONOUN.value
        ),
    )
    alignments = (
        lookup(doc_windows, item_lookup, "key")
        .groupBy(*TEXT_KEY, "item_id", "item_words", "view", offset)
        .agg(
            _collect_union("matched").alias("matched"),
            _collect_union("tokens").alias("tokens"),
            _collect_union(substitutions).alias("fillings"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    has_changed_value = exists(
        "fillings", lambda sub: sub["item_values"] != sub["values"]
    )
    consistent_alignments = alignments.filter(_is_consistent(col("fillings")))
    return consistent_alignments.withColumn("reparameterised", has_changed_value)


def _is_consistent(substitutions: Column) -> Column:
    """Check that each item value has one replacement and that no two names share a replacement."""

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    names = F.filter(
        substitutions, lambda sub: sub["slots"] == PlaceholderType.NAME.value
    )
    return all_distinct(substitutions["item_values"]) & all_distinct(names["values"])


def _collect_union(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _concat_to_columns(batches: list[pa.RecordBatch]) -> dict:
    combined = pa.concat_batches(batches)
    return dict(zip(combined.schema.names, combined.columns, strict=True))


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter over the window keys.

    A key's low bits select a 64-bit word, and its high bits select three bits to set in that word.
    """
    n_words = min(1 << (8 * windows.count()).bit_length(), _MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    word_idx = col("key").bitwiseAND(n_words - 1).alias("word")
    word_masks = (
        windows.groupBy(word_idx).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    words = bloom.take(keys.view(np.int64) & len(bloom) - 1)
    candidates = np.flatnonzero(words)
    for shift in _FILTER_SHIFTS:
        candidates = candidates[
            words[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
