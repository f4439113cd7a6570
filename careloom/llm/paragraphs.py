"""Remove paragraphs and passages that exactly or nearly duplicate text in an earlier document.

A paragraph is a long line or a run of short lines. A paragraph with a passage pasted into it
differs too much from the source to match, so texts are also split into short *excerpts* at
content-defined positions (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Both are *units*.

Units with identical shingles are deduplicated first. Distinct paragraphs are then bucketed with
MinHash LSH, candidates are verified by exact Jaccard index, and connected components form the
clusters. Excerpts skip LSH because they are too short to remain similar after a one-word change.

A matched unit is only the seed of a duplicate passage. Where unmatched text is adjacent, the seed
is extended by comparing sliding word windows with those around all other members of its cluster.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from careloom.llm.arrays import (
    to_list_array,
    find_runs,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
    window_minima,
)
from careloom.llm.characters import Characters, Words
from careloom.llm.corpus import TEXT_KEY, revision_hash, select_texts
from careloom.llm.minhash import Banding, find_bucket_collisions, verify_candidates
from careloom.llm.spans import remove_spans
from careloom.llm.tasks import map_texts, checkpoint_and_clean_shuffles, staging
from careloom.operators.graphs import connected_components
from careloom.operators.joins import lookup, salted_lookup, union_all

_DIGEST_COLUMNS = ["digest", "check"]
_SPAN_COLUMNS = [*TEXT_KEY, "start", "end"]
# Number of words before and after a unit in its text.
_SIDE_COLUMNS = ["before", "after"]
_LOCATION_COLUMNS = ["unit", *_SPAN_COLUMNS, *_SIDE_COLUMNS, "is_paragraph"]
_UNIT_SCHEMA = pa.schema(
    dict.fromkeys([*TEXT_KEY, *_DIGEST_COLUMNS], pa.int64())
    | dict.fromkeys(["start", "end", "size", *_SIDE_COLUMNS], pa.int32())
    | {"is_paragraph": pa.bool_(), "bands": pa.list_(pa.int64())}
)
_WINDOW_SCHEMA = pa.schema(
    dict.fromkeys([*TEXT_KEY, *_DIGEST_COLUMNS], pa.int64())
    | dict.fromkeys(["start", "end"], pa.int32())
)
_SHINGLE_SET_SCHEMA = pa.schema({"unit": pa.int64(), "shingles": pa.list_(pa.int64())})


def find_repeated_passages(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    min_words: int = 25,
    tile_size: int = 128,
) -> DataFrame:
    """Return the character spans to remove: ``doc_id``, ``revision``, ``start``, ``end``, ``kept_in``.

    Each cluster is kept in the document with the smallest id, ``kept_in``, and removed from all
    others. Duplicates within one document and passages shorter than ``min_words`` are ignored.
    Paragraph pairs at exactly ``similarity`` are found with probability ``recall``, and more similar
    pairs with higher probability. An exact duplicate of ``2 * min_words`` words is always found in
    full, regardless of position. Spans may overlap. Word matching ignores case and punctuation.
    ``tile_size`` bounds the work per task without losing matches.
    """
    if min_words < shingle_words:
        raise ValueError("min_words must be one shingle at least")
    texts = select_texts(docs, revision_hash()).dropna(subset="doc_id")
    banding = Banding.tuned(similarity, recall)
    split_batch = partial(
        _split_into_units,
        shingle_words=shingle_words,
        min_words=min_words,
        banding=banding,
    )
    units = map_texts(texts, split_batch, _UNIT_SCHEMA).withColumn(
        "unit", monotonically_increasing_id()
    )
    members = _cluster_units(texts, units, shingle_words, similarity, tile_size)
    seeds = checkpoint_and_clean_shuffles(_find_duplicate_spans(members, ["cluster"]))

    extendable = salted_lookup(
        members,
        checkpoint_and_clean_shuffles(_find_extendable_clusters(seeds, min_words)),
        "cluster",
    )
    windows = checkpoint_and_clean_shuffles(
        _get_boundary_windows(texts, extendable, min_words)
    )
    extensions = _find_duplicate_spans(windows, _DIGEST_COLUMNS)
    spans = union_all(
        df.select(*_SPAN_COLUMNS, "kept_in") for df in (seeds, extensions)
    )
    # Near the end of a duplicate, the earliest document may contain an excerpt that winnowing skipped.
    return (
        spans.repartition(*TEXT_KEY)
        .groupBy(*_SPAN_COLUMNS)
        .agg(F.min("kept_in").alias("kept_in"))
    )


def remove_repeated_passages(docs: DataFrame, **options: float) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the :func:`find_repeated_passages` spans removed.

    ``spans`` holds the merged removed ranges, ``n_removed`` counts their characters, and ``kept_in``
    lists the documents that retain them. Null text is treated as empty. Rows with the same id are
    not deduplicated against each other, and each uses the spans of its own text. Rows with a null
    id are left intact. Empty input produces empty output.
    """
    removals = find_repeated_passages(docs, **options).groupBy(*TEXT_KEY)
    spans = collect_set(struct("start", "end"))
    canonical_ids = sort_array(collect_set("kept_in"))
    removals = checkpoint_and_clean_shuffles(
        removals.agg(spans.alias("spans"), canonical_ids.alias("kept_in"))
    )
    deduplicated = remove_spans(select_texts(docs, revision_hash()), removals)
    return deduplicated.withColumn("kept_in", coalesce("kept_in", array()))


def _split_into_units(
    batch: pa.RecordBatch, shingle_words: int, min_words: int, banding: Banding
) -> dict:
    characters = Characters(batch["text"].to_pylist())
    words = characters.words()
    shingles = window_hashes(words.hash, shingle_words)
    # A unit's 128-bit digest consists of two independent sums over its shingles.
    digest_sums = np.cumulative_sum(shingles, include_initial=True)
    check_sums = np.cumulative_sum(mix64(shingles), include_initial=True)
    min_shingles = min_words - shingle_words + 1

    para_starts, para_ends = _find_paragraphs(characters, words, min_words)
    para_first_words = np.searchsorted(words.start, para_starts)
    para_word_stops = np.searchsorted(words.start, para_ends)
    n_shingles = para_word_stops - para_first_words - shingle_words + 1
    bands = banding.keys(shingles, para_first_words, n_shingles)
    excerpt_first_words, excerpt_last_words = _select_excerpts(
        words, digest_sums[min_shingles:] - digest_sums[:-min_shingles], min_words
    )

    is_paragraph = np.repeat(
        [True, False], [len(para_first_words), len(excerpt_first_words)]
    )
    first_words = np.concatenate([para_first_words, excerpt_first_words])
    sizes = np.concatenate(
        [n_shingles, np.full(len(excerpt_first_words), min_shingles)]
    )
    starts = np.concatenate([para_starts, words.start[excerpt_first_words]])
    ends = np.concatenate([para_ends, words.end[excerpt_last_words]])
    last_words = np.concatenate([para_word_stops - 1, excerpt_last_words])
    text_indices = words.text[first_words]
    word_offsets = np.searchsorted(words.start, characters.offsets)
    return {
        **{name: batch[name].take(text_indices) for name in TEXT_KEY},
        "digest": (
            digest_sums[first_words + sizes] - digest_sums[first_words] + is_paragraph
        ).view(np.int64),
        "check": (check_sums[first_words + sizes] - check_sums[first_words]).view(
            np.int64
        ),
        "start": starts - characters.offsets[text_indices],
        "end": np.minimum(ends, characters.offsets[text_indices + 1] - 1)
        - characters.offsets[text_indices],
        "size": sizes,
        "before": first_words - word_offsets[text_indices],
        "after": word_offsets[text_indices + 1] - 1 - last_words,
        "is_paragraph": is_paragraph,
        "bands": to_list_array(bands.ravel(), is_paragraph * banding.bands),
    }


def _find_paragraphs(
    characters: Characters, words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of paragraphs with at least ``min_words`` words.

    Each span includes its trailing line break. A line of at least ``min_words`` words is its own
    paragraph. Consecutive shorter lines are merged up to the next line without words, and
    consecutive blocks that are still too short are then merged across such lines.
    """

    def count_words(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(words.start, ends) - np.searchsorted(words.start, starts)

    def merge_short_spans(
        starts: np.ndarray, ends: np.ndarray, *group_keys: np.ndarray
    ) -> tuple:
        merge_key = np.where(count_words(starts, ends) >= min_words, starts, -1)
        run_starts, run_lengths = find_runs(
            characters.text_at(starts), merge_key, *group_keys
        )
        return starts[run_starts], ends[run_starts + run_lengths - 1]

    starts, line_breaks = characters.lines()
    has_words = count_words(starts, line_breaks) > 0
    blocks = merge_short_spans(
        starts[has_words], line_breaks[has_words] + 1, np.cumsum(~has_words)[has_words]
    )
    starts, ends = merge_short_spans(*blocks)
    has_min_words = count_words(starts, ends) >= min_words
    return starts[has_min_words], ends[has_min_words]


def _select_excerpts(
    words: Words, digests: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select excerpts by winnowing and return the indices of their first and last words.

    ``digests`` holds the digest of the excerpt starting at each word. In every window of
    ``2 * length`` words, the excerpt with the smallest digest is selected. Identical overlapping
    excerpts, as found in repetitive text, are merged.
    """
    window_size = length + 1
    min_digests = window_minima(digests, window_size)
    if not len(min_digests):
        return words.start[:0], words.start[:0]
    within_text = words.text[: len(min_digests)] == words.text[2 * length - 1 :]
    padded = np.pad(min_digests * within_text, length)
    selected = np.flatnonzero(~window_minima(~padded, window_size) == digests)
    segment_ids = lengths_to_offsets(np.diff(selected) > length)[: len(selected)]
    run_starts, run_lengths = find_runs(
        digests[selected], words.text[selected], segment_ids
    )
    return selected[run_starts], selected[run_starts + run_lengths - 1] + length - 1


def _cluster_units(
    texts: DataFrame,
    units: DataFrame,
    shingle_words: int,
    similarity: float,
    tile_size: int,
) -> DataFrame:
    """Return the location and ``cluster`` of each unit with an exact duplicate or a band collision."""
    with staging(texts.sparkSession) as stage:
        units = stage(units)
        digest_groups = units.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("unit").alias("node"), count("*").alias("n")
        )
        duplicate_digests = stage(digest_groups.filter(col("n") > 1).drop("n"))
        exact_duplicates = stage(
            salted_lookup(units, duplicate_digests, _DIGEST_COLUMNS).select(
                *_LOCATION_COLUMNS, "node"
            )
        )
        non_canonical = exact_duplicates.filter(col("unit") != col("node"))
        paragraphs = stage(
            units.filter(size("bands") > 0).join(non_canonical, "unit", "left_anti")
        )

        banded = paragraphs.select("unit", "size", explode("bands").alias("bucket"))
        collisions = find_bucket_collisions(banded, tile_size)
        candidates = stage(
            paragraphs.join(collisions, "unit", "left_semi").select(*_LOCATION_COLUMNS)
        )
        shingle_sets = stage(_build_shingle_sets(texts, candidates, shingle_words))
        components = connected_components(
            verify_candidates(collisions, shingle_sets, similarity, tile_size)
        )

        unique_candidates = candidates.join(
            exact_duplicates, "unit", "left_anti"
        ).withColumn("node", col("unit"))
        return checkpoint_and_clean_shuffles(
            lookup(
                exact_duplicates.unionByName(unique_candidates),
                components,
                "node",
                "left",
            ).select(
                *_SPAN_COLUMNS,
                *_SIDE_COLUMNS,
                "is_paragraph",
                coalesce("component", "node").alias("cluster"),
            )
        )


def _build_shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute each paragraph's distinct ``shingles`` from its document text."""

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        rows = zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True)
        unit_texts = {
            span["unit"]: text[span["start"] : span["end"]]
            for text, spans in rows
            for span in spans
        }
        words = Characters(list(unit_texts.values())).words()
        shingles = window_hashes(words.hash, shingle_words).view(np.int64)
        word_offsets = np.searchsorted(words.text, np.arange(len(unit_texts) + 1))
        runs = zip(
            word_offsets[:-1],
            np.maximum(word_offsets[1:] - shingle_words + 1, 0),
            strict=True,
        )
        return {
            "unit": list(unit_texts),
            "shingles": [np.unique(shingles[start:end]) for start, end in runs],
        }

    locations = collect_list(struct("unit", "start", "end")).alias("places")
    candidate_texts = texts.join(paragraphs.groupBy(*TEXT_KEY).agg(locations), TEXT_KEY)
    return map_texts(
        candidate_texts.dropDuplicates(TEXT_KEY), extract_shingles, _SHINGLE_SET_SCHEMA
    )


def _find_duplicate_spans(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return spans whose key also occurs in an earlier document, with the earliest as ``kept_in``."""
    doc_id_ranges = spans.groupBy(*key_cols).agg(
        F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("to")
    )
    canonical_docs = doc_id_ranges.filter(col("kept_in") < col("to")).drop("to")
    return salted_lookup(spans, canonical_docs, key_cols).filter(
        col("doc_id") > col("kept_in")
    )


def _find_extendable_clusters(seeds: DataFrame, max_distance: int) -> DataFrame:
    """Return clusters whose matches may extend further, flagged ``open_before`` and ``open_after``.

    A side is open if any document has text not covered by seeds within ``max_distance`` words of it.
    """

    def is_open(side: str) -> Column:
        words_outside_run = F.min(side).over(Window.partitionBy(*TEXT_KEY, "run"))
        return (
            (words_outside_run > 0) & (col(side) - words_outside_run < max_distance)
        ).alias(side)

    text_window = Window.partitionBy(*TEXT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        seeds.withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("follows_gap").over(text_window))
        .select("cluster", *map(is_open, _SIDE_COLUMNS))
        .filter(col("before") | col("after"))
        .groupBy("cluster")
        .agg(*(F.max(side).alias(f"open_{side}") for side in _SIDE_COLUMNS))
    )


def _get_boundary_windows(texts: DataFrame, units: DataFrame, length: int) -> DataFrame:
    """Return every window of ``length`` words that overlaps or is adjacent to a unit's open side.

    This covers the ends of a duplicate passage, since any ``2 * length`` of its words contain a
    shared excerpt. Merged excerpts may align with their duplicates at any offset, so their interior
    windows are included too.
    """

    def extract_windows(batch: pa.RecordBatch) -> dict:
        characters = Characters(batch["text"].to_pylist())
        words = characters.words()
        before, after, is_paragraph, open_before, open_after = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["places"].flatten().flatten()
        )
        row_indices = np.repeat(
            np.arange(len(batch)), batch["places"].value_lengths().to_numpy()
        )
        word_offsets = np.searchsorted(words.start, characters.offsets)
        min_start = word_offsets[row_indices]
        max_start = word_offsets[row_indices + 1] - length
        first_window = min_start + before
        last_window = max_start - after
        n_before = np.minimum(before, length)
        n_after = np.minimum(after, length)

        is_window_start = np.zeros(len(words.hash), bool)
        is_window_start[
            concat_ranges(first_window - n_before, n_before * open_before)
        ] = True
        is_window_start[
            concat_ranges(
                first_window, (last_window - first_window + 1) * ~is_paragraph
            )
        ] = True
        is_window_start[concat_ranges(last_window + 1, n_after * open_after)] = True
        first_words = np.flatnonzero(is_window_start)
        text_indices = words.text[first_words]
        return {
            **{name: batch[name].take(text_indices) for name in TEXT_KEY},
            "digest": window_hashes(words.hash, length)[first_words].view(np.int64),
            "check": window_hashes(mix64(words.hash), length)[first_words].view(
                np.int64
            ),
            "start": words.start[first_words] - characters.offsets[text_indices],
            "end": words.end[first_words + length - 1]
            - characters.offsets[text_indices],
        }

    location = struct(*_SIDE_COLUMNS, "is_paragraph", "open_before", "open_after")
    locations = checkpoint_and_clean_shuffles(
        units.groupBy(*TEXT_KEY).agg(collect_set(location).alias("places"))
    )
    return map_texts(texts.join(locations, TEXT_KEY), extract_windows, _WINDOW_SCHEMA)
