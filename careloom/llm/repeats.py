"""Exact substring deduplication: remove every long byte string found in an earlier document.

A whole corpus is too large to index on one machine, so text is partitioned by anchor across many
small run-length indexes. An anchor's *owner* is the smallest document id containing it. Each pass:

1. Emits the distinct anchors of each text chunk and resolves the owners of the shared ones.
2. Merges consecutive windows with the same owner into a *segment*. The owner's segments are
   indexed, and segments from later documents probe that index.
3. Marks a window as a duplicate if its matching statistic equals the window length.

A probe window with no match in its owner may still occur in another earlier document. These few
windows are retried in the next pass, with longer anchors, until none remain. Anchors only partition
text: every removed byte was matched in an index, so hash collisions cannot change the result.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from careloom.llm.anchors import (
    TAG_BITS,
    WORD_BYTES,
    AnchorScheme,
    flatten_binary_column,
    sorted_runs,
)
from careloom.llm.arrays import (
    to_list_array,
    find_runs,
    flatten_list_column,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from careloom.llm.corpus import TEXT_KEY, revision_hash, select_texts
from careloom.llm.run_length_index import RunLengthIndex
from careloom.llm.spans import remove_spans
from careloom.llm.tasks import map_groups, checkpoint_and_clean_shuffles
from careloom.operators.joins import salted_lookup, union_all
from careloom.session import get_shuffle_partitions

_CHUNKS_PER_BUCKET = 2
_PIECES_PER_CHUNK = 16
_MIN_CHUNK_BYTES = 1 << 18
_INDEX_BYTES = 1 << 19

_PIECE_FIELDS = dict.fromkeys([*TEXT_KEY, "offset"], pa.int64()) | {"data": pa.binary()}
_ANCHOR_OCCURRENCE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "chunk": pa.int32(),
        "tags": pa.list_(pa.int32()),
        "first_docs": pa.list_(pa.int64()),
        "in_several": pa.list_(pa.bool_()),
    }
)
_OWNER_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "bucket": pa.int32(),
        "tags": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int64()),
        "homes": pa.list_(pa.int32()),
    }
)
_SEGMENT_SCHEMA = pa.schema(_PIECE_FIELDS | {"owner": pa.int64(), "home": pa.int32()})
_MATCH_RESULT_SCHEMA = pa.schema(_PIECE_FIELDS | {"end": pa.int64()})


def find_repeated_strings(
    docs: DataFrame, *, min_bytes: int = 50, chunk_bytes: int = 1 << 22
) -> DataFrame:
    """Return all duplicate spans: ``doc_id``, ``revision``, UTF-8 byte range ``start`` to ``end``.

    A duplicate is a substring of ``min_bytes`` bytes that also occurs in a document with a smaller
    id. Substrings are matched against the original input and never cross document boundaries.
    Spans may overlap. ``chunk_bytes`` limits how much text a task holds in memory at once and does
    not affect the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be {WORD_BYTES} at least")
    pieces = _split_texts(docs, min_bytes, max(chunk_bytes // _PIECES_PER_CHUNK, 1))
    span_dfs = [pieces.withColumn("end", col("offset")).limit(0)]
    slack_bytes = min(2 * min_bytes // 5, min_bytes - WORD_BYTES)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    for seed in count():
        if not (n_bytes := pieces.agg(F.sum(length("data"))).first()[0]):
            break
        n_chunks = max(
            n_bytes // chunk_bytes + 1, min(n_bytes // _MIN_CHUNK_BYTES, n_partitions)
        )
        n_buckets = _round_to_parallelism(
            n_chunks // _CHUNKS_PER_BUCKET + 1, n_partitions
        )
        n_chunks = _round_to_parallelism(n_chunks, n_partitions)
        anchoring = AnchorScheme(min_bytes, min_bytes - slack_bytes, n_buckets, seed)
        segments = checkpoint_and_clean_shuffles(
            _find_candidate_segments(pieces, n_chunks, anchoring)
        )
        match_results = checkpoint_and_clean_shuffles(
            _match_segments(segments, min_bytes, n_bytes // n_chunks + 1)
        )
        span_dfs.append(match_results.where(col("data").isNull()))
        pieces = match_results.dropna().drop("end")
        slack_bytes //= 5
    return union_all(span_dfs).select(*TEXT_KEY, col("offset").alias("start"), "end")


def remove_repeated_strings(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_strings` from each document.

    Returns each row's ``doc_id``, its remaining bytes (``kept``), the merged removed ranges
    (``spans``) and their total size in bytes (``n_removed``). ``kept`` is binary because a span
    boundary may fall inside a multi-byte character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and each gets the spans for its own text. Rows with a null id are left intact and never count
    as an earlier document. Empty input produces empty output.
    """
    spans = collect_set(struct("start", "end")).alias("spans")
    spans_by_text = find_repeated_strings(docs, **options).groupBy(*TEXT_KEY).agg(spans)
    encoded = select_texts(docs, revision_hash()).withColumn(
        "text", col("text").cast("binary")
    )
    return remove_spans(encoded, spans_by_text).withColumnRenamed("text", "kept")


def _split_texts(docs: DataFrame, window: int, n_windows: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, with each window in exactly one."""
    texts = select_texts(docs, revision_hash()).dropna(subset="doc_id")
    encoded = texts.select(*TEXT_KEY, col("text").cast("binary").alias("data"))
    offsets = sequence(lit(0), length("data") - window, lit(n_windows))
    piece = col("data").substr(col("offset") + 1, lit(n_windows + window - 1))
    return (
        encoded.where(length("data") >= window)
        .withColumn("offset", explode(offsets))
        .select(*TEXT_KEY, col("offset").cast("long"), piece.alias("data"))
    )


def _round_to_parallelism(n_groups: int, width: int) -> int:
    """Round ``n_groups`` up to a multiple of the task count ``width`` if it exceeds that count."""
    return n_groups if n_groups <= width else n_groups + -n_groups % width


def _partition_round_robin(
    df: DataFrame, group_id_col: str, n_groups: int
) -> DataFrame:
    """Assign groups to partitions round-robin by id. Hashing would double some tasks' load."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.repartitionById(n_partitions, group_id_col)
        if n_groups >= n_partitions
        else df
    )


def _find_candidate_segments(
    pieces: DataFrame, n_chunks: int, anchoring: AnchorScheme
) -> DataFrame:
    """Return segments with shared anchors, plus their ``owner`` and its chunk (``home``)."""
    chunk_id = pmod(xxhash64("doc_id", "offset"), lit(n_chunks)).cast("int")
    chunks = _partition_round_robin(
        pieces.withColumn("chunk", chunk_id), "chunk", n_chunks
    )
    occurrences = map_groups(
        chunks,
        ["chunk"],
        partial(_emit_chunk_anchors, anchoring=anchoring),
        _ANCHOR_OCCURRENCE_SCHEMA,
    )
    buckets = _partition_round_robin(occurrences, "bucket", anchoring.n_buckets)
    owners = map_groups(buckets, ["bucket"], _assign_anchor_owners, _OWNER_SCHEMA)
    owners = _partition_round_robin(owners, "chunk", n_chunks)

    def extract_chunk_segments(chunk: pa.Table, anchor_owners: pa.Table) -> pa.Table:
        return pa.table(
            _extract_segments(chunk, anchor_owners, anchoring), schema=_SEGMENT_SCHEMA
        )

    cogrouped = chunks.groupBy("chunk").cogroup(owners.groupBy("chunk"))
    return cogrouped.applyInArrow(
        extract_chunk_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _match_segments(stretches: DataFrame, window: int, task_bytes: int) -> DataFrame:
    """Match segments against their owners and return window runs, with null ``data`` if matched.

    To handle skew, probe segments of a hot ``home`` key are salted and its index is built per salt.
    """
    is_indexed = col("doc_id") == col("owner")
    n_salts = ceil(F.sum(length("data")) / task_bytes).alias("n_salts")
    salt_counts = checkpoint_and_clean_shuffles(
        stretches.where(~is_indexed).groupBy("home").agg(n_salts)
    )
    probe_salt = array(pmod(xxhash64("offset", "doc_id"), "n_salts"))
    salts = when(is_indexed, sequence(lit(0), col("n_salts") - 1)).otherwise(probe_salt)
    salted = salted_lookup(stretches, salt_counts, "home").withColumn(
        "salt", explode(salts)
    )
    return map_groups(
        salted,
        ["home", "salt"],
        partial(_index_and_probe, window=window),
        _MATCH_RESULT_SCHEMA,
    )


def _emit_chunk_anchors(chunk: pa.Table, anchoring: AnchorScheme) -> dict:
    """Return distinct anchors by bucket, each with its smallest document id in the chunk."""
    runs = anchoring.runs(*flatten_binary_column(chunk["data"]))
    order, starts, _ = sorted_runs(runs.anchor)
    doc_ids = chunk["doc_id"].to_numpy()[runs.string[order]]
    anchors = runs.anchor[order[starts]]
    first_docs = np.minimum.reduceat(doc_ids, starts)
    last_docs = np.maximum.reduceat(doc_ids, starts)
    bucket_starts, sizes = find_runs(anchors >> TAG_BITS)
    return {
        "bucket": anchors[bucket_starts] >> TAG_BITS,
        "chunk": pa.repeat(chunk["chunk"][0], len(sizes)),
        "tags": to_list_array(anchors.astype(np.int32), sizes),
        "first_docs": to_list_array(first_docs, sizes),
        "in_several": to_list_array(first_docs != last_docs, sizes),
    }


def _assign_anchor_owners(bucket: pa.Table) -> dict:
    """Return, per chunk, the owner and home chunk of each anchor found in multiple documents."""
    bucket = bucket.sort_by("chunk")
    tags, sizes = flatten_list_column(bucket["tags"])
    order, starts, counts = sorted_runs(tags)
    doc_ids = flatten_list_column(bucket["first_docs"])[0][order]
    chunk_ids = np.repeat(bucket["chunk"].to_numpy(), sizes)[order]
    anchor_idx = np.repeat(np.arange(len(starts), dtype=np.int32), counts)

    owners = np.minimum.reduceat(doc_ids, starts)
    is_owner = doc_ids == owners[anchor_idx]
    home_chunks = np.maximum.reduceat(chunk_ids * is_owner, starts)
    has_other_docs = ~is_owner | flatten_list_column(bucket["in_several"])[0][order]
    shared_idx = np.flatnonzero(
        np.logical_or.reduceat(has_other_docs, starts)[anchor_idx]
    )
    shared_idx = shared_idx[
        np.lexsort((owners[anchor_idx[shared_idx]], chunk_ids[shared_idx]))
    ]
    chunk_starts, sizes = find_runs(chunk_ids[shared_idx])
    return {
        "chunk": chunk_ids[shared_idx[chunk_starts]],
        "bucket": pa.repeat(bucket["bucket"][0], len(sizes)),
        "tags": to_list_array(tags[order[shared_idx]], sizes),
        "owners": to_list_array(owners[anchor_idx[shared_idx]], sizes),
        "homes": to_list_array(home_chunks[anchor_idx[shared_idx]], sizes),
    }


def _extract_segments(
    chunk: pa.Table, anchor_owners: pa.Table, anchoring: AnchorScheme
) -> dict:
    data, lengths = flatten_binary_column(chunk["data"])
    runs = anchoring.runs(data, lengths)
    tags, sizes = flatten_list_column(anchor_owners["tags"])
    buckets = np.repeat(anchor_owners["bucket"].to_numpy().astype(np.int64), sizes)
    shared_anchors = buckets << TAG_BITS | tags.view(np.uint32)
    lookup_idx = (
        pc.index_in(pa.array(runs.anchor), value_set=pa.array(shared_anchors))
        .fill_null(-1)
        .to_numpy()
    )
    shared_idx = np.flatnonzero(lookup_idx >= 0)
    owners, home_chunks = (
        flatten_list_column(anchor_owners[name])[0][lookup_idx[shared_idx]]
        for name in ("owners", "homes")
    )

    gaps_before = shared_idx - np.arange(len(shared_idx))
    group_starts, counts = find_runs(
        gaps_before, runs.string[shared_idx], owners, home_chunks
    )
    first_runs = shared_idx[group_starts]
    last_runs = shared_idx[group_starts + counts - 1]
    starts = runs.first[first_runs]
    piece_idx = runs.string[first_runs]
    ends = (
        runs.first[last_runs] + runs.n_windows[last_runs] + anchoring.window_bytes - 1
    )
    return {
        **{name: chunk[name].take(piece_idx) for name in TEXT_KEY},
        "offset": chunk["offset"].to_numpy()[piece_idx]
        + starts
        - lengths_to_offsets(lengths)[piece_idx],
        "data": _slice_to_binary_array(data, starts, ends - starts),
        "owner": owners[group_starts],
        "home": home_chunks[group_starts],
    }


def _index_and_probe(stretches: pa.Table, window: int) -> dict:
    """Index the owners' segments in size-bounded batches and probe with the remaining segments."""
    stretches = stretches.sort_by("owner")
    is_indexed = pc.equal(stretches["doc_id"], stretches["owner"]).to_numpy()
    owner_starts, counts = find_runs(stretches["owner"].to_numpy())
    indexed_bytes = np.add.reduceat(
        pc.binary_length(stretches["data"]).to_numpy() * is_indexed, owner_starts
    )
    match_results = []
    for owner_batch in slice_by_size(indexed_bytes, _INDEX_BYTES):
        rows = concat_ranges(owner_starts[owner_batch], counts[owner_batch])
        build_rows = rows[is_indexed[rows]]
        probe_rows = rows[~is_indexed[rows]]
        index = RunLengthIndex(
            *flatten_binary_column(stretches["data"].take(build_rows).unique()), window
        )
        match_results.append(_probe_index(index, stretches.take(probe_rows), window))
    combined = pa.concat_tables(match_results)
    return {name: combined[name] for name in _MATCH_RESULT_SCHEMA.names}


def _probe_index(index: RunLengthIndex, segments: pa.Table, window: int) -> pa.Table:
    """Return each segment's matched and unmatched window runs, probing identical segments once."""
    dict_encoded = segments["data"].combine_chunks().dictionary_encode()
    data, lengths = flatten_binary_column(dict_encoded.dictionary)
    offsets = lengths_to_offsets(lengths)[:-1]
    n_windows = lengths - window + 1
    window_starts = concat_ranges(offsets, n_windows)
    is_duplicate = index.matching_statistics(data, lengths)[window_starts] == window
    starts, counts = find_runs(
        is_duplicate, window_starts - np.arange(len(window_starts))
    )

    dict_idx = dict_encoded.indices.to_numpy()
    first_runs = np.searchsorted(starts, lengths_to_offsets(n_windows))
    n_runs = np.diff(first_runs)[dict_idx]
    run_idx = concat_ranges(first_runs[dict_idx], n_runs)
    row_idx = np.repeat(np.arange(len(segments)), n_runs)
    byte_starts = window_starts[starts[run_idx]]
    sizes = counts[run_idx] + window - 1
    is_duplicate_run = is_duplicate[starts[run_idx]]
    doc_offsets = (
        segments["offset"].to_numpy()[row_idx]
        + byte_starts
        - offsets[dict_idx[row_idx]]
    )
    columns = {
        **{name: segments[name].take(row_idx) for name in TEXT_KEY},
        "offset": doc_offsets,
        "data": pc.if_else(
            is_duplicate_run,
            None,
            _slice_to_binary_array(data, byte_starts, sizes * ~is_duplicate_run),
        ),
        "end": doc_offsets + sizes,
    }
    return pa.table(columns, schema=_MATCH_RESULT_SCHEMA)


def _slice_to_binary_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffers = (
        lengths_to_offsets(lengths).astype(np.int32),
        data[concat_ranges(starts, lengths)],
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
