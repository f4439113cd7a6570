"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so any number of exact copies becomes a single node. Distinct
fingerprints are sharded using the pigeonhole principle: if the bits are split into ``radius + 1``
bands, two fingerprints within the radius match on at least one band. Oversized shards are split
again on their remaining bits, which bounds the shard size without losing any edges.

Each shard is indexed as a BK-tree. The stored trees are joined to their probes by broadcast if
their measured size is within ``spark.sql.autoBroadcastJoinThreshold``, and by shuffle otherwise.
"""

import json
from collections.abc import Iterator
from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    min_by,
    pmod,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from careloom.llm.arrays import to_list_array, merge_labels
from careloom.llm.bk_tree import BkForest
from careloom.llm.corpus import select_texts, unique_column_name, exclude_documents
from careloom.llm.tasks import (
    map_groups,
    map_partitions,
    map_texts,
    checkpoint_and_clean_shuffles,
)
from careloom.operators.graphs import connected_components
from careloom.operators.joins import broadcast_if_small, salted_lookup, union_all

_SEED = 42
_SHARD_KEY = ["mask", "bits"]
_NODES_PER_FOREST = 1 << 15
_PAIRS_PER_BATCH = 1 << 20
_TREE_ARRAYS = [field.name for field in fields(BkForest)]

_FINGERPRINT_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})
_FOREST_SCHEMA = pa.schema(
    {"forest": pa.int64()}
    | dict.fromkeys(["nodes", *_TREE_ARRAYS], pa.list_(pa.int64()))
)
_EDGE_SCHEMA = pa.schema({"first": pa.int64(), "other": pa.int64()})


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed fingerprint with the bits that are set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), _SEED) for shingle in shingles],
        ">u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3, shard_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id``
    is the smallest id in the connected component. ``shard_size`` limits the size of each tree and
    does not affect the result. Null and empty texts have fingerprint 0 and are matched normally.
    Duplicate rows each produce an output row. Rows with a null id add no edges and have a null
    component. Empty input produces empty output.
    """
    if shard_size < 1 << radius:
        raise ValueError("A shard must have room for 2 ** radius fingerprints")

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = [simhash(text, shingle_words) for text in texts]
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    doc_fingerprints = checkpoint_and_clean_shuffles(
        map_texts(select_texts(docs), compute_fingerprints, _FINGERPRINT_SCHEMA)
    )
    nodes = checkpoint_and_clean_shuffles(
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    edges = _find_edges_within_shards(
        _assign_shards(nodes, radius, shard_size), radius, shard_size
    )
    labels = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    component = when(col("doc_id").isNotNull(), col("component"))
    return salted_lookup(doc_fingerprints, labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. If several rows share that id, one is chosen deterministically.
    Rows with a null id are always kept.
    """
    dedup_decisions = checkpoint_and_clean_shuffles(
        find_near_duplicate_groups(docs, **options)
        .dropna()
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias("stays"),
            count("*").alias("rows"),
        )
        .filter(~col("stays") | (col("rows") > 1))
    )
    unique_docs = exclude_documents(docs, dedup_decisions)
    if (duplicate_ids := dedup_decisions.filter("stays")).isEmpty():
        return unique_docs
    row_col = unique_column_name(docs, "row")
    return unique_docs.union(
        docs.withColumn(row_col, struct("*"))
        .join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by(row_col, sha2(to_json(row_col), 256)).alias(row_col))
        .select(f"{row_col}.*")
    )


def _assign_shards(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return one row per node and shard. Nodes in a shard share the same masked bits."""
    pending, masks, assignments = nodes.withColumn("mask", lit(0).cast("long")), [0], []
    while masks:
        masks_json = json.dumps(
            {mask: _refine_mask(mask, radius + 1) for mask in masks}
        )
        refined_masks = from_json(lit(masks_json), "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        bits = col("fingerprint").bitwiseAND(col("mask"))
        members = pending.withColumn("mask", explode(refined_masks)).withColumn(
            "bits", bits
        )
        members = members.distinct() if assignments else members
        oversized_shards = checkpoint_and_clean_shuffles(
            members.groupBy(*_SHARD_KEY).count().filter(col("count") > shard_size)
        )
        assignments.append(
            salted_lookup(members, oversized_shards, _SHARD_KEY, "left_anti")
        )
        if masks := oversized_shards.agg(collect_set("mask")).first()[0]:
            pending = checkpoint_and_clean_shuffles(
                salted_lookup(members, oversized_shards, _SHARD_KEY, "left_semi")
            )
    return union_all(assignments).select(
        xxhash64(*_SHARD_KEY).alias("shard"), "fingerprint", "node"
    )


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` into bands and return the mask extended by each band."""
    bits = np.int64(1) << np.arange(64)
    return [
        mask | int(band.sum())
        for band in np.array_split(bits[bits & mask == 0], n_bands)
    ]


def _find_edges_within_shards(
    members: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    n_forests = members.count() // _NODES_PER_FOREST + 1
    members = members.withColumn("forest", pmod("shard", lit(n_forests)))
    forests = checkpoint_and_clean_shuffles(
        map_groups(members, ["forest"], _build_forest, _FOREST_SCHEMA)
    )
    probe = struct("shard", "fingerprint", "node")
    probes = members.groupBy("forest").agg(collect_list(probe).alias("probes"))
    search = partial(
        _search_forests, radius=radius, step=_PAIRS_PER_BATCH // shard_size + 1
    )
    return map_partitions(
        probes.join(broadcast_if_small(forests), "forest"), search, _EDGE_SCHEMA
    )


def _build_forest(members: pa.Table) -> dict:
    forest = BkForest.build(
        members["shard"].to_numpy(), members["fingerprint"].to_numpy()
    )
    arrays = {"nodes": members["node"].to_numpy(), **vars(forest)}
    list_columns = {
        name: to_list_array(values, np.array([len(values)]))
        for name, values in arrays.items()
    }
    return {"forest": members["forest"][:1], **list_columns}


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect all matching nodes, at most one per node and forest."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        forest = BkForest(*(row[name].values.to_numpy() for name in _TREE_ARRAYS))
        shards, fingerprints, probes = (
            column.to_numpy() for column in row["probes"].values.flatten()
        )
        ids, node_indices = np.unique(
            row["nodes"].values.to_numpy(), return_inverse=True
        )
        probe_indices = np.searchsorted(ids, probes)
        labels = np.arange(len(ids))
        for start in range(0, len(probes), step):
            chunk = slice(start, start + step)
            matched_probes, matched_nodes = forest.search(
                shards[chunk], fingerprints[chunk], radius
            )
            labels = merge_labels(
                labels,
                probe_indices[chunk][matched_probes],
                node_indices[matched_nodes],
            )
        is_non_root = ids[labels] != ids
        yield pa.record_batch(
            [ids[labels][is_non_root], ids[is_non_root]], schema=_EDGE_SCHEMA
        )
