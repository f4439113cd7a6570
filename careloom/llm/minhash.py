"""MinHash LSH band keys and exact Jaccard verification of colliding sets.

Sets are compared within bounded buckets, and each bucket emits only enough edges to connect its
similar members. Oversized buckets are never truncated or expanded into all pairs. Instead:

1. The shingles shared by a majority of sampled members form the bucket's core, and all members are
   rebucketed by their non-core shingles. Two members that share only core shingles can match only
   if both consist almost entirely of the core.
2. A bucket that is still oversized contains near-duplicates of one text. Each is compared with the
   most representative member (the hub) and linked to it on a match.
3. The few unmatched members are compared, in tiles, with all members whose size allows a match.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from careloom.llm.arrays import (
    find_runs,
    flatten_list_column,
    merge_labels,
    lengths_to_offsets,
    mix64,
)
from careloom.llm.tasks import map_groups, checkpoint_and_clean_shuffles
from careloom.operators.joins import lookup, salted_lookup, union_all
from careloom.session import get_shuffle_partitions

_SHINGLES_PER_TASK = 1 << 20
_SHINGLES_PER_BATCH = 1 << 12
_CORE_SAMPLE_SIZE = 16
_EPSILON = 1e-9

_EDGE_SCHEMA = pa.schema({"first": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class Banding:
    """LSH layout of ``bands`` times ``rows`` MinHash values. Sets collide if any full band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``similarity``."""
        match_prob = min(similarity, 1 - _EPSILON)
        options = [
            cls(math.ceil(math.log1p(-recall) / math.log1p(-(match_prob**rows))), rows)
            for rows in range(1, max_hashes + 1)
        ]
        return [
            option
            for option in options
            if option.bands * option.rows <= max_hashes or option.rows == 1
        ][-1]

    def keys(
        self, shingles: np.ndarray, run_starts: np.ndarray, run_lengths: np.ndarray
    ) -> np.ndarray:
        """Return one row of band keys per run of shingle hashes. The runs must not overlap."""
        bounds = np.column_stack([run_starts, run_starts + run_lengths]).ravel()
        values = np.append(shingles, np.uint64(0)).astype(np.uint32)
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        keys = np.tile(seeds[: self.bands, None], len(run_starts))
        for hash_index, multiplier in enumerate(mix64(seeds).astype(np.uint32) | 1):
            min_hashes = np.minimum.reduceat(values * multiplier, bounds)[::2]
            keys[hash_index // self.rows] = (
                mix64(keys[hash_index // self.rows]) + min_hashes
            )
        return keys.T.view(np.int64)


def find_bucket_collisions(members: DataFrame, tile_size: int) -> DataFrame:
    """Return the rows of ``members`` that share a ``bucket``, adding the bucket's ``n_tiles``.

    Each member is a ``unit`` with its ``size`` in shingles. A tile holds about ``tile_size``
    members, or fewer if they are long. Buckets with identical membership are deduplicated.
    """
    membership_hash = bit_xor(xxhash64("unit")).alias("roll_call")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), membership_hash)
        .filter(col("n") > 1)
        .groupBy("n", "shingles", "roll_call")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket", _n_tiles(col("n"), col("shingles"), tile_size).alias("n_tiles")
        )
    )
    return checkpoint_and_clean_shuffles(
        salted_lookup(members, checkpoint_and_clean_shuffles(buckets), "bucket")
    )


def verify_candidates(
    collisions: DataFrame, shingle_sets: DataFrame, similarity: float, tile_size: int
) -> DataFrame:
    """Return edges connecting all units in a bucket with a Jaccard index of at least ``similarity``.

    ``collisions`` comes from :func:`find_bucket_collisions`, and ``shingle_sets`` holds each
    ``unit``'s distinct ``shingles``. Units are connected only through exactly verified pairs.
    """
    fits_one_tile = col("n_tiles") == 1
    bounded = collisions.filter(fits_one_tile).select("bucket", "unit", "size")
    if (oversized := collisions.filter(~fits_one_tile)).isEmpty():
        return _compare_within_buckets(bounded, shingle_sets, similarity)

    rebucketed = find_bucket_collisions(
        checkpoint_and_clean_shuffles(
            _rebucket_by_core(oversized, shingle_sets, similarity)
        ),
        tile_size,
    )
    bounded = bounded.union(rebucketed.filter(fits_one_tile).select(*bounded.columns))
    if (still_oversized := rebucketed.filter(~fits_one_tile)).isEmpty():
        return _compare_within_buckets(bounded, shingle_sets, similarity)

    hub_comparisons = checkpoint_and_clean_shuffles(
        _compare_with_hubs(still_oversized, shingle_sets, similarity)
    )
    bounded = checkpoint_and_clean_shuffles(
        bounded.union(_tile_unmatched_members(hub_comparisons, tile_size))
    )
    edges = _compare_within_buckets(bounded, shingle_sets, similarity)
    return edges.union(hub_comparisons.filter("matches").select("hub", "unit"))


def _rebucket_by_core(
    members: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Split oversized buckets, keeping similar members together regardless of the core sample.

    A unit is assigned to one bucket per non-core shingle, and stays in its original bucket only if
    its core shingles alone could match the smallest member. ``reach`` is the size of the largest
    set it could match in a bucket.
    """
    size = col("size")
    sampled_members = members.groupBy(
        "bucket", pmod(xxhash64("unit"), lit(_CORE_SAMPLE_SIZE))
    ).agg(F.min("unit").alias("unit"), F.min(size).alias("least"))
    sampled_shingles = (
        sampled_members.join(shingle_sets, "unit")
        .groupBy("bucket")
        .agg(
            sort_array(flatten(collect_list("shingles"))).alias("pool"),
            (F.count("*") / 2).cast("int").alias("half"),
            F.min("least").alias("least"),
        )
    )
    majority_shingles = F.filter(
        "pool", lambda shingle, i: shingle == get("pool", i + col("half"))
    )
    cores = sampled_shingles.select(
        "bucket", "least", array_distinct(majority_shingles).alias("core")
    )
    scored_members = checkpoint_and_clean_shuffles(
        lookup(
            members.join(shingle_sets, "unit"),
            checkpoint_and_clean_shuffles(cores),
            "bucket",
        )
        .select(
            "bucket",
            "unit",
            size,
            "least",
            array_except("shingles", "core").alias("extras"),
        )
        .withColumn("typicality", size - 2 * F.size("extras"))
    )
    max_core_match_size = (size - F.size("extras")) * (
        1 + similarity
    ) / similarity - size
    retained = scored_members.withColumn(
        "reach", max_core_match_size + _EPSILON
    ).filter("reach >= least")
    reassigned = scored_members.groupBy("unit", "size").agg(
        F.max("typicality").alias("typicality"),
        array_distinct(flatten(collect_set("extras"))).alias("extras"),
    )
    reassigned = reassigned.withColumn("reach", size / similarity + _EPSILON)
    return retained.drop("least", "extras").unionByName(
        reassigned.withColumn("bucket", explode("extras")).drop("extras")
    )


def _compare_with_hubs(
    members: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Add each bucket's most representative unit as ``hub``, and whether the member ``matches`` it."""
    hub_units = members.groupBy("bucket").agg(
        max_by("unit", "typicality").alias("unit")
    )
    hubs = hub_units.join(shingle_sets, "unit").withColumnsRenamed(
        {"unit": "hub", "shingles": "of_hub"}
    )
    pairs = lookup(
        members.join(shingle_sets, "unit"),
        checkpoint_and_clean_shuffles(hubs),
        "bucket",
    )
    intersection_size = F.size(array_intersect("shingles", "of_hub"))
    is_match = (
        intersection_size
        >= (col("size") + F.size("of_hub") - intersection_size) * similarity - _EPSILON
    )
    return pairs.withColumn("matches", is_match).drop("shingles", "of_hub")


def _tile_unmatched_members(hub_comparisons: DataFrame, tile_size: int) -> DataFrame:
    """Build bounded buckets pairing members that did not match their hub with size-compatible ones."""
    unmatched = hub_comparisons.filter(~col("matches")).drop("n_tiles")
    unmatched_stats = unmatched.groupBy("bucket").agg(
        _n_tiles(F.count("*"), F.sum("size"), tile_size).alias("n_parties"),
        F.max("reach").alias("farthest"),
    )
    candidates = checkpoint_and_clean_shuffles(
        lookup(hub_comparisons, unmatched_stats, "bucket")
        .filter("size <= farthest")
        .drop("n_tiles")
    )
    tile_counts = candidates.groupBy("bucket", "n_parties").agg(
        _n_tiles(F.count("*"), F.sum("size"), tile_size).alias("n_tiles")
    )
    candidates, unmatched = (
        lookup(side, tile_counts, "bucket")
        for side in (candidates.drop("n_parties"), unmatched)
    )

    def assign_salt(count_col: str) -> Column:
        return pmod(xxhash64("unit"), count_col)

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    sides = (
        candidates.withColumn("tile", assign_salt("n_tiles")).withColumn(
            "party", explode_salts("n_parties")
        ),
        unmatched.withColumn("tile", explode_salts("n_tiles")).withColumn(
            "party", assign_salt("n_parties")
        ),
    )
    salted_bucket = xxhash64("bucket", "tile", "party").alias("bucket")
    return union_all(
        side.select(salted_bucket, "unit", "size") for side in sides
    ).distinct()


def _n_tiles(n_units: Column, n_shingles: Column, tile_size: int) -> Column:
    return ceil(greatest(n_units / tile_size, n_shingles / _SHINGLES_PER_TASK))


def _compare_within_buckets(
    members: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    n_shingles = members.agg(F.sum("size")).first()[0] or 0
    n_groups = max(
        n_shingles // _SHINGLES_PER_TASK,
        4 * get_shuffle_partitions(members.sparkSession),
    )
    keyed_members = members.join(shingle_sets, "unit").withColumn(
        "lot", pmod(xxhash64("bucket"), lit(n_groups))
    )
    return map_groups(
        keyed_members,
        ["lot"],
        partial(_link_similar_units, similarity=similarity),
        _EDGE_SCHEMA,
    )


def _link_similar_units(lot: pa.Table, similarity: float) -> dict:
    lot = lot.sort_by("bucket")
    units, unit_indices = np.unique(lot["unit"].to_numpy(), return_inverse=True)
    shingles, sizes = flatten_list_column(lot["shingles"])
    offsets = lengths_to_offsets(sizes)
    labels = np.arange(len(lot))
    for start, count in zip(*find_runs(lot["bucket"].to_numpy()), strict=True):
        bucket_rows = slice(start, start + count)
        intersection_sizes = _intersection_sizes(
            shingles[offsets[start] : offsets[bucket_rows.stop]], sizes[bucket_rows]
        )
        union_sizes = (
            np.add.outer(sizes[bucket_rows], sizes[bucket_rows]) - intersection_sizes
        )
        similar_pairs = np.nonzero(
            intersection_sizes >= union_sizes * similarity - _EPSILON
        )
        labels[bucket_rows] = start + merge_labels(np.arange(count), *similar_pairs)
    roots = units[
        merge_labels(np.arange(len(units)), unit_indices, unit_indices[labels])
    ]
    return {"first": roots[roots != units], "other": units[roots != units]}


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``shingles``."""
    distinct, columns = np.unique(shingles, return_inverse=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(distinct), _SHINGLES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(sizes), min(len(distinct), _SHINGLES_PER_BATCH)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
