"""Exact top-k inner product search using dual cover trees.

The data is partitioned into cells around a bounded number of centres, which form the top level of
its tree. Each query first searches the cell with the highest-scoring centre. The kth score found
there is used to prune cells whose covering radius rules out a better match, and the query is routed
only to the remaining cells. Within a cell, each query block is paired with each data block, and a
task indexes both blocks and runs a dual-tree traversal.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from careloom.llm.arrays import to_list_array, flatten_list_column
from careloom.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    inner_product_upper_bound,
)
from careloom.llm.tasks import map_groups, map_partitions, checkpoint_and_clean_shuffles

_MAX_CELLS = 1024

# The inner product of two vectors fits in a long if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9.2e18

_VECTOR_FIELDS = {"id": pa.int64(), "vector": pa.list_(pa.int64())}
_MEMBER_SCHEMA = pa.schema(
    _VECTOR_FIELDS | {"cell": pa.int64(), "distance": pa.float64()}
)
_PROBE_SCHEMA = pa.schema(
    _VECTOR_FIELDS | {"floor": pa.int64(), "cells": pa.list_(pa.int64())}
)
_HIT_SCHEMA = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def to_integer(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(embedding, to_integer)


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, *, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an ``id`` and an integer ``vector``. A query never matches its own id, and ties
    are broken by the smaller id. ``block_rows`` limits task size and does not affect the result.

    Shorter vectors are zero-padded. A row is dropped if its id, its vector or any component is
    null, or if its norm is so large that a score could overflow a long. Rows are deduplicated by
    id, keeping the smallest vector. If either input is empty, the result is empty.
    """
    queries = checkpoint_and_clean_shuffles(_clean_vectors(queries))
    data = checkpoint_and_clean_shuffles(_clean_vectors(data))
    width = queries.union(data).agg(F.max(size("vector"))).first()[0] or 1
    sample = data.orderBy(xxhash64("id")).limit(
        min(data.count() // block_rows + 1, _MAX_CELLS)
    )
    centres = np.unique(_to_matrix(sample.toArrow()["vector"], width), axis=0).astype(
        np.float64
    )
    centres = centres if len(centres) else np.zeros((1, width))

    members = checkpoint_and_clean_shuffles(
        _append_batch_columns(
            data, partial(_assign_nearest_cell, centres=centres), _MEMBER_SCHEMA
        )
    )
    radii = np.zeros(len(centres))
    for cell, radius in members.groupBy("cell").agg(F.max("distance")).collect():
        radii[cell] = radius

    def search(bounded_queries: DataFrame, first: bool) -> DataFrame:
        select_cells = partial(
            _select_probe_cells, centres=centres, radii=radii, first=first
        )
        probes = checkpoint_and_clean_shuffles(
            _append_batch_columns(bounded_queries, select_cells, _PROBE_SCHEMA)
        ).withColumn("cell", explode("cells"))
        blocks = _replicate_blocks(probes, members, block_rows)
        search_block = partial(_search_block, k=k, width=width)
        return map_groups(
            blocks, ["cell", "query_block", "data_block"], search_block, _HIT_SCHEMA
        )

    first_pass_hits = checkpoint_and_clean_shuffles(
        _select_top_k(search(queries.withColumn("floor", lit(NO_SCORE)), first=True), k)
    )
    lower_bounds = first_pass_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded_queries = queries.join(lower_bounds, "id", "left")
    second_pass_hits = search(
        bounded_queries.withColumn("floor", coalesce("floor", lit(NO_SCORE))),
        first=False,
    )
    return _select_top_k(first_pass_hits.drop("rank").unionByName(second_pass_hits), k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.filter(squared_norm < _MAX_SQUARED_NORM)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _replicate_blocks(
    probes: DataFrame, members: DataFrame, block_rows: int
) -> DataFrame:
    """Split queries and data into blocks, replicated to form every query-data pair in a cell."""
    is_query = col("floor").isNotNull()
    combined = probes.unionByName(members, allowMissingColumns=True)
    block_counts = combined.groupBy("cell").agg(
        ceil(count_if(is_query) / block_rows).alias("query_blocks"),
        ceil(count_if(~is_query) / block_rows).alias("data_blocks"),
    )
    active_cells = block_counts.filter(least("query_blocks", "data_blocks") > 0)

    def explode_block_ids(is_own_side: Column, count_col: str) -> Column:
        own_block = array(pmod(F.hash("id"), count_col))
        all_blocks = sequence(lit(0), col(count_col) - 1)
        return explode(when(is_own_side, own_block).otherwise(all_blocks))

    return (
        combined.join(broadcast(active_cells), "cell")
        .withColumn("query_block", explode_block_ids(is_query, "query_blocks"))
        .withColumn("data_block", explode_block_ids(~is_query, "data_blocks"))
        .select("cell", "query_block", "data_block", "id", "vector", "floor")
    )


def _append_batch_columns(
    df: DataFrame, compute_columns: partial, schema: pa.Schema
) -> DataFrame:
    """Append the columns returned by ``compute_columns`` to each batch."""

    def append_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([*batch.columns, *compute_columns(batch)], schema=schema)

    return map_partitions(df, lambda batches: map(append_columns, batches), schema)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    components, lengths = flatten_list_column(vectors)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix


def _assign_nearest_cell(
    batch: pa.RecordBatch, centres: np.ndarray
) -> list[np.ndarray]:
    points = _to_matrix(batch["vector"], centres.shape[1]).astype(np.float64)
    cells = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return [cells, np.linalg.norm(points - centres[cells], axis=1)]


def _select_probe_cells(
    batch: pa.RecordBatch, centres: np.ndarray, radii: np.ndarray, first: bool
) -> list[pa.Array]:
    """Select each query's best cell if ``first``, else the others that may reach its ``floor``."""
    vectors = _to_matrix(batch["vector"], centres.shape[1])
    # Use integer arithmetic so that both passes agree on the best cell.
    best_cells = (vectors @ centres.astype(np.int64).T).argmax(axis=1)
    is_selected = np.arange(len(centres)) == best_cells[:, None]
    if not first:
        upper_bounds = inner_product_upper_bound(
            vectors.astype(np.float64), 0, centres, radii
        )
        is_selected = ~is_selected & (
            upper_bounds >= batch["floor"].to_numpy()[:, None]
        )
    return [to_list_array(np.nonzero(is_selected)[1], is_selected.sum(axis=1))]


def _search_block(block: pa.Table, k: int, width: int) -> dict:
    query_rows = block.drop_null()
    data_rows = block.filter(block["floor"].is_null())
    query_tree, data_tree = (
        CoverTree(table["id"].to_numpy(), _to_matrix(table["vector"], width))
        for table in (query_rows, data_rows)
    )
    result = DualTreeSearch(query_tree, data_tree, k, query_rows["floor"].to_numpy())
    rows, cols = np.nonzero(result.scores != NO_SCORE)
    return {
        "query_id": query_tree.ids[rows],
        "id": result.ids[rows, cols],
        "score": result.scores[rows, cols],
    }
