"""Reachability and connected components, each in a logarithmic number of iterations.

Every iteration is materialized to a table. A checkpoint would also truncate the lineage, but it
keeps the optimizer's size estimate, which self-joins compound each iteration until planning stalls.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    sequence,
    struct,
    when,
    xxhash64,
)

from careloom.operators.joins import lookup, bloom_prefilter, union_all, filter_new_rows
from careloom.scratch import checkpoint, materialize
from careloom.session import get_shuffle_partitions


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance``, in hops, from each ``origin`` to every other reachable node.

    ``edges`` are directed from ``origin`` to ``destination`` and may contain cycles. Each iteration
    doubles the depth up to which all distances are known, by extending paths of exactly that depth
    with known paths (path doubling).
    """
    not_self_loop = col("origin") != col("destination")
    one_hop = edges.filter(not_self_loop).select(
        "origin", "destination", lit(1).alias("distance")
    )
    distances = materialize(one_hop.distinct())
    depth = 1
    while not (frontier := distances.filter(col("distance") == depth)).isEmpty():
        extended_paths = lookup(
            frontier.select("origin", col("destination").alias("via")),
            distances.withColumnRenamed("origin", "via"),
            "via",
        ).select("origin", "destination", (col("distance") + depth).alias("distance"))
        distances = materialize(
            distances.unionByName(extended_paths.filter(not_self_loop))
            .groupBy("origin", "destination")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
    return distances


def find_nearest_targets(
    edges: DataFrame, targets: DataFrame, *, keep_ties: bool
) -> DataFrame:
    """Return the nearest reachable target of each ``origin``, as ``destination`` and ``distance``.

    ``targets`` has a single column of nodes, which are excluded as origins. With ``keep_ties``, all
    equidistant nearest targets are returned; otherwise only the smallest is.

    Each node stores only its result or, while unresolved, its frontier after ``depth`` hops. The
    depth doubles each iteration, so a chain costs one row per node per iteration. The search stops
    when an iteration resolves no nodes, since none can then be at a greater distance.
    """
    targets = targets.toDF("via").distinct()
    search_edges = lookup(edges, targets.toDF("origin"), "origin", "left_anti")
    frontier = materialize(
        search_edges.select("origin", col("destination").alias("via")).distinct()
    )
    order_cols = ["distance"] if keep_ties else ["distance", "destination"]
    distance_rank = rank().over(Window.partitionBy("origin").orderBy(*order_cols))

    def resolve_frontier(
        frontier: DataFrame, resolved: DataFrame, depth: int
    ) -> DataFrame:
        paths = lookup(
            frontier, resolved.withColumnRenamed("origin", "via"), "via"
        ).select("origin", "destination", (col("distance") + depth).alias("distance"))
        nearest = (
            paths.distinct()
            .withColumn("nearness", distance_rank)
            .filter(col("nearness") == 1)
        )
        return materialize(nearest.drop("nearness"))

    base_paths = targets.select(
        "via", col("via").alias("destination"), lit(0).alias("distance")
    )
    results, depth = [resolve_frontier(frontier, base_paths, 1)], 1
    frontier = materialize(filter_new_rows(frontier, results[0], "origin"))
    while not (
        newly_resolved := resolve_frontier(frontier, union_all(results), depth)
    ).isEmpty():
        results.append(newly_resolved)
        unresolved = filter_new_rows(frontier, newly_resolved, "origin")
        next_frontier = lookup(
            unresolved, frontier.toDF("via", "onward"), "via"
        ).select("origin", "onward")
        frontier, depth = (
            materialize(next_frontier.toDF("origin", "via").distinct()),
            2 * depth,
        )
    return union_all(results)


def with_self_loops(distances: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a zero-distance self-loop for each node in the single-column DataFrame ``nodes``."""
    (node_col,) = nodes.columns
    self_loops = nodes.select(
        col(node_col).alias("origin"),
        col(node_col).alias("destination"),
        lit(0).alias("distance"),
    )
    return distances.unionByName(self_loops)


def links_within_groups(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return distinct edges from each group's smallest member (``first``) to the rest (``other``).

    These give the same connected components as all pairs within each group, with at most one edge
    per membership.
    """
    memberships = checkpoint(
        memberships.select(group_col, col(member_col).alias("other"))
    )
    # Nearly all groups are singletons. Drop them first, as counting is far cheaper than string min.
    multi_member_groups = (
        memberships.groupBy(group_col).count().filter(col("count") > 1)
    )
    members = checkpoint(
        lookup(memberships, multi_member_groups, group_col, "left_semi")
    )
    min_members = members.groupBy(group_col).agg(F.min("other").alias("first"))
    links = lookup(members, min_members, group_col).select("first", "other")
    return links.filter(col("first") != col("other")).distinct()


def pairs_within_groups(
    memberships: DataFrame, group_col: str, member_col: str, *, tile_size: int = 500
) -> DataFrame:
    """Return the distinct pairs of members that share a group, with ``first`` < ``other``."""
    members = checkpoint(memberships.select(group_col, member_col).distinct())
    pairs = row_pairs_within_groups(members, group_col, member_col, tile_size=tile_size)
    return pairs.select(
        *(col(side)[member_col].alias(side) for side in pairs.columns)
    ).distinct()


def row_pairs_within_groups(
    df: DataFrame, group_col: str, member_col: str, *, tile_size: int = 500
) -> DataFrame:
    """Return all row pairs within each group as the structs ``first`` and ``other``.

    ``df`` should already be materialized, and ``other`` is the row with the larger ``member_col``.
    To avoid skew, large groups are split into tiles and each pair of tiles gets its own join key,
    spreading the work across tasks. Only the input rows are shuffled, never the pairs.
    """
    group_sizes = materialize(df.groupBy(group_col).count().filter(col("count") > 1))
    with_sizes = materialize(
        lookup(bloom_prefilter(df, group_sizes, group_col), group_sizes, group_col)
    )
    row_struct = struct(*df.drop(group_col).columns)
    n_tiles = ceil(col("count") / tile_size)
    tile_id = pmod(xxhash64(member_col), n_tiles)
    all_tile_ids = explode(sequence(lit(0), n_tiles - 1))
    join_keys = [group_col, "row", "column"]
    n_partitions = get_shuffle_partitions(df.sparkSession)
    left = (
        with_sizes.select(group_col, tile_id, all_tile_ids, row_struct)
        .toDF(*join_keys, "first")
        .repartition(n_partitions, *join_keys)
    )
    right = with_sizes.select(group_col, all_tile_ids, tile_id, row_struct).toDF(
        *join_keys, "other"
    )
    pairs = left.join(right.hint("merge"), join_keys).select("first", "other")
    return pairs.filter(col("first")[member_col] < col("other")[member_col])


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the smallest node of its ``component``.

    ``links`` is a two-column undirected edge list. This is the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). It uses only aggregations and joins, so no adjacency list is collected in one task.
    """
    src_col, dst_col = links.columns
    edges = materialize(
        links.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("smaller"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(col("smaller").alias("node"), "smaller").distinct()
    return edges.unionByName(roots).withColumnRenamed("smaller", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "smaller")
    joined = lookup(edges, min_neighbours, "smaller", "left")
    return joined.select(
        "node", coalesce("lowest", "smaller").alias("smaller")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("smaller") == col("lowest")
    child_node = when(is_min_neighbour, col("node")).otherwise(col("smaller"))
    return (
        lookup(edges, _min_neighbours(edges), "node")
        .select(child_node.alias("node"), col("lowest").alias("smaller"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("smaller", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("n")
    )
    return degrees.filter((col("is_larger") == 1) & (col("n") > 1)).isEmpty()
