import random
from itertools import combinations, pairwise

from hypothesis import example, given, settings
from hypothesis import strategies as st

from careloom.operators.graphs import (
    connected_components,
    find_nearest_targets,
    pairs_within_groups,
    shortest_distances,
)
from careloom.schemas import LONG, literal_table, schema_of
from tests.comparison import collect_sorted_rows
from tests.event_log import recorded

EDGE_SCHEMA = schema_of(origin=LONG, destination=LONG)
graphs = st.lists(
    st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=8, max_size=25
)
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)

LONG_CHAIN = list(pairwise(random.Random(0).sample(range(70), 70)))


def compute_bfs_distances(edges):
    distances = {}
    for origin in {origin for origin, _ in edges}:
        visited, frontier, distance = {origin}, {origin}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            distance += 1
            visited |= frontier
            distances |= {(origin, node): distance for node in frontier}
    return distances


@few_examples
@given(edges=graphs)
@example(edges=[])
@example(edges=[(1, 1), (1, 2), (1, 2), (2, 3), (3, 1)])
@example(edges=LONG_CHAIN)
def test_shortest_distances_match_bfs(spark, edges):
    expected = sorted(
        (*pair, distance) for pair, distance in compute_bfs_distances(edges).items()
    )
    assert (
        collect_sorted_rows(
            shortest_distances(literal_table(spark, edges, EDGE_SCHEMA))
        )
        == expected
    )


@few_examples
@given(links=graphs)
@example(links=[])
@example(links=[(99, node) for node in range(30)])
@example(links=LONG_CHAIN)
def test_connected_components_match_bfs(spark, links):
    component_ids = {}
    for node, reachable_node in compute_bfs_distances(
        links + [link[::-1] for link in links]
    ):
        component_ids[node] = min(component_ids.get(node, node), reachable_node)
    components_df = connected_components(literal_table(spark, links, EDGE_SCHEMA))
    assert collect_sorted_rows(components_df) == sorted(component_ids.items())


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(5_000), 5_000)
    components_df = connected_components(
        literal_table(spark, pairwise(nodes), EDGE_SCHEMA)
    )
    assert collect_sorted_rows(components_df) == [(node, 0) for node in range(5_000)]


@few_examples
@given(edges=graphs, keep_ties=st.booleans())
@example(edges=[], keep_ties=False)
@example(
    edges=[(9, 8), (8, 1), (8, 2), (9, 7), (7, 0), (5, 6), (6, 5), (1, 0)],
    keep_ties=True,
)
@example(edges=[(n + step, n) for n in range(40) for step in (1, 2)], keep_ties=False)
def test_nearest_targets_match_bfs(spark, edges, keep_ties):
    reachable = [
        (a, distance, b)
        for (a, b), distance in compute_bfs_distances(edges).items()
        if a >= 3 > b
    ]
    nearest = {
        origin: (distance, target)
        for origin, distance, target in sorted(reachable, reverse=True)
    }
    expected = sorted(
        (origin, target, distance)
        for origin, distance, target in reachable
        if nearest[origin] == (distance, target)
        or (keep_ties and nearest[origin][0] == distance)
    )
    nearest_df = find_nearest_targets(
        literal_table(spark, edges, EDGE_SCHEMA), spark.range(3), keep_ties=keep_ties
    )
    assert collect_sorted_rows(nearest_df) == expected


def test_nearest_targets_resolve_long_chain_without_materializing_all_pairs(
    spark, tmp_path
):
    chain_df = spark.range(4_000).selectExpr("id + 1 AS origin", "id AS destination")
    with recorded(spark, tmp_path) as run:
        actual = collect_sorted_rows(
            find_nearest_targets(chain_df, spark.range(1), keep_ties=False)
        )
    assert actual == [(node, 0, node) for node in range(1, 4_001)]
    assert run.rows_written() < 15 * 4_000


def test_pair_generation_for_large_group_is_distributed_across_tasks(
    spread_out, tmp_path
):
    members = [(0, n) for n in range(120)] + [
        (1, 0),
        (1, 1),
        (1, 1),
        (1, 500),
        (2, 501),
    ]
    members_df = literal_table(spread_out, members, schema_of(block=LONG, member=LONG))
    with recorded(spread_out, tmp_path) as run:
        pairs = collect_sorted_rows(
            pairs_within_groups(members_df, "block", "member", tile_size=10)
        )
    assert pairs == sorted([*combinations(range(120), 2), (0, 500), (1, 500)])
    assert max(run.largest_shuffle()) < len(pairs) / 2
