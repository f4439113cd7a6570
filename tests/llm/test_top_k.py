import duckdb
import numpy as np
import pytest

from careloom.llm import queries
from careloom.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from careloom.llm.top_k import quantise, top_inner_products
from tests.comparison import collect_sorted_rows

VECTOR_SCHEMA = "id long, vector array<long>"


def find_top_k_brute_force(query_rows, candidate_rows, k):
    results = []
    for query_id, query_vector in query_rows:
        scored = [
            (
                -sum(a * b for a, b in zip(query_vector, vector, strict=False)),
                candidate_id,
            )
            for candidate_id, vector in candidate_rows
            if candidate_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in top_k
        ]
    return sorted(results)


def generate_clustered_vectors(n_vectors, n_dimensions, max_noise, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (30, n_dimensions))
    noise = rng.integers(-max_noise, max_noise + 1, (n_vectors, n_dimensions))
    return centres[rng.integers(0, 30, n_vectors)] + noise


def search(vectors, k):
    ids = np.arange(len(vectors))
    query_tree = CoverTree(ids[::20], vectors[::20])
    min_scores = np.full(len(query_tree.ids), NO_SCORE)
    return query_tree, DualTreeSearch(
        query_tree, CoverTree(ids, vectors), k, min_scores
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(2000), generate_clustered_vectors(2000, 5, 200))
    for node in np.flatnonzero(tree.n_children)[:, None]:
        children = tree.children(node)
        centres = tree.centres[children]
        pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        member_distances = np.linalg.norm(
            tree.points[tree.members(node)] - tree.centres[node], axis=1
        )
        assert (centres[0] == tree.centres[node]).all()
        assert tree.members(children).tolist() == tree.members(node).tolist()
        assert member_distances.max() == tree.radii[node]
        assert (
            pairwise_distances[~np.eye(len(children), dtype=bool)].min()
            >= tree.radii[children].max()
        )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(1500, 3, 300),
        generate_clustered_vectors(900, 16, 5000),
        generate_clustered_vectors(1500, 4, 0),
        generate_clustered_vectors(900, 2, 1) * 2_000_000
        + generate_clustered_vectors(900, 2, 1, seed=1) % 3,
        np.zeros((100, 3), np.int64),
    ],
    ids=["clusters", "no structure", "ties", "beyond double precision", "zeros"],
)
def test_dual_tree_search_matches_brute_force(vectors):
    query_tree, result = search(vectors, 10)
    rows = list(enumerate(vectors.tolist()))
    actual = [
        (
            query_id,
            position + 1,
            result.ids[query_index, position],
            result.scores[query_index, position],
        )
        for query_index, query_id in enumerate(query_tree.ids)
        for position in range(10)
    ]
    assert sorted(actual) == find_top_k_brute_force(rows[::20], rows, 10)


def test_covering_radii_prune_most_pairs_of_clustered_data():
    query_tree, result = search(generate_clustered_vectors(20_000, 8, 30), 10)
    assert result.n_scored < 0.2 * len(query_tree.ids) * 20_000


def test_handles_skew_and_edge_cases_across_cells_and_blocks(spread_out):
    rows = list(
        enumerate(
            generate_clustered_vectors(400, 4, 200).tolist()
            + [[900, 900, 900, 900]] * 200
        )
    )
    rows += [(600, [5000]), (603, []), (606, [1, 2, 3, 4, 9000])]
    excluded_rows = [
        (609, None),
        (612, [1, None]),
        (None, [9999] * 4),
        (615, [2**40]),
        rows[0],
    ]
    df = spread_out.createDataFrame(rows + excluded_rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS score"
    )
    result_df = top_inner_products(df.filter("id % 3 = 0"), df, 5, block_rows=50)
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(
        [row for row in rows if row[0] % 3 == 0], rows, 5
    )


@pytest.mark.parametrize(
    "data", [[], [(1, [2]), (2, [-3])]], ids=["empty", "fewer than k"]
)
def test_handles_fewer_than_k_rows(spark, data):
    df = spark.createDataFrame(data, VECTOR_SCHEMA)
    assert collect_sorted_rows(
        top_inner_products(df, df, 10)
    ) == find_top_k_brute_force(data, data, 10)


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding = [0.5, -0.0001, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(embedding,)], "embedding array<float>")
    assert df.select(quantise("embedding", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'")
        expected = sorted(conn.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall())
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result_df) == expected != []
