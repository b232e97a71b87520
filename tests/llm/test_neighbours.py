"""Test vantage-point tree nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tendermill.llm.neighbours import find_nearest_neighbours, compute_recall
from tendermill.llm.queries import embedding_neighbours
from tendermill.llm.vantage_tree import VantagePointTree
from tests.llm.corpus import table, with_colliding_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        dot_products = np.cumsum(
            np.array(list(vectors.values())) * vectors[query_id], axis=1
        )[:, -1]
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(vectors, dot_products.tolist())
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_relaxation_of_one_is_exact_and_higher_values_prune_more():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 4)) * rng.uniform(0.5, 1, (6000, 1))
    queries = rng.normal(size=(50, 4))
    nearest = np.argsort(-queries @ vectors.T)[:, :5]
    comparison_counts = []
    for relaxation in (1, 2, 8):
        tree = VantagePointTree(vectors, leaf_points=16)
        actual = set(zip(*tree.search(queries, 5, relaxation)))
        comparison_counts.append(tree.comparisons)
        assert len(actual) == nearest.size
        assert relaxation > 1 or actual == {
            (query, point) for query, row in enumerate(nearest) for point in row
        }
    assert (
        len(vectors) * len(queries)
        > comparison_counts[0]
        > comparison_counts[1]
        > comparison_counts[2]
    )


@pytest.mark.parametrize("kind", ["uneven lengths", "many ties", "a third are copies"])
def test_exact_search_matches_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2400, 6)) * rng.lognormal(size=(2400, 1))
    if kind == "many ties":
        matrix = rng.choice([-1.0, 1.0, 2.0], size=(2400, 6))
    if kind == "a third are copies":
        matrix[::3] = 9 * matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 40 = 0"),
        7,
        shard_rows=280,
        block_rows=25,
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 40 == 0], 7
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [1.0, 1.0], 3: [-1.0, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (2, [5.0, 5.0]),
        (None, [9.0, 9.0]),
        (4, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_colliding_columns(
        table(spark, rows, VECTOR_SCHEMA), "shard", "score", "rank", "dimensions"
    )
    assert sorted(
        find_nearest_neighbours(vectors_df, vectors_df, 20).collect()
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 20)


def test_handles_empty_vectors_or_queries(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
        and find_nearest_neighbours(single_row_df, empty_df, 3).isEmpty()
    )


def test_production_relaxation_meets_recall_target(spark, samples):
    embeddings = pq.read_table(samples / "sf0.1/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    ground_truth = table(
        spark, ground_truth, "query_id long, rank int, vec_id long, score double"
    )
    assert (
        compute_recall(
            embedding_neighbours(spark, str(samples / "sf0.1")), ground_truth
        )
        >= 0.95
    )
