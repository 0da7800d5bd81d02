import math
import re

import numpy as np
import pytest

from creditloom.llm.neighbours import GraphIndex, build_index
from creditloom.llm.proximity_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
    scale_vectors,
)
from tests.support import get_physical_plan, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_neighbours(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        scores = [
            (
                -float(
                    np.dot(np.float64(vectors[query_id]), np.float64(vectors[vec_id]))
                ),
                vec_id,
            )
            for vec_id in candidate_ids
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def test_robust_prune_prefers_diverse_neighbours_over_closer_redundant_ones():
    angles = np.radians([0, 10, 12, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[3, 2, 1, 0, -1]])
    assert robust_prune(
        points, np.array([0]), candidates, GraphSettings(degree=3)
    ).tolist() == [[1, 3, 0]]
    assert robust_prune(
        points, np.array([0]), candidates, GraphSettings(3, relaxation=9)
    ).tolist() == [[1, 3, 2]]


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "tight clusters"])
def test_beam_search_recall_on_graph_much_larger_than_beam(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    if shape == "tight clusters":
        vectors[::3] = vectors[rng.integers(0, 3, 1000)] + 0.05 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= np.sort(rng.lognormal(0, 0.5, (3000, 1)), axis=0)[::-1]
    beams = beam_search(
        scale_vectors(vectors),
        build_graph(vectors, GraphSettings()),
        scale_vectors(vectors[::20]),
        128,
    )
    exact_neighbours = np.argsort(-vectors[::20] @ vectors.T)[:, :20]
    assert (
        np.mean(
            [np.isin(expected, beam) for expected, beam in zip(exact_neighbours, beams)]
        )
        >= 0.95
    )


@pytest.mark.parametrize("n_nodes", [1, 2, 17, 64])
def test_beam_search_returns_exact_ranking_when_graph_fits_in_beam(n_nodes):
    rng = np.random.default_rng(n_nodes)
    points, queries = (scale_vectors(rng.normal(size=(n, 4))) for n in (n_nodes, 9))
    beams = beam_search(
        points, build_graph(points, GraphSettings(degree=3)), queries, 64
    )
    assert beams[:, :n_nodes].tolist() == np.argsort(-queries @ points.T).tolist()
    assert (beams[:, n_nodes:] == -1).all()


def test_shards_and_query_blocks_are_merged_with_exact_scores(spark, table, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(1200, 16)).astype(np.float32)
    matrix[::3] = matrix[0]
    embeddings = table(EMBEDDING_SCHEMA, *enumerate(matrix.tolist()))
    build_index(embeddings, shard_rows=500).nodes.write.parquet(str(tmp_path / "index"))
    index = GraphIndex(spark.read.parquet(str(tmp_path / "index")))
    assert collect_sorted_rows(
        index.nodes.selectExpr("sum(size(ids))", "count(DISTINCT shard)")
    ) == [(1200, 3)]

    results = index.search(embeddings.filter("vec_id % 20 = 0"), 20, block_rows=25)
    assert len(re.findall(r"\bExchange ", get_physical_plan(results))) == 3
    actual = collect_sorted_rows(results)
    expected = brute_force_neighbours(dict(enumerate(matrix)), range(0, 1200, 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.98 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.float64(matrix[query_id]) @ np.float64(matrix[vec_id]), rel=1e-13
        )


def test_search_skips_invalid_vectors_and_breaks_ties_by_smallest_id(table):
    valid_vectors = {
        1: [1, 0],
        2: [1, 0],
        3: [1, 5],
        4: [-2, 0],
        5: [0, 2.0**100],
        6: [1, 2, 3],
        7: [0, 0, -1],
        8: [4],
    }
    invalid_vectors = {
        10: None,
        11: [],
        12: [0, 0],
        13: [1, None],
        14: [math.nan, 1],
        15: [1, -math.inf],
        None: [1, 1],
    }
    records = [
        *valid_vectors.items(),
        *invalid_vectors.items(),
        (3, [1, 5]),
        (3, [0, 1]),
    ]
    embeddings = table(EMBEDDING_SCHEMA, *records).selectExpr(
        "*", "'mine' AS score", "0 AS shard", "0 AS id"
    )
    index = build_index(embeddings)
    assert collect_sorted_rows(index.search(embeddings, 3)) == brute_force_neighbours(
        valid_vectors, valid_vectors, 3
    )
    assert index.search(embeddings.limit(0), 3).count() == 0
    assert build_index(embeddings.limit(0)).search(embeddings, 3).count() == 0
