from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cobuy.llm import neighbours, queries
from cobuy.llm.centroids import CentroidGraph, fit_balanced_centroids, nearest_centroids

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "1 AS row", "2 AS vector"
    )


def run_nearest_embeddings(spark, data_dir, rows):
    embeddings(spark, rows).write.parquet(f"{data_dir}/embeddings.parquet")
    return (
        queries.nearest_embeddings(spark, str(data_dir))
        .orderBy("query_id", "rank")
        .collect()
    )


def generate_clustered_embeddings(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 4 * rng.normal(size=(12, 16))
    return (
        centres[rng.geometric(0.3, count) % 12] + rng.normal(size=(count, 16))
    ).astype("f4")


def test_skewed_clusters_produce_balanced_posting_lists():
    points = generate_clustered_embeddings(6000).astype(float)
    centroids = fit_balanced_centroids(points, 60, np.random.default_rng(0))
    sizes = np.bincount(nearest_centroids(points, centroids, 1)[0][:, 0])
    assert 50 <= len(centroids) <= 75
    assert sizes.max() < 2 * sizes.mean()


def test_graph_search_finds_nearest_centroids():
    points = generate_clustered_embeddings(1100).astype(float)
    graph = CentroidGraph.build(points[:1000])
    expected, _ = nearest_centroids(points[1000:], graph.centroids, 10)
    actual = [graph.search(query, 32)[0][:10] for query in points[1000:]]
    assert np.mean(expected == actual) > 0.95
    assert sorted(graph.search(points[0], 1000)[0]) == list(range(1000))


def test_indexes_all_vectors_and_replicates_boundary_vectors(spark):
    index = neighbours.build_index(
        embeddings(spark, list(enumerate(generate_clustered_embeddings(2000))))
    )
    counts_df = (
        index.postings.selectExpr("explode(members.vec_id) AS id").groupBy("id").count()
    )
    replica_counts = [count for _, count in counts_df.collect()]
    assert len(replica_counts) == 2000 == index.residents.sum()
    assert (min(replica_counts), max(replica_counts)) == (1, index.settings.replicas)


def test_recall_with_one_third_duplicate_vectors(spark, tmp_path, either_plan):
    points = generate_clustered_embeddings(15_000)
    points[::3] = points[0]
    rows = run_nearest_embeddings(spark, tmp_path, list(enumerate(points)))
    hits = 0
    for start in range(0, len(rows), 10):
        top_k = rows[start : start + 10]
        distances = np.linalg.norm(
            points.astype(float) - points[top_k[0].query_id], axis=1
        )
        distances[top_k[0].query_id] = np.inf
        ids = [row.vec_id for row in top_k]
        assert [row.rank for row in top_k] == list(range(1, 11))
        assert [row.score for row in top_k] == pytest.approx(distances[ids], rel=1e-12)
        assert ids == sorted(set(ids), key=lambda i: (distances[i], i))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert len(rows) == 1500
    assert hits / 1500 >= 0.9
    assert rows[0].measured_recall == pytest.approx(hits / 1500)


def test_handles_small_input_with_edge_case_embeddings(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (5, [3.0]),
        (None, [-1.0, 0.0]),
    ]
    rows += [(100 * i, vector) for i, vector in enumerate(INVALID_EMBEDDINGS, 1)]
    actual = [row[:4] for row in run_nearest_embeddings(spark, tmp_path, rows)]
    assert actual == [(0, 1, 5, 2.0), (0, 2, 7, 2.0), (0, 3, 7, 2.0), (0, 4, None, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, tmp_path, rows):
    assert run_nearest_embeddings(spark, tmp_path, rows) == []
