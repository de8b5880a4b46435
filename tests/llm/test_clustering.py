import math
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelsift.llm import jobs
from reelsift.llm.clustering import KMeans
from reelsift.llm.simplex import Simplex
from reelsift.operators.reports import create_local_table
from tests.llm.samples import to_multiset

SCHEMA = "vec_id long, embedding array<double>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple],
    n_clusters: int,
    dimensions: int,
    seed: int,
    n_iterations: int = 10,
) -> list[tuple]:
    """Run brute-force integer k-means and return (id, cluster, squared distance, centroid) for each valid row."""
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_rows = sorted(
        valid_rows,
        key=lambda row: (
            "last" if row[0] is None else digest(f"{seed}:{row[0]}"),
            row[1],
        ),
    )
    centroids = [point for _, point in shuffled_rows[:n_clusters]]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    for _ in range(n_iterations):
        assignments = [(find_nearest(point)[1], point) for _, point in valid_rows]
        for cluster_id in {cluster_id for cluster_id, _ in assignments}:
            cluster_points = [
                point for cluster, point in assignments if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(cluster_points) for column in zip(*cluster_points)
            ]
    return [
        (vec_id, *find_nearest(point)[::-1], tuple(centroids[find_nearest(point)[1]]))
        for vec_id, point in valid_rows
    ]


def make_blobs(
    n_points: int, dimensions: int, n_blobs: int, spread: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 1, (n_blobs, dimensions))
    return centres[np.arange(n_points) % n_blobs] + rng.normal(
        0, spread, (n_points, dimensions)
    )


def assert_matches_reference_kmeans(
    spark, rows: list[tuple], n_clusters: int, n_iterations: int = 10
) -> None:
    conflicting_columns = dict.fromkeys(
        ["point", "apex", "fields", "a.b", "cluster"], lit("own")
    )
    vectors_df = (
        create_local_table(spark, rows, SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(4)
    )
    clustering = KMeans(
        n_clusters, dimensions=5, rounds=n_iterations, seed=1, n_pivots=3
    ).fit(vectors_df)
    summary = {row["cluster"]: row for row in clustering.summary().collect()}
    members = clustering.members.collect()
    actual = [
        (
            m["vec_id"],
            m["cluster"],
            m["distance"],
            tuple(summary[m["cluster"]]["centroid"]),
        )
        for m in members
    ]
    assert to_multiset(actual) == to_multiset(
        reference_kmeans(rows, n_clusters, 5, 1, n_iterations)
    )
    assert clustering.members.columns == [*vectors_df.columns, "distance"]
    assert all(
        member[name] == "own"
        for member in members
        for name in ("point", "apex", "fields", "a.b")
    )
    for cluster, row in summary.items():
        distances = [
            member["distance"] for member in members if member["cluster"] == cluster
        ]
        assert (row["n_members"], row["inertia"]) == (len(distances), sum(distances))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 8),
    st.integers(1, 12),
    st.sampled_from([1, 3, 1000, 10**8]),
)
def test_pruning_preserves_nearest_centroid_and_tie_breaking(
    seed, dimensions, n_pivots, scale
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-1, 2, (60, dimensions)) * scale + rng.integers(
        -1, 2, (60, dimensions)
    )
    simplex = Simplex.spanning(points[:n_pivots])
    centroids = points[-9:]
    nearest = simplex.place(centroids).nearest(points, simplex.apexes(points))
    assert (
        nearest.tolist()
        == ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1).tolist()
    )


def test_distance_bounds_prune_most_centroids():
    points = np.floor(1024 * make_blobs(3000, 64, 30, spread=0.2)).astype(np.int64)
    simplex = Simplex.spanning(points[:32])
    candidate_mask = simplex.place(points[-30:]).contenders(simplex.apexes(points))
    assert candidate_mask.any(axis=1).all() and candidate_mask.mean() < 0.1


def test_handles_edge_cases_and_many_duplicate_vectors(spark):
    valid_rows = list(enumerate(make_blobs(150, 5, 4, spread=0.8).tolist()))
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        *([1.0] * 4 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    edge_cases = [
        (None, [0.5] * 5),
        (None, [-0.0] * 5),
        (7, [-1e-9] * 5),
        valid_rows[3],
        (-(2**63), [3e4] * 5),
    ]
    duplicates = [(1000 + i, [0.25] * 5) for i in range(80)]
    assert_matches_reference_kmeans(
        spark,
        valid_rows
        + edge_cases
        + duplicates
        + list(enumerate(invalid_vectors, start=500)),
        6,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, [1.0] * 5)],
        [(vec_id, [float(vec_id % 2)] * 5) for vec_id in range(9)],
    ],
    ids=["empty", "unusable", "single", "equal_centroids"],
)
def test_fewer_distinct_vectors_than_clusters(spark, rows):
    assert_matches_reference_kmeans(spark, rows, 4)


def test_rejects_vector_that_would_overflow_distances(spark):
    with pytest.raises(ValueError, match="overflow"):
        KMeans(2, dimensions=1).fit(
            create_local_table(spark, [(1, [1e30]), (2, [0.0])], SCHEMA)
        )


def test_embedding_clusters(spark, small_data):
    table = pq.read_table(f"{small_data}/embeddings.parquet")
    members = reference_kmeans(
        list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())),
        8,
        64,
        seed=3,
    )
    inertia = [
        sum(member[2] for member in members if member[1] == cluster)
        for cluster in range(8)
    ]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digest(",".join(map(str, centroid))))
        for *row, centroid in members
    ]
    assert to_multiset(
        jobs.embedding_clusters(spark, small_data).collect()
    ) == to_multiset(expected)


def test_embedding_clusters_handles_empty_table(spark, tmp_path):
    create_local_table(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert jobs.embedding_clusters(spark, str(tmp_path)).collect() == []
