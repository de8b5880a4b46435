"""Integer k-means over embeddings, with candidate centroids pruned by an n-simplex projection.

Integer arithmetic makes every sum exact, so results are deterministic regardless of partitioning or
executor loss. Each vector is projected against a few pivots and stored with its apex. An iteration
scans that table and emits one partial sum per task and cluster; the vectors are never shuffled.

The distance bounds are tight for centroids near the base of the pivot simplex. Iterations therefore
run in *phases*, each using the latest centroids as pivots, and phases lengthen as the centroids converge.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_sum,
    when,
    zeroifnull,
)

from reelsift.kernels.arrays import to_list_array, to_matrix
from reelsift.llm.corpus import unique_column_name, with_struct_fields
from reelsift.llm.simplex import Centroids, Simplex, squared_distances
from reelsift.llm.text_arrays import segment_sums, to_struct
from reelsift.operators.batches import Batches, map_batches
from reelsift.operators.reports import create_local_table
from reelsift.sources.workspace import materialize, working_tables

# All centroids are broadcast on every iteration, so their total number of components is capped.
MAX_CENTROID_VALUES = 1 << 24

_FIRST_PHASE_ITERATIONS = 2
_PHASE_GROWTH = 4

_CENTROID_SCHEMA = "cluster int, centroid array<long>"
_ASSIGNMENT_SCHEMA = "struct<cluster: int, distance: long>"


class Clustering(NamedTuple):
    """K-means result: `members` with their `cluster` and squared `distance`, and `centroids` with one `centroid` per cluster."""

    members: DataFrame
    centroids: DataFrame

    def summary(self) -> DataFrame:
        """Return `centroids` with `n_members` and `inertia`, the sum of squared distances (null on 64-bit overflow)."""
        cluster_stats = self.members.groupBy("cluster").agg(
            count("*").alias("n_members"), try_sum("distance").alias("sum")
        )
        inertia = (
            when(col("n_members").isNull(), 0).otherwise(col("sum")).alias("inertia")
        )
        joined = self.centroids.join(cluster_stats, "cluster", "left")
        return joined.select(
            "cluster", "centroid", zeroifnull("n_members").alias("n_members"), inertia
        )


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm over vectors of `dimensions` components, each quantized to `floor(scale * x)`."""

    n_clusters: int
    dimensions: int
    rounds: int = 10
    scale: int = 1024
    seed: int = 0
    n_pivots: int = 16

    def __post_init__(self):
        if (
            min(self.n_clusters, self.dimensions, self.scale, self.n_pivots) < 1
            or self.rounds < 0
        ):
            raise ValueError(f"sizes must be positive, and rounds not negative: {self}")
        if self.n_clusters * self.dimensions > MAX_CENTROID_VALUES:
            raise ValueError(
                f"the centroids would hold over {MAX_CENTROID_VALUES} numbers"
            )

    def fit(self, vectors: DataFrame) -> Clustering:
        """Cluster `vectors`, which must have `vec_id` and `embedding` columns and is scanned once per phase.

        Rows are dropped if the embedding is null, has the wrong length, or has a null or non-finite
        component. Valid rows keep all their columns and are not deduplicated. Centroids are initialized
        from the rows with the lowest SHA-256 of `<seed>:<vec_id>`, with null ids last and ties broken by
        vector. Too few rows yield fewer clusters, and an empty table yields none.

        Each iteration assigns every vector to its nearest centroid (ties go to the lower cluster id) and
        updates each centroid to the floored mean of its members. Empty clusters keep their centroid. A final
        pass reassigns all vectors. A vector whose squared distances could overflow 64 bits raises an error.
        """
        spark = vectors.sparkSession
        point_col = unique_column_name(vectors, "point")
        apex_col = unique_column_name(vectors, "apex")
        valid_df = vectors.filter(self._is_usable()).withColumn(
            point_col, self._rounded()
        )
        sample_key = sha2(
            concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256
        )
        sample_df = valid_df.orderBy(sample_key.asc_nulls_last(), point_col).limit(
            max(self.n_clusters, self.n_pivots)
        )
        seeds = self._matrix(sample_df.select(point_col).toArrow()[point_col])
        if not len(seeds):
            members = with_struct_fields(
                vectors.limit(0), lit(None).cast(_ASSIGNMENT_SCHEMA)
            )
            return Clustering(members, create_local_table(spark, [], _CENTROID_SCHEMA))

        centers = seeds[: self.n_clusters]
        pivots = seeds[: self.n_pivots]
        iterations_left = self.rounds
        phase_iterations = _FIRST_PHASE_ITERATIONS
        while True:
            with working_tables(spark) as materialize_temp:
                simplex = Simplex.spanning(pivots)
                projected_df = materialize_temp(
                    valid_df.withColumn(
                        apex_col, _project_to_apex(simplex, col(point_col))
                    )
                )
                for _ in range(min(iterations_left, phase_iterations)):
                    new_centers = _update_centroids(
                        projected_df.select(point_col, apex_col), simplex.place(centers)
                    )
                    if np.array_equal(new_centers, centers):
                        iterations_left = 0
                        break
                    centers, pivots, iterations_left = (
                        new_centers,
                        np.vstack([new_centers, pivots])[: self.n_pivots],
                        iterations_left - 1,
                    )
                if not iterations_left:
                    members = with_struct_fields(
                        projected_df,
                        _cluster_assignment_column(
                            projected_df, simplex.place(centers), point_col, apex_col
                        ),
                    )
                    centroids = create_local_table(
                        spark, list(enumerate(centers)), _CENTROID_SCHEMA
                    )
                    return Clustering(
                        materialize(members.drop(point_col, apex_col)), centroids
                    )
            phase_iterations *= _PHASE_GROWTH

    def _is_usable(self) -> Column:
        is_finite = forall(
            "embedding", lambda x: F.abs(x.cast("double")) < float("inf")
        )
        return (size("embedding") == self.dimensions) & is_finite

    def _rounded(self) -> Column:
        return transform("embedding", lambda x: floor(x.cast("double") * self.scale))

    def _matrix(self, points: pa.ChunkedArray) -> np.ndarray:
        return to_matrix(points, self.dimensions, np.int64)


def _project_to_apex(simplex: Simplex, point: Column) -> Column:
    def project(points: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            simplex.apexes(to_matrix(points, simplex.pivots.shape[1], np.int64))
        )

    return arrow_udf(project, "array<double>")(point)


def _update_centroids(df: DataFrame, centroids: Centroids) -> np.ndarray:
    """Run one iteration over the (point, apex) rows of `df` and return the updated centroids."""
    centroids_bc = df.sparkSession.sparkContext.broadcast(vars(centroids))
    n_clusters, dimensions = centroids.points.shape

    def compute_partial_sums(batches: Batches) -> Batches:
        """Yield each cluster's per-component sums, with its member count as the last element."""
        sums = np.zeros((n_clusters, dimensions + 1), np.int64)
        for batch in filter(len, batches):
            points, cluster_ids = _assign_to_nearest(
                Centroids(**centroids_bc.value), *batch.columns
            )
            counts = np.bincount(cluster_ids, minlength=n_clusters)
            sums += np.column_stack(
                [segment_sums(points[np.argsort(cluster_ids)], counts), counts]
            )
        non_empty = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            {"cluster": non_empty, "sums": _matrix_to_list_array(sums[non_empty])}
        )

    partial_sums = map_batches(
        df, compute_partial_sums, "cluster long, sums array<long>"
    ).select("cluster", posexplode("sums"))
    totals = (
        partial_sums.groupBy("cluster", "pos").agg(F.sum("col").alias("sum")).toArrow()
    )
    centroids_bc.destroy()
    sums = np.zeros((n_clusters, dimensions + 1), np.int64)
    sums[totals["cluster"].to_numpy(), totals["pos"].to_numpy()] = totals[
        "sum"
    ].to_numpy()
    return np.where(
        sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids.points
    )


def _cluster_assignment_column(
    df: DataFrame, centroids: Centroids, point_col: str, apex_col: str
) -> Column:
    centroids_bc = df.sparkSession.sparkContext.broadcast(vars(centroids))

    def assign_clusters(point_array: pa.Array, apex_array: pa.Array) -> pa.Array:
        points, cluster_ids = _assign_to_nearest(
            Centroids(**centroids_bc.value), point_array, apex_array
        )
        return to_struct(
            cluster=cluster_ids,
            distance=squared_distances(
                points, centroids_bc.value["points"][cluster_ids]
            ),
        )

    return arrow_udf(assign_clusters, _ASSIGNMENT_SCHEMA)(point_col, apex_col)


def _assign_to_nearest(
    centroids: Centroids, point_array: pa.Array, apex_array: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    points = to_matrix(point_array, centroids.points.shape[1], np.int64)
    return points, centroids.nearest(
        points, to_matrix(apex_array, centroids.apexes.shape[1], np.float64)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
