"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from reelsift.operators.batches import Batches, map_batches
from reelsift.sources.workspace import Materializer

# Maximum number of edges that a task contracts in memory at a time.
LINKS_PER_STEP = 500_000


def connected_components(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a `node` to a smaller `parent`.

    The minimum node itself has no output row. Each task first contracts its local edges, which saves
    most iterations. Every later step is a per-node minimum and a join, so no task has to hold a
    node's full adjacency list. Every iteration is materialized with `keep`.
    """
    edges = keep(edges)
    n_tasks = max(1, math.ceil(edges.count() / LINKS_PER_STEP))
    edges = keep(
        map_batches(
            edges.coalesce(n_tasks), _compute_local_stars, "node long, parent long"
        )
    )
    while not _is_star_forest(edges):
        large_star_df = _with_min_parent(edges, "parent").select(
            "node", coalesce("least", "parent").alias("parent")
        )
        sibling = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        min_parent_df = _with_min_parent(keep(large_star_df), "node")
        edges = keep(
            min_parent_df.select(
                sibling.alias("node"), col("least").alias("parent")
            ).distinct()
        )
    return edges


def _compute_local_stars(batches: Batches) -> Batches:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), LINKS_PER_STEP):
            chunk = batch.slice(start, LINKS_PER_STEP)
            if n_buffered + len(chunk) > LINKS_PER_STEP:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
            buffer = [*buffer, chunk]
            n_buffered = n_buffered + len(chunk)
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce each component to one edge per non-root node, using union by minimum root and path compression."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"], edges["parent"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )


def _with_min_parent(edges: DataFrame, end: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(end)).agg(
        F.min("parent").alias("least")
    )
    # A dedicated exchange on each side of the join lets AQE split the skewed partition of a very large star.
    return edges.join(min_parents.hint("rebalance"), end, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_violation = F.max("has_parent") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("misplaced"))
        .filter("misplaced")
        .count()
        == 0
    )
