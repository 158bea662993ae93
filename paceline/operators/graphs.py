"""Compute the connected components of a graph from its edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest chain's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.operators.frames import aggregate_by
from paceline.operators.skew import (
    SaltingPlan,
    plan_salting,
    get_slice_rows,
    spread_join,
)
from paceline.sources.scratch import CheckpointSlot, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's lowest node id.

    Only nodes that an edge ``(a, b)`` connects to a different node are returned.
    """
    node_components = link_to_roots(edges)
    return node_components.unionByName(
        node_components.selectExpr("component AS node", "component").distinct()
    )


def link_to_roots(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, but materialized and excluding the root nodes."""
    # Direct each edge from the higher node id to the lower one.
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    checkpoint = CheckpointSlot()
    links, n_links = materialize_and_count(directed_edges, checkpoint.store)
    n_partitions = n_links // get_slice_rows(links) + 1
    # Range partitioning co-locates a star's edges but still splits a high-degree node across tasks.
    # A single partition needs no shuffle.
    range_keys = ["parent", "node"]
    partitioned = (
        links.repartitionByRange(n_partitions, *range_keys)
        if n_partitions > 1
        else links.coalesce(1)
    )
    links = checkpoint.store(
        partitioned.mapInArrow(_compress_paths, "node bigint, parent bigint")
    )
    while n_partitions > 1 and not _has_converged(links):
        parent_salting = plan_salting(links, ["parent"], "node")
        node_salting = plan_salting(links, ["node"], "former")
        links = checkpoint.store(
            _small_star(_large_star(links, parent_salting), node_salting)
        )
    return links.withColumnRenamed("parent", "component")


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the lowest node reachable within its partition, to save iterations."""
    links = np.empty((2, 0), np.int64)
    for batch in batches:
        links = np.unique(
            np.hstack([links, [column.to_numpy() for column in batch]]), axis=1
        )
    node_ids, endpoint_indices = np.unique(links, return_inverse=True)
    src, dst = endpoint_indices.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (root[src] != root[dst]).any():
        low, high = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    has_parent = node_ids != node_ids[root]
    yield pa.record_batch(
        {"node": node_ids[has_parent], "parent": node_ids[root][has_parent]}
    )


def _get_min_parents(links: DataFrame) -> DataFrame:
    return aggregate_by(links, ["node"], lowest="min(parent)")


def _large_star(links: DataFrame, salting_plan: SaltingPlan) -> DataFrame:
    """Redirect each link to its parent's lowest parent, keeping the old parent as ``former``."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    joined = spread_join(links, grandparents, ["parent"], salting_plan, how="left")
    return joined.selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "parent AS former"
    )


def _small_star(links: DataFrame, salting_plan: SaltingPlan) -> DataFrame:
    """Attach every node and all its other parents to its lowest parent."""
    joined = spread_join(links, _get_min_parents(links), ["node"], salting_plan)
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, node, 1, parent, 0) AS (id, outgoing)")
    degrees = aggregate_by(
        endpoints, ["id"], links="count(*)", outgoing="sum(outgoing)"
    )
    return degrees.filter("outgoing > 0 AND links > 1").isEmpty()
