"""Connected components of an edge list.

Alternates large-star and small-star steps (Kiveris et al., 2014) until every node points to the
smallest node in its component. Each task first contracts the edges in its own partition, which
eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.operators.joins import SMALL_BROADCAST_BYTES, attach
from clickmill.sources.workspace import materialize

LINKS_PER_CONTRACTION = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable ID.

    The smallest node of each component is omitted from the result. Self-loops, duplicate edges and
    edges with a null endpoint are ignored.
    """
    raw_edges_df = links.toDF("node", "parent").selectExpr(
        "bigint(node) node", "bigint(parent) parent"
    )
    edges = _contract_edges(raw_edges_df.filter("node != parent"))
    while True:
        min_max_aggs = F.min("parent").alias("lowest"), F.max("parent").alias("highest")
        parents_df = materialize(edges.groupBy("node").agg(*min_max_aggs), "parents")
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "lowest AS grandparent"
        )
        joined_df = attach(
            edges, grandparents_df, ["parent"], max_bytes=SMALL_BROADCAST_BYTES
        )
        multi_parent_df = parents_df.filter("lowest != highest").select("node")
        if (
            multi_parent_df.union(
                joined_df.filter("grandparent IS NOT NULL").select("node")
            ).count()
            == 0
        ):
            return parents_df.selectExpr("node", "lowest AS component")
        # A node has at most one parent per contraction, so window partitions stay small.
        min_parent = F.min("parent").over(Window.partitionBy("node"))
        edges = _contract_edges(
            joined_df.selectExpr("node", "coalesce(grandparent, parent) AS parent")
            .withColumn("lowest", min_parent)
            .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each index pair in place; ``roots`` maps each index to the smallest one in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(edges: DataFrame) -> DataFrame:
    def build_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[name] for name in ("node", "parent") for batch in buffer]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        is_child = roots != np.arange(len(nodes))
        return pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[roots[is_child]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LINKS_PER_CONTRACTION:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    return materialize(
        edges.mapInArrow(contract_partition, "node bigint, parent bigint"), "links"
    )
