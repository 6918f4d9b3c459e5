"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

1. Deduplicate identical vectors, keeping their count as a weight.
2. Assign each vector to its nearest pivot, chosen from a size-limited cover of a sample. Each pivot
   has two cells: a core, small enough that all its vectors link, and an outer cell for the rest.
   Hash-partition the cells into blocks that fit in a task.
3. Build a cover tree for each block.
4. Prune cell pairs by their covering radii. For the blocks of the remaining pairs, traverse both
   trees together and prune node pairs in the same way. Each task processes two bands of consecutive
   blocks, so a tree is shuffled once per paired band rather than once per paired block.

Near duplicates are handled as whole cores and nodes, so their pairs are counted and connected
without being enumerated. Sampling only affects partitioning and never causes a missed link. Pruning
depends on the data: the cost is quadratic in the number of vectors if they are uniformly
distributed over many dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import FloatType

from clickmill.functions.sql import named_expressions, quote
from clickmill.llm import cover_tree
from clickmill.llm.components import connected_components, union_sets
from clickmill.llm.cover_tree import (
    CoverTree,
    chord_distance,
    normalize_vectors,
    find_linked_node_pairs,
)
from clickmill.llm.texts import places
from clickmill.operators.joins import attach
from clickmill.sources.buffers import to_matrix, sizes_to_offsets
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import materialize

BLOCK_VECTORS = 8192
# Target band size in bytes of double-precision vectors. A band may exceed it by up to one block.
BAND_BYTES = 64 << 20
MIN_PIVOTS = 4
MAX_PIVOTS = 512
SAMPLES_PER_PIVOT = 16
# Tolerance that exceeds the rounding error of a double-precision distance.
_MARGIN = 1e-5
# Per-point tree overhead, excluding the vector: id, copies, digest and nodes.
_POINT_BYTES = 88


class _Block(NamedTuple):
    """A cover tree with the id, copy count and digest of each point."""

    tree: CoverTree
    ids: np.ndarray
    copies: np.ndarray
    digests: np.ndarray


class _Cells(NamedTuple):
    """Distinct vectors by ``cell``: 2 * p for pivot p's core, and 2 * p + 1 for its outer cell.

    Vectors whose dimension n differs from that of the pivots are assigned to cell -n.
    """

    vectors: DataFrame
    sizes: (
        pa.Table
    )  # per-cell block count, bytes, radius, row count and min id, sorted by cell
    pivots: np.ndarray
    threshold: float

    @classmethod
    def of(cls, distinct_df: DataFrame, threshold: float, block_vectors: int) -> _Cells:
        """Select pivots and assign each vector to a cell."""
        if not -1 < threshold < 1:
            raise ValueError("the threshold must lie strictly between -1 and 1")
        core_radius = chord_distance(threshold) / 2 - _MARGIN
        pivots = _select_pivots(distinct_df, block_vectors, core_radius)
        assigned_df = materialize(
            _assign_cells(distinct_df, pivots, core_radius), "cells"
        )
        agg_exprs = named_expressions(
            blocks=f"ceil(count(*) / {block_vectors})",
            bytes=f"sum(8L * size(vector) + {_POINT_BYTES})",
            radius="max(distance)",
            rows="sum(copies)",
            first="min(id)",
        )
        cell_stats = (
            assigned_df.groupBy("cell").agg(*agg_exprs).toArrow().sort_by("cell")
        )
        enriched_df = assigned_df.join(
            broadcast(distinct_df.sparkSession.createDataFrame(cell_stats)), "cell"
        )
        return cls(enriched_df, cell_stats, pivots, threshold)

    def core_tallies(self) -> DataFrame:
        """Derive the :func:`_count_links` results within each core from the cell statistics."""
        cores_df = self.vectors.filter("cell >= 0 AND cell % 2 = 0 AND rows > copies")
        return cores_df.selectExpr(
            "id", "digest", "rows - copies AS n_links", "first AS neighbour"
        )

    def neighbours(self, within_cores: bool) -> dict[int, np.ndarray]:
        """Map each cell to the candidate cells that remain after pruning by covering radii."""
        cell_ids = self.sizes["cell"].to_numpy()
        radii = self.sizes["radius"].to_numpy()
        pivot_cells = cell_ids[cell_ids >= 0]
        radii = radii[cell_ids >= 0]
        centres = self.pivots[pivot_cells // 2]
        lower_bounds = chord_distance(centres @ centres.T) - (radii + radii[:, None])
        may_link = (
            np.minimum(lower_bounds, lower_bounds.T)
            <= chord_distance(self.threshold) + _MARGIN
        )
        np.fill_diagonal(may_link, within_cores | (pivot_cells % 2 == 1))
        isolated_cells = {
            cell: np.array([cell]) for cell in cell_ids[cell_ids < 0].tolist()
        }
        return isolated_cells | {
            cell: pivot_cells[mask]
            for cell, mask in zip(pivot_cells.tolist(), may_link)
        }

    def with_bands(
        self, trees: DataFrame, neighbours: dict[int, np.ndarray]
    ) -> DataFrame:
        """Add each tree's ``band`` and emit one row per ``other_band`` containing a neighbour.

        Blocks are laid out contiguously and assigned to bands by start offset. Bands are smaller
        than ``BAND_BYTES`` if there would otherwise be too few band pairs for the executor cores.
        """
        spark = trees.sparkSession
        cells, block_counts, cell_bytes = (
            self.sizes[name].to_numpy() for name in ("cell", "blocks", "bytes")
        )
        min_bands = math.isqrt(2 * spark.sparkContext.defaultParallelism)
        band_bytes = min(BAND_BYTES, int(cell_bytes.sum()) // min_bands + 1)
        # Count an oversized block as exactly one band so that no band is empty.
        steps = np.minimum(cell_bytes // block_counts, band_bytes)
        starts = sizes_to_offsets(steps * block_counts)[:-1]
        spans = (
            np.column_stack([starts, starts + steps * (block_counts - 1)]) // band_bytes
        )
        routing_rows = (
            (
                cell,
                start,
                step,
                np.unique(spans[np.isin(cells, neighbours[cell])], axis=0).tolist(),
            )
            for cell, start, step in zip(
                cells.tolist(), starts.tolist(), steps.tolist()
            )
        )
        # The routing table has one row per cell, each with at most two spans per pivot.
        schema = "cell int, start bigint, step bigint, spans array<array<bigint>>"
        other_bands_sql = "array_distinct(flatten(transform(spans, span -> sequence(span[0], span[1]))))"
        return trees.join(
            broadcast(create_local_dataframe(spark, routing_rows, schema)), "cell"
        ).selectExpr(
            *trees.columns,
            f"(start + block * step) DIV {band_bytes} AS band",
            f"explode({other_bands_sql}) AS other_band",
        )


def find_near_duplicates(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return the integer ``key``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest key in the
    connected component, and ``kept`` is true for the row with that key.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Rows
    with a null key have no links and are kept. Vectors of different dimensions are never linked.
    Duplicate rows link to each other, and rows with the same key belong to the same component.
    Other columns are ignored.
    """
    members_df, distinct_df = _deduplicate_vectors(rows, key, vector)
    schema = "id bigint, digest binary, n_links bigint, neighbour bigint"
    cells = _Cells.of(distinct_df, threshold, block_vectors)
    partial_counts_df = _map_block_pairs(
        cells, _count_links, schema, within_cores=False
    ).unionByName(cells.core_tallies())
    partial_counts_df = materialize(partial_counts_df, "tallies")
    link_counts_df = partial_counts_df.groupBy("digest").agg(
        F.sum("n_links").alias("n_links")
    )
    representatives_df = distinct_df.selectExpr("digest", "id AS first", "copies").join(
        link_counts_df, "digest", "left"
    )
    representatives_df = materialize(
        representatives_df.filter("copies > 1 OR n_links > 0"), "linked-vectors"
    )
    enriched_df = materialize(
        attach(members_df, representatives_df, ["digest"]), "link-counts"
    )
    edges_df = partial_counts_df.select("id", "neighbour").union(
        enriched_df.select("id", "first")
    )
    return attach(
        enriched_df, connected_components(edges_df).toDF("id", "root"), ["id"]
    ).selectExpr(
        f"id AS {quote(key)}",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def find_similar_pairs(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    block_vectors: int = BLOCK_VECTORS,
) -> tuple[DataFrame, DataFrame]:
    """Return the links of :func:`find_near_duplicates` as representative pairs and a key mapping.

    Identical vectors are represented by their smallest key. The first DataFrame has columns ``one``
    and ``other``, smaller key first, for each linked pair of distinct vectors. The second maps each
    input row's ``key`` to its ``representative``.
    """
    members_df, distinct_df = _deduplicate_vectors(rows, key, vector)
    cells = _Cells.of(distinct_df, threshold, block_vectors)
    pairs_df = _map_block_pairs(
        cells, _list_pairs, "one bigint, other bigint", within_cores=True
    )
    representatives_df = distinct_df.filter("copies > 1").selectExpr(
        "digest", "id AS first"
    )
    columns = f"id AS {quote(key)}", "coalesce(first, id) AS representative"
    return pairs_df, attach(members_df, representatives_df, ["digest"]).selectExpr(
        *columns
    )


def _deduplicate_vectors(
    rows: DataFrame, key: str, vector: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and digest (null if it cannot link), and the distinct valid vectors."""
    is_float32 = rows.schema[vector].dataType.elementType == FloatType()
    vectors_df = rows.selectExpr(
        f"bigint({quote(key)}) AS id",
        f"CAST({quote(vector)} AS array<{'float' if is_float32 else 'double'}>) AS vector",
    )
    can_link = """id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('infinity'))"""
    digest = expr(f"if({can_link}, unhex(sha2(string(vector), 256)), NULL)")
    members_df = materialize(vectors_df.withColumn("digest", digest), "vectors")
    agg_exprs = named_expressions(
        id="min(id)", copies="count(*)", vector="first(vector)"
    )
    distinct_df = (
        members_df.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
    )
    return members_df.select("id", "digest"), materialize(
        distinct_df, "distinct-vectors"
    )


def _map_block_pairs(
    cells: _Cells,
    compare_blocks: Callable[[_Block, _Block, float], Iterator[pa.RecordBatch]],
    schema: str,
    within_cores: bool,
) -> DataFrame:
    """Apply ``compare_blocks`` to every pair of blocks that may contain a link."""
    blocks = cells.vectors.withColumn("block", pmod(xxhash64("digest"), col("blocks")))
    trees = materialize(_build_trees(blocks), "cover-trees")
    threshold = cells.threshold
    neighbours = cells.neighbours(within_cores)

    def compare_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer the lower band's trees and compare each tree of the higher band against them."""
        rows = [row for batch in batches for row in batch.to_struct_array()]
        lower_blocks = []
        for row in sorted(rows, key=lambda row: row["band"].as_py()):
            band, other_band, cell = (
                row[name].as_py() for name in ("band", "other_band", "cell")
            )
            block = _deserialize_block(row)
            if band <= other_band:
                lower_blocks.append((cell, block))
            for other_cell, other_block in lower_blocks if band >= other_band else ():
                if other_cell in neighbours[cell]:
                    yield from compare_blocks(block, other_block, threshold)

    band_keys = {
        "low": least("band", "other_band"),
        "high": greatest("band", "other_band"),
    }
    paired_df = cells.with_bands(trees, neighbours).withColumns(band_keys)
    return paired_df.groupBy(*band_keys).applyInArrow(compare_bands, schema)


def _select_pivots(
    distinct_df: DataFrame, block_vectors: int, core_radius: float
) -> np.ndarray:
    """Select unit-length pivots that cover a sample of the vectors.

    Alternates between a random uncovered point, to find dense regions, and the furthest point.
    """
    n_vectors = distinct_df.count()
    n_pivots = min(
        max(math.ceil(1.5 * n_vectors / block_vectors), MIN_PIVOTS), MAX_PIVOTS
    )
    sample_size = SAMPLES_PER_PIVOT * n_pivots
    sampled_df = distinct_df.filter(
        pmod(xxhash64("digest"), lit(max(n_vectors, 1))) < 2 * sample_size
    )
    sample = sampled_df.orderBy("digest").limit(sample_size).toArrow()["vector"]
    if not len(sample):
        return np.zeros((0, 0))
    dims = pc.list_value_length(sample)
    modal_dim = pc.mode(dims)[0]["mode"]
    points = normalize_vectors(
        to_matrix(sample.filter(pc.equal(dims, modal_dim)), modal_dim.as_py())
    )
    pivot_indices = []
    max_cosines = np.full(len(points), -np.inf)
    while (
        len(pivot_indices) < n_pivots
        and (uncovered := chord_distance(max_cosines) > max(core_radius, _MARGIN)).any()
    ):
        pivot_indices.append(
            max_cosines.argmin() if len(pivot_indices) % 2 else uncovered.argmax()
        )
        max_cosines = np.maximum(max_cosines, points @ points[pivot_indices[-1]])
    return points[pivot_indices]


def _assign_cells(
    distinct_df: DataFrame, pivots: np.ndarray, core_radius: float
) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` from that cell's pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = -batch["vector"].value_lengths().to_numpy()
            distances = np.zeros(len(batch))
            if (has_pivot_dim := cells == -pivots.shape[1]).any():
                vectors = to_matrix(
                    batch["vector"].filter(has_pivot_dim), pivots.shape[1]
                )
                cosines = normalize_vectors(vectors) @ pivots.T
                distances[has_pivot_dim] = chord_distance(cosines.max(axis=1))
                cells[has_pivot_dim] = 2 * cosines.argmax(axis=1) + (
                    distances[has_pivot_dim] > core_radius
                )
            with_cell = batch.append_column("cell", pa.array(cells, pa.int32()))
            yield with_cell.append_column("distance", pa.array(distances))

    return distinct_df.mapInArrow(
        assign_batches, f"{distinct_df.schema.toDDL()}, cell int, distance double"
    )


def _build_trees(blocks: DataFrame) -> DataFrame:
    """Build a cover tree for each block and serialize it as one row of flat buffers."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        vectors = to_matrix(block["vector"], len(block["vector"][0]))
        order, nodes = cover_tree.build_tree(vectors)
        return pa.table(
            {name: block[name][:1] for name in ("cell", "block")}
            | {
                name: [block[name].to_numpy()[order].tobytes()]
                for name in ("id", "copies")
            }
            | {
                "digest": [b"".join(block["digest"].to_numpy()[order])],
                "vectors": [vectors[order].tobytes()],
                "dtype": [vectors.dtype.str],
                "nodes": [nodes.tobytes()],
            }
        )

    schema = """cell int, block bigint, id binary, copies binary, digest binary, vectors binary,
        dtype string, nodes binary"""
    members_df = blocks.select("cell", "block", "id", "copies", "digest", "vector")
    return members_df.groupBy("cell", "block").applyInArrow(build_block_tree, schema)


def _deserialize_block(row: pa.StructScalar) -> _Block:
    record = row.as_py()
    ids, copies = (np.frombuffer(record[name], np.int64) for name in ("id", "copies"))
    vectors = np.frombuffer(record["vectors"], record["dtype"]).reshape(len(ids), -1)
    digests = np.frombuffer(record["digest"], f"V{len(record['digest']) // len(ids)}")
    nodes = np.frombuffer(record["nodes"], cover_tree.NODE_DTYPE)
    return _Block(CoverTree(vectors, nodes), ids, copies, digests)


def _count_links(
    one: _Block, other: _Block, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked point's count of linked rows in the opposite block and a reachable id."""
    blocks = [one] if one is other else [one, other]
    right_offset = 0 if one is other else len(one.ids)
    roots = np.arange(right_offset + len(other.ids))
    node_links = [np.zeros(len(block.tree.start), np.int64) for block in (one, other)]
    row_counts = [block.tree.totals(block.copies) for block in (one, other)]
    for left_nodes, right_nodes in find_linked_node_pairs(
        one.tree, other.tree, threshold
    ):
        np.add.at(node_links[0], left_nodes, row_counts[1][right_nodes])
        np.add.at(node_links[1], right_nodes, row_counts[0][left_nodes])
        union_sets(
            roots,
            one.tree.start[left_nodes],
            right_offset + other.tree.start[right_nodes],
        )
    for block, counts, offset in zip(blocks, node_links, (0, right_offset)):
        starts = offset + block.tree.start[counts > 0]
        sizes = block.tree.size[counts > 0]
        centres = np.repeat(starts, sizes)
        union_sets(roots, centres, centres + places(sizes))

    link_counts = np.concatenate(
        [block.tree.spread(counts) for block, counts in zip(blocks, node_links)]
    )
    if one is other:
        link_counts -= one.copies
    ids = np.concatenate([block.ids for block in blocks])
    digests = np.concatenate([block.digests for block in blocks])
    linked = np.flatnonzero(link_counts)
    columns = (
        ids[linked],
        pa.array(digests[linked].tolist(), pa.binary()),
        link_counts[linked],
    )
    yield pa.record_batch(
        [*columns, ids[roots[linked]]], ["id", "digest", "n_links", "neighbour"]
    )


def _list_pairs(
    one: _Block, other: _Block, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the id pairs of all linked points, one batch per tile."""
    for left_nodes, right_nodes in find_linked_node_pairs(
        one.tree, other.tree, threshold
    ):
        sizes = one.tree.size[left_nodes]
        points = np.repeat(one.tree.start[left_nodes], sizes) + places(sizes)
        right_nodes = np.repeat(right_nodes, sizes)
        tile_ids = (
            sizes_to_offsets(other.tree.size[right_nodes])[:-1] // cover_tree.TILE_PAIRS
        )
        for tile in np.split(
            np.arange(len(tile_ids)), np.flatnonzero(np.diff(tile_ids)) + 1
        ):
            starts = other.tree.start[right_nodes[tile]]
            sizes = other.tree.size[right_nodes[tile]]
            left = np.repeat(points[tile], sizes)
            right = np.repeat(starts, sizes) + places(sizes)
            ids = np.sort([one.ids[left], other.ids[right]], axis=0)
            yield pa.record_batch(
                [*ids[:, (left < right) | (one is not other)]], ["one", "other"]
            )
