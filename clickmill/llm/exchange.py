"""Exchange clustering (Kneser and Ney, 1993) of units based on their bigram counts.

Each unit is reassigned to the class that most increases the likelihood of the class bigram model.
Following Uszkoreit and Brants (2008), tasks reassign their own units in parallel while treating all
other assignments as fixed. Because tasks cannot see each other's updates, the fraction of units
eligible to move decreases with each sweep. Class bigrams are recounted after every sweep, and the
sweep is accepted only if the likelihood improved.

Bigrams and class assignments are stored as one row per shard, and the shard count scales with the
data. Assignments are broadcast only if they are small enough; otherwise each shard is joined to the
assignments it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from clickmill.operators.joins import fits_broadcast
from clickmill.sources.workspace import materialize

MIN_SHARDS = 256
UNITS_PER_SHARD = 4096
BIGRAMS_PER_SHARD = 1_000_000
# Each row's pairs and counts are packed using the smallest integer type that fits.
COUNTS_SCHEMA = "shard int, pairs binary, counts binary"
# Number of bigrams a task buffers in memory before aggregating and flushing them.
MAX_BUFFERED_BIGRAMS = 2_000_000


class Layout(NamedTuple):
    """Partitioning of units by id modulo ``shards``, which spreads frequent units evenly.

    Within a shard, a pair is encoded as ``first_unit_local_index * units + second_unit``.
    """

    units: int
    shards: int

    @classmethod
    def of(cls, units: int, bigrams: int) -> Layout:
        """Create a layout with enough shards to meet the per-shard unit and bigram targets."""
        required_shards = math.ceil(
            max(units / UNITS_PER_SHARD, bigrams / BIGRAMS_PER_SHARD)
        )
        return cls(units, max(MIN_SHARDS, required_shards))

    @property
    def span(self) -> int:
        """The number of possible pairs per shard."""
        return math.ceil(self.units / self.shards) * self.units

    def codes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Encode each bigram as ``shard * span + pair``."""
        local_idx, shards = np.divmod(first.astype(np.int64), self.shards)
        return shards * self.span + local_idx * self.units + second


class _Shard(NamedTuple):
    """Class assignments, per-class neighbour counts and self-loop counts for a shard's units."""

    number: int
    classes: np.ndarray
    after: np.ndarray
    before: np.ndarray
    loops: np.ndarray


# Applies a function to each partition's shards. The function yields batches with the given schema.
_ShardMap = Callable[
    [Callable[[Iterator[_Shard]], Iterator[pa.RecordBatch]], str], DataFrame
]


def counted(
    bigrams: Iterable[tuple[np.ndarray, np.ndarray]], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of (first, second) unit arrays into ``COUNTS_SCHEMA`` rows."""

    def flush() -> pa.RecordBatch:
        codes = np.concatenate(buffer)
        buffer.clear()
        return _partition_by_shard(*np.unique(codes, return_counts=True), layout)

    buffer = []
    for first, second in bigrams:
        buffer.append(layout.codes(first, second))
        if sum(map(len, buffer)) >= MAX_BUFFERED_BIGRAMS:
            yield flush()
    if buffer:
        yield flush()


def cluster_units(
    counts_df: DataFrame,
    initial_df: DataFrame,
    layout: Layout,
    classes: int,
    n_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run exchange clustering and return the class assignments and class bigram counts.

    Both ``initial_df`` and the returned assignments have a ``class`` for each ``unit``, numbered
    from 0. Class 0 is frozen: no unit moves into or out of it.
    """
    contexts_df = _build_contexts(counts_df, layout)
    by_shard = initial_df.groupBy(expr(f"int(unit % {layout.shards})").alias("shard"))
    assignments_df = materialize(
        by_shard.agg(_collect_sorted_classes()["class"].alias("classes")), "classes"
    )
    make_mapper = (
        _broadcast_shard_mapper
        if fits_broadcast(assignments_df)
        else _join_shard_mapper
    )
    mapper = make_mapper(contexts_df, assignments_df, layout, classes)
    bigrams = _count_class_bigrams(mapper, classes)
    for sweep in range(n_sweeps if bigrams.any() else 0):
        proposed_df = _run_exchange_sweep(mapper, layout, bigrams, sweep)
        proposed_mapper = make_mapper(contexts_df, proposed_df, layout, classes)
        proposed_bigrams = _count_class_bigrams(proposed_mapper, classes)
        if log_likelihood(proposed_bigrams) > log_likelihood(bigrams):
            assignments_df = proposed_df
            mapper = proposed_mapper
            bigrams = proposed_bigrams
    return _explode_assignments(assignments_df, layout), bigrams


def log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the class bigram model's log likelihood."""
    marginal_terms = (
        _xlogx(bigrams.sum(axis=0)).sum() + _xlogx(bigrams.sum(axis=1)).sum()
    )
    return float(_xlogx(bigrams).sum() - marginal_terms)


def likelihood_gains(
    bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Compute the :func:`log_likelihood` gain from adding an unassigned unit to each class.

    ``next_counts`` and ``prev_counts`` count the unit's successors and predecessors by class.
    ``self_loops`` counts its bigrams with itself.
    """

    def xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _xlogx(counts + increment) - _xlogx(counts)

    next_classes = np.flatnonzero(next_counts)
    prev_classes = np.flatnonzero(prev_counts)
    diagonal = bigrams.diagonal()
    cell_deltas = xlogx_delta(bigrams[:, next_classes], next_counts[next_classes]).sum(
        axis=1
    )
    cell_deltas += xlogx_delta(bigrams[prev_classes].T, prev_counts[prev_classes]).sum(
        axis=1
    )
    cell_deltas += xlogx_delta(
        diagonal + next_counts, prev_counts + self_loops
    ) - xlogx_delta(diagonal, prev_counts)
    row_deltas = xlogx_delta(
        bigrams.sum(axis=1) + prev_counts, next_counts.sum() + self_loops
    )
    return (
        cell_deltas
        - row_deltas
        - xlogx_delta(bigrams.sum(axis=0) + next_counts, prev_counts.sum() + self_loops)
    )


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _partition_by_shard(
    codes: np.ndarray, counts: np.ndarray, layout: Layout
) -> pa.RecordBatch:
    """Split codes and their counts into one row per non-empty shard. Codes must be ascending."""
    span = layout.span
    bounds = np.searchsorted(
        codes, np.fromiter(range(0, layout.shards * span + 1, span), np.int64)
    )
    shards = np.flatnonzero(np.diff(bounds))
    parts = map(slice, bounds[shards], bounds[shards + 1])
    return _serialize_counts(
        shards, ((codes[part] % span, counts[part]) for part in parts), layout
    )


def _serialize_counts(
    shards: Sequence[int], parts: Iterable[tuple], layout: Layout
) -> pa.RecordBatch:
    pair_buffers, count_buffers = [], []
    for pairs, counts in parts:
        pair_buffers.append(pairs.astype(np.min_scalar_type(layout.span)).tobytes())
        count_buffers.append(
            counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()
        )
    schema = pa.schema(
        {"shard": pa.int32(), "pairs": pa.binary(), "counts": pa.binary()}
    )
    return pa.record_batch([shards, pair_buffers, count_buffers], schema)


def _deserialize_counts(
    packed_pairs: pa.Scalar, packed_counts: pa.Scalar, layout: Layout
) -> tuple[np.ndarray, np.ndarray]:
    if not packed_pairs.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(packed_pairs.as_buffer(), np.min_scalar_type(layout.span))
    count_buffer = packed_counts.as_buffer()
    return codes, np.frombuffer(count_buffer, f"u{len(count_buffer) // len(codes)}")


def _split(
    packed_pairs: pa.Scalar, packed_counts: pa.Scalar, layout: Layout
) -> tuple[np.ndarray, ...]:
    """Decode a row's bigrams into first-unit local indices, second units and counts."""
    codes, counts = _deserialize_counts(packed_pairs, packed_counts, layout)
    local_idx = codes // layout.units
    return (
        local_idx.astype(np.int64),
        (codes - local_idx * layout.units).astype(np.int64),
        counts,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)


def _build_contexts(counts_df: DataFrame, layout: Layout) -> DataFrame:
    """Build one row per shard with its units' outgoing bigrams and reversed incoming bigrams."""

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            parts = (
                _deserialize_counts(*row, layout)
                for row in zip(batch["pairs"], batch["counts"])
            )
            pairs, counts = map(np.concatenate, zip(*merged, *parts))
            pairs, inverse = np.unique(pairs, return_inverse=True)
            merged = [(pairs, np.bincount(inverse, counts))]
        yield _serialize_counts([key[0].as_py()], merged, layout)

    def reverse_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, *buffers in _rows(batches):
            local_idx, second, counts = _split(*buffers, layout)
            codes = layout.codes(second, local_idx * layout.shards + shard.as_py())
            order = np.argsort(codes)
            yield _partition_by_shard(codes[order], counts[order], layout)

    outgoing_df = materialize(
        counts_df.groupBy("shard").applyInArrow(merge_counts, COUNTS_SCHEMA), "bigrams"
    )
    incoming_df = outgoing_df.mapInArrow(reverse_bigrams, COUNTS_SCHEMA)
    incoming_df = incoming_df.groupBy("shard").applyInArrow(merge_counts, COUNTS_SCHEMA)
    incoming_df = incoming_df.toDF("shard", "reversed_pairs", "reversed_counts")
    contexts_df = counts_df.sparkSession.range(layout.shards).selectExpr(
        "int(id) AS shard"
    )
    for bigrams_df in outgoing_df, incoming_df:
        contexts_df = contexts_df.join(bigrams_df.hint("merge"), "shard", "left")
    return materialize(contexts_df, "contexts")


def _collect_sorted_classes() -> Column:
    return sort_array(collect_list(struct("unit", "class")))


def _explode_assignments(assignments_df: DataFrame, layout: Layout) -> DataFrame:
    exploded_df = assignments_df.selectExpr(
        "shard", "posexplode(classes) AS (place, class)"
    )
    return exploded_df.selectExpr(
        f"bigint(place) * {layout.shards} + shard AS unit", "class"
    )


def _build_shard(
    context: Sequence[pa.Scalar], lookup_classes: Callable, layout: Layout, classes: int
) -> _Shard:
    shard_id = context[0].as_py()
    shard_units = np.arange(shard_id, layout.units, layout.shards)

    def count_by_class(packed_pairs: pa.Scalar, packed_counts: pa.Scalar) -> np.ndarray:
        local_idx, neighbours, counts = _split(packed_pairs, packed_counts, layout)
        columns = np.where(
            shard_units[local_idx] == neighbours, classes, lookup_classes(neighbours)
        )
        sums = np.bincount(
            local_idx * (classes + 1) + columns,
            counts,
            len(shard_units) * (classes + 1),
        )
        return sums.reshape(len(shard_units), classes + 1)

    next_counts = count_by_class(*context[1:3])
    prev_counts = count_by_class(*context[3:])
    return _Shard(
        shard_id,
        lookup_classes(shard_units),
        next_counts[:, :-1],
        prev_counts[:, :-1],
        next_counts[:, -1],
    )


def _broadcast_shard_mapper(
    contexts: DataFrame, assignments_df: DataFrame, layout: Layout, classes: int
) -> _ShardMap:
    """Return a shard mapper that sends the full unit-to-class lookup to every task."""
    class_lookup = np.zeros(layout.units, np.min_scalar_type(classes))
    for shard, shard_classes in _rows(assignments_df.toArrow().to_batches()):
        class_lookup[shard.as_py() :: layout.shards] = shard_classes.values

    def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
        return (
            _build_shard(context, class_lookup.take, layout, classes)
            for context in _rows(batches)
        )

    return lambda func, schema: contexts.mapInArrow(
        lambda batches: func(iter_shards(batches)), schema
    )


def _join_shard_mapper(
    contexts: DataFrame, assignments_df: DataFrame, layout: Layout, classes: int
) -> _ShardMap:
    """Return a shard mapper that joins each shard to only its units' and neighbours' classes."""

    def list_required_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, *buffers in _rows(batches):
            shard_units = np.arange(shard.as_py(), layout.units, layout.shards)
            neighbours = (
                _split(*side, layout)[1] for side in (buffers[:2], buffers[2:])
            )
            units = np.unique(np.concatenate([shard_units, *neighbours]))
            yield pa.record_batch(
                {"shard": pa.repeat(shard, len(units)), "unit": units}
            )

    def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
        for *context, class_lookup in _rows(batches):
            units, unit_classes = (
                column.to_numpy() for column in class_lookup.values.flatten()
            )
            yield _build_shard(
                context,
                lambda unit_ids: unit_classes[units.searchsorted(unit_ids)],
                layout,
                classes,
            )

    lookup_df = contexts.mapInArrow(list_required_units, "shard int, unit bigint")
    lookup_df = lookup_df.join(
        _explode_assignments(assignments_df, layout).hint("merge"), "unit"
    )
    lookup_df = lookup_df.groupBy("shard").agg(_collect_sorted_classes().alias("known"))
    joined_df = contexts.join(
        materialize(lookup_df, "neighbour-classes").hint("merge"), "shard"
    )
    return lambda func, schema: joined_df.mapInArrow(
        lambda batches: func(iter_shards(batches)), schema
    )


def _count_class_bigrams(map_shards: _ShardMap, classes: int) -> np.ndarray:
    def count_partition(shards: Iterator[_Shard]) -> Iterator[pa.RecordBatch]:
        bigrams = np.zeros((classes, classes))
        for shard in shards:
            np.add.at(bigrams, (shard.classes, shard.classes), shard.loops)
            np.add.at(bigrams, shard.classes, shard.after)
        yield pa.record_batch({"bigrams": [bigrams.tobytes()]})

    partial_counts = (
        np.frombuffer(buffer)
        for (buffer,) in map_shards(count_partition, "bigrams binary").collect()
    )
    return sum(partial_counts, np.zeros(classes * classes)).reshape(classes, classes)


def _run_exchange_sweep(
    map_shards: _ShardMap, layout: Layout, class_bigrams: np.ndarray, sweep: int
) -> DataFrame:
    """Run the sweep with zero-based index ``sweep`` and return each shard's proposed classes."""

    def reassign_units(shard: _Shard) -> pa.RecordBatch:
        shard_id, classes, next_counts, prev_counts, self_loops = shard
        bigrams = class_bigrams.copy()
        new_classes = classes.astype(np.int32)

        def update_counts(i: int, sign: int) -> None:
            bigrams[new_classes[i]] += sign * next_counts[i]
            bigrams[:, new_classes[i]] += sign * prev_counts[i]
            bigrams[new_classes[i], new_classes[i]] += sign * self_loops[i]

        is_sampled = np.fromiter(
            _random_draws(shard_id, layout, sweep), float, len(new_classes)
        ) < 2 / (2 + sweep)
        for i in np.flatnonzero(
            is_sampled & (new_classes > 0) & next_counts.any(axis=1)
        ):
            update_counts(i, -1)
            new_classes[i] = (
                1
                + likelihood_gains(
                    bigrams, next_counts[i], prev_counts[i], self_loops[i]
                )[1:].argmax()
            )
            update_counts(i, 1)
        return pa.record_batch(
            {"shard": pa.array([shard_id], pa.int32()), "classes": [new_classes]}
        )

    proposed_df = map_shards(
        lambda shards: map(reassign_units, shards), "shard int, classes array<int>"
    )
    return materialize(proposed_df, "classes")


def _random_draws(shard_id: int, layout: Layout, sweep: int) -> Iterator[float]:
    """Yield a shard's values from a single seeded random sequence indexed by sweep and unit."""
    rng = np.random.default_rng(0)
    rng.bit_generator.advance(sweep * layout.units + shard_id)
    while True:
        yield rng.random()
        rng.bit_generator.advance(layout.shards - 1)
