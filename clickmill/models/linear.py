"""Distributed logistic regression: the click model's linear component, fitted to convergence.

The objective is the mean class-weighted log loss plus an L2 penalty on all weights but the bias.
Rows are packed into blocks, each with its own dictionary encoding of tokens, and weights are
hash-partitioned into shards. The mapping between blocks and shards is computed once, so each pass
shuffles only arrays of the required weights and their gradients. No token becomes a hot key, and no
process holds all weights; see :mod:`clickmill.models.quasi_newton`.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from clickmill.functions.features import fill_missing_token
from clickmill.functions.sql import (
    array_of,
    named_expressions,
    literal,
    quote,
    with_expressions,
)
from clickmill.models.networks import sigmoid
from clickmill.models.quasi_newton import minimize, side_by_side
from clickmill.operators.cleaning import scale_numeric
from clickmill.operators.counting import field_name, label_counts
from clickmill.operators.splitting import filter_labelled
from clickmill.operators.statistics import moments
from clickmill.sources.buffers import to_matrix
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import PACKED_WRITE_OPTIONS, materialize
from clickmill.spec import FeatureSpec

BIAS = "bias"
BATCHES_PER_BLOCK = 10
BLOCKS_PER_TASK = 4
# Approximate number of weights a shard sends across all blocks, which also bounds its size.
USES_PER_SHARD = 250_000
_FEATURE_SCHEMA = "field_no int, token string, row_count bigint"
_FEATURES_SCHEMA = f"features array<struct<{_FEATURE_SCHEMA}>>"
_BLOCK_SCHEMA = f"labels binary, numbers binary, places binary, {_FEATURES_SCHEMA}"
# A link maps block-local feature indices (``places``) to their ``offsets`` in a shard.
_LINK_TYPE = pa.struct(
    {"block": pa.string(), "places": pa.binary(), "offsets": pa.binary()}
)
_LINKS_SCHEMA = "links array<struct<block: string, places: binary, offsets: binary>>"
_SHARD_SCHEMA = f"shard int, {_FEATURES_SCHEMA}, penalized binary, {_LINKS_SCHEMA}"
_WRITE_OPTIONS = PACKED_WRITE_OPTIONS | {"compression": "zstd"}


@dataclass(frozen=True)
class LinearFit:
    """Fitted weights as ``(field, token, row_count, weight)``, and the objective per iteration.

    ``token`` is empty for numeric features and the bias.
    """

    weights: DataFrame
    objectives: list[float]


@dataclass(frozen=True)
class LinearProblem:
    """Feature spec and settings for minimizing the objective to within ``tolerance``."""

    spec: FeatureSpec
    class_weights: tuple[float, float] = (0.25, 0.75)
    l2: float = 0.0001
    tolerance: float = 0.0008
    max_passes: int = 300

    def fit(self, df: DataFrame) -> LinearFit:
        """Fit one weight per standardized numeric feature and per token on the labelled rows.

        All weights are 0 unless both labels occur. Raises ``NotConverged`` after ``max_passes``.
        """
        spark, spec = df.sparkSession, self.spec
        df = filter_labelled(df, spec.label)
        counts = label_counts(df, spec.label).first()
        blocks = self._blocks(df)
        feature_refs = blocks.selectExpr(
            "block", "posexplode(features) AS (place, feature)"
        )
        feature_refs = feature_refs.select("block", "place", "feature.*")
        if counts.clicked and counts.non_clicked:
            weights, objectives = self._solve(blocks, feature_refs, counts.total)
        else:
            dense_features = [(i, "", 0) for i in range(1 + len(spec.numbers))]
            features = create_local_dataframe(
                spark, dense_features, _FEATURE_SCHEMA
            ).union(feature_refs.drop("block", "place"))
            agg_exprs = named_expressions(row_count="sum(row_count)", weight="0D")
            weights = features.groupBy("field_no", "token").agg(*agg_exprs)
            objectives = []
        named_weights = with_expressions(
            weights, field=field_name((BIAS, *spec.fields))
        )
        return LinearFit(
            named_weights.select("field", "token", "row_count", "weight"), objectives
        )

    def _blocks(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        not_null_flags = array_of(
            f"{quote(column)} IS NOT NULL" for column in spec.numbers
        )
        flagged = with_expressions(df, _present=f"cast({not_null_flags} AS array<int>)")
        scaled = scale_numeric(
            flagged, moments(df, spec.numbers), spec.numbers, "standard"
        )
        inputs = named_expressions(
            label=f"tinyint({quote(spec.label)})",
            numbers=f"cast({array_of(map(quote, spec.numbers))} AS array<double>)",
            present="_present",
        )
        tokens = [expr(fill_missing_token(quote(column))) for column in spec.categories]
        blocks = scaled.select(*inputs, *tokens).toDF(*map(str, range(3 + len(tokens))))
        blocks = blocks.mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        blocks_with_id = with_expressions(
            blocks, block="string(monotonically_increasing_id())"
        )
        return materialize(blocks_with_id, "blocks", _WRITE_OPTIONS)

    def _solve(
        self, blocks: DataFrame, feature_refs: DataFrame, row_count: int
    ) -> tuple[DataFrame, list[float]]:
        spark = blocks.sparkSession
        l2 = self.l2
        loss_weights = np.array(self.class_weights) / row_count
        n_blocks, n_refs = blocks.selectExpr(
            "count(*)", "sum(size(features.field_no))"
        ).first()
        n_tasks = max(
            min(n_blocks, spark.sparkContext.defaultParallelism),
            n_blocks // BLOCKS_PER_TASK,
        )
        n_shards = math.ceil(n_refs / USES_PER_SHARD)
        sharded = with_expressions(
            feature_refs, shard=f"int(pmod(xxhash64(field_no, token), {n_shards}))"
        )
        shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
        shards = materialize(
            shards.applyInArrow(_build_shard_index, _SHARD_SCHEMA),
            "shards",
            _WRITE_OPTIONS,
        )

        def partition_and_cache(df: DataFrame, n_partitions: int) -> RDD:
            keyed = df.rdd.keyBy(lambda row: row[0]).partitionBy(n_partitions)
            cached = side_by_side(keyed).persist(StorageLevel.MEMORY_AND_DISK)
            # Cache eagerly: a task populating several caches would need a Python process for each.
            cached.count()
            return cached

        links = shards.selectExpr("shard", "inline(links)")
        shard_index = partition_and_cache(shards.drop("features"), n_shards)
        examples = partition_and_cache(
            blocks.select("block", "labels", "numbers", "places"), n_tasks
        )
        routes = partition_and_cache(links.select("block", "shard", "places"), n_tasks)

        def compute_gradients(weights: RDD) -> RDD:
            scattered = (
                side_by_side(shard_index, weights)
                .values()
                .flatMap(_scatter_weights)
                .partitionBy(n_tasks)
            )
            inputs = side_by_side(examples, routes, scattered).values()
            partials = inputs.flatMap(
                lambda group: _compute_block_gradients(group, loss_weights)
            ).partitionBy(n_shards)
            return side_by_side(shard_index, weights, partials).mapValues(
                lambda group: _sum_shard_gradients(group, l2)
            )

        initial_weights = shard_index.mapValues(
            lambda group: np.zeros(len(group[0].penalized))
        )
        try:
            solution, objectives = minimize(
                spark,
                compute_gradients,
                initial_weights,
                l2,
                self.tolerance,
                self.max_passes,
            )
        finally:
            for cached in (shard_index, examples, routes):
                cached.unpersist()
        joined = shards.select("shard", "features").join(
            solution.hint("merge"), "shard"
        )
        exploded = joined.selectExpr(
            "inline(arrays_zip(features, weights)) AS (feature, weight)"
        )
        return exploded.select("feature.*", "weight"), objectives


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block; ``features`` lists the bias, numeric features and distinct tokens."""
    while block_batches := list(itertools.islice(batches, BATCHES_PER_BLOCK)):
        block = pa.Table.from_batches(block_batches)
        labels, numbers, not_null, *categories = (
            col.combine_chunks() for col in block.columns
        )
        width = len(numbers[0])
        tokens = [pa.array([""], pa.string())] * (1 + width)
        counts = [[len(block)], to_matrix(not_null, width).sum(axis=0)]
        token_indices = []
        for encoded in map(pa.Array.dictionary_encode, categories):
            token_indices.append(encoded.indices.to_numpy() + sum(map(len, tokens)))
            tokens.append(encoded.dictionary.cast(pa.string()))
            counts.append(np.bincount(encoded.indices))
        fields = np.repeat(np.arange(len(tokens), dtype=np.int32), [*map(len, tokens)])
        columns = (
            fields,
            pa.concat_arrays(tokens),
            np.concatenate(counts).astype(np.int64),
        )
        features = pa.StructArray.from_arrays(
            columns, ["field_no", "token", "row_count"]
        )
        dense_values = np.insert(np.nan_to_num(to_matrix(numbers, width)), 0, 1, axis=1)
        yield pa.record_batch(
            {
                "labels": [labels.to_numpy().tobytes()],
                "numbers": [_compress_array(dense_values)],
                "places": [_compress_array(np.array(token_indices, np.int32))],
                "features": pa.ListArray.from_arrays([0, len(features)], features),
            }
        )


def _compress_array(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _decompress_array(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.input_stream(pa.py_buffer(data), compression="zstd").read(), dtype
    )


def _build_shard_index(refs: pa.Table) -> pa.Table:
    """Build one row with a shard's distinct ``features`` and a link to each block that uses them."""
    refs = refs.sort_by([("block", "ascending"), ("place", "ascending")])
    tokens, blocks = (
        refs[col].combine_chunks().dictionary_encode() for col in ("token", "block")
    )
    fields = refs["field_no"].to_numpy()
    indices = refs["place"].to_numpy()
    feature_keys = fields.astype(np.int64) << 32 | tokens.indices.to_numpy()
    _, first_idx, offsets = np.unique(
        feature_keys, return_index=True, return_inverse=True
    )
    counts = np.bincount(offsets, refs["row_count"].to_numpy()).astype(np.int64)
    features = (
        refs.select(["field_no", "token"])
        .take(first_idx)
        .append_column("row_count", [counts])
    )
    ends = np.cumsum(np.bincount(blocks.indices))
    link_columns = (
        blocks.dictionary.to_pylist(),
        np.split(indices, ends),
        np.split(offsets, ends),
    )
    links = [
        {
            "block": block,
            "places": block_idx.tobytes(),
            "offsets": shard_idx.astype(np.int32).tobytes(),
        }
        for block, block_idx, shard_idx in zip(*link_columns)
    ]
    columns = [column.combine_chunks() for column in features.columns]
    feature_structs = pa.StructArray.from_arrays(columns, features.column_names)
    return pa.table(
        {
            "shard": refs["shard"][:1],
            "features": pa.ListArray.from_arrays(
                [0, len(feature_structs)], feature_structs
            ),
            "penalized": [(fields[first_idx] > 0).tobytes()],
            "links": pa.array([links], pa.list_(_LINK_TYPE)),
        }
    )


def _scatter_weights(inputs: Sequence) -> Iterator[tuple]:
    """Yield ``(block, (shard, weights))`` for each block that uses weights from this shard."""
    (shard_row,), weights = inputs
    for link in shard_row.links:
        yield link.block, (
            shard_row.shard,
            weights[np.frombuffer(link.offsets, np.int32)],
        )


def _compute_block_gradients(
    inputs: Sequence, loss_weights: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(shard, (block, derivatives))`` for a block; only the bias shard receives the loss."""
    (block,), routes, *scattered = inputs
    indices_by_shard = {
        route.shard: np.frombuffer(route.places, np.int32) for route in routes
    }
    weights = np.empty(sum(map(len, indices_by_shard.values())))
    for shard, shard_weights in scattered:
        weights[indices_by_shard[shard]] = shard_weights
    gradient, hessian_diag, loss = _slopes(block, weights, loss_weights)
    for shard, idx in indices_by_shard.items():
        yield shard, (
            block.block,
            (gradient[idx], hessian_diag[idx], 0.0 if idx[0] else loss),
        )


def _sum_shard_gradients(inputs: Sequence, l2: float) -> tuple:
    """Return a shard's weights, L2 coefficients, gradient, Hessian diagonal and loss.

    Per-block results are summed in link order for determinism.
    """
    (shard_row,), weights, partials = *inputs[:2], dict(inputs[2:])
    (gradient, hessian_diag), loss = np.zeros((2, len(shard_row.penalized))), 0.0
    for link in shard_row.links:
        offsets = np.frombuffer(link.offsets, np.int32)
        partial = partials[link.block]
        gradient[offsets] += partial[0]
        hessian_diag[offsets] += partial[1]
        loss += partial[2]
    return (
        weights,
        l2 * np.frombuffer(shard_row.penalized, bool),
        gradient,
        hessian_diag,
        loss,
    )


def _slopes(
    block: Row, weights: np.ndarray, loss_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the gradient, Hessian diagonal and value of a block's weighted log loss."""
    labels = np.frombuffer(block.labels, np.int8)
    numbers = _decompress_array(block.numbers, np.float64).reshape(len(labels), -1)
    indices = _decompress_array(block.places, np.int32).reshape(-1, len(labels))
    logits = numbers @ weights[: numbers.shape[1]] + weights[indices].sum(axis=0)
    scores = sigmoid(logits)
    loss_weights = loss_weights[labels]

    def sum_by_feature(row_values: np.ndarray, dense_values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            indices.ravel(), np.tile(row_values, len(indices)), len(weights)
        )
        return np.concatenate(
            [row_values @ dense_values, sums[dense_values.shape[1] :]]
        )

    loss = loss_weights @ (np.logaddexp(0, logits) - labels * logits)
    gradient = sum_by_feature(loss_weights * (scores - labels), numbers)
    hessian_diag = sum_by_feature(
        loss_weights * scores * (1 - scores), np.square(numbers)
    )
    return gradient, hessian_diag, loss
