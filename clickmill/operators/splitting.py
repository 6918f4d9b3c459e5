"""Sampling, folds, shards, epochs and batches. Sampling is deterministic per seed and key."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clickmill.functions.draws import DEFAULT_SEED, random_bits, uniform
from clickmill.functions.losses import class_weight, is_binary
from clickmill.functions.sql import literal, quote, with_expressions
from clickmill.operators.counting import label_counts
from clickmill.operators.joins import attach
from clickmill.operators.ordering import SLICE, slice_bits, with_position, with_slices
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import materialize

# Holdout fold for single-model training, and the holdout and training filter predicates.
HELD_OUT_FOLD = 0
HELD_OUT = f"fold = {HELD_OUT_FOLD}"
TRAINING = f"fold != {HELD_OUT_FOLD}"
# Folds are assigned on the driver for up to this many shards, and on the cluster above that.
MAX_LISTED_SHARDS = 10_000


def filter_labelled(rows: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return rows.filter(f"{quote(label)} IN (0, 1)")


def filter_rows(
    rows: DataFrame,
    label: str,
    value: int,
    present: Sequence[str] = (),
    missing: Sequence[str] = (),
) -> DataFrame:
    """Filter by label value, requiring non-null ``present`` fields and null ``missing`` fields."""
    conditions = [
        f"{quote(label)} = {literal(value)}",
        *(f"{quote(field)} IS NOT NULL" for field in present),
        *(f"{quote(field)} IS NULL" for field in missing),
    ]
    return rows.filter(" AND ".join(conditions))


def union_datasets(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def balance_classes(
    rows: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all clicks and sample non-clicks with probability clicks / non-clicks."""
    counts = label_counts(rows, label).first()
    return downsample_negatives(
        rows, label, key, counts.clicked / max(counts.non_clicked, 1), seed
    )


def downsample_negatives(
    rows: DataFrame, label: str, key: str, rate: float, seed: int
) -> DataFrame:
    """Keep all clicks and sample non-clicks with probability ``rate``."""
    is_sampled = f"{uniform('balance', seed, key)} < {literal(rate)}"
    return filter_labelled(rows, label).filter(f"{quote(label)} = 1 OR {is_sampled}")


def with_random_fold(
    rows: DataFrame, key: str, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly random ``fold`` from 1 to ``folds``."""
    return with_expressions(
        rows, fold=f"int({uniform('fold', seed, key)} * {folds}) + 1"
    )


def shard_folds(rows: DataFrame, folds: int, shard: str = "shard") -> DataFrame:
    """Return ``(shard, fold)``, assigning distinct shards round-robin in ascending order."""
    shards = with_expressions(
        rows.select(shard).distinct(), {SLICE: f"shiftright({quote(shard)}, 16)"}
    )
    numbered = with_position(shards, [quote(shard)])
    return numbered.selectExpr(quote(shard), f"int(position % {folds}) AS fold")


def with_shard_fold(
    rows: DataFrame,
    folds: int,
    shard: str = "shard",
    shards_df: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based ``fold`` by shard, so that no shard is split across folds.

    If ``rows`` is expensive to scan, pass a materialized table with the same shards as
    ``shards_df``.
    """
    shards_df = rows if shards_df is None else shards_df
    shard_ids = sorted(shards_df.select(shard).distinct().take(MAX_LISTED_SHARDS + 1))
    if len(shard_ids) > MAX_LISTED_SHARDS:
        return attach(
            rows,
            materialize(shard_folds(shards_df, folds, shard), "shard-folds"),
            [shard],
        )
    assignments = [(shard_id, i % folds) for i, (shard_id,) in enumerate(shard_ids)]
    schema = f"{quote(shard)} {dict(rows.dtypes)[shard]}, fold int"
    return rows.join(
        broadcast(create_local_dataframe(rows.sparkSession, assignments, schema)),
        shard,
        "left",
    )


def with_class_weight(
    rows: DataFrame, label: str, weights: tuple[float, float]
) -> DataFrame:
    """Add a class ``weight`` column, which is null unless the label is 0 or 1."""
    return with_expressions(rows, weight=class_weight(quote(label), weights))


def with_holdout_split(
    rows: DataFrame, fold: int, label: str, weights: tuple[float, float]
) -> DataFrame:
    """Add ``role`` and ``weight``, holding out ``fold``. Only training rows get class weights."""
    is_holdout = f"fold = {fold}"
    return with_expressions(
        with_class_weight(rows, label, weights),
        role=f"if({is_holdout}, 'validation', 'train')",
        weight=f"if({is_holdout} AND {is_binary(quote(label))}, 1D, weight)",
    )


def with_new_shard(rows: DataFrame, key: Sequence[str], lines: int) -> DataFrame:
    """Add ``new_shard`` and ``new_line_no`` in key order, with ``lines`` rows per shard."""
    return with_expressions(
        with_position(rows, [*map(quote, key)], name="_position"),
        new_shard=f"int(_position div {lines})",
        new_line_no=f"int(_position % {lines}) + 1",
    ).drop("_position")


def epoch_batches(rows: DataFrame, key: str, epochs: int, batch_size: int) -> DataFrame:
    """Repeat and batch the rows in key order, adding ``epoch``, ``batch_no`` and ``place``.

    A batch can span two epochs. Only the final batch is dropped if it is incomplete.
    """
    row_count = rows.count()
    sliced = with_slices(rows, (), [quote(key)], row_count)
    repeated = _with_epochs(
        with_position(sliced, [quote(key)], name="_position"), epochs
    )
    offset = f"(epoch * bigint({row_count}) + _position)"
    batched = with_expressions(
        repeated,
        batch_no=f"{offset} div {batch_size}",
        place=f"int({offset} % {batch_size})",
    )
    return batched.filter(f"batch_no < {epochs * row_count // batch_size}").drop(
        "_position"
    )


def shuffle_rows(
    rows: DataFrame, key: str, epochs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeat the rows per ``epoch`` and add ``place``, the shuffled position within the epoch."""
    num_bits = slice_bits(rows.sparkSession, rows.count())
    randomized = with_expressions(
        _with_epochs(rows, epochs), _draw=random_bits("shuffle", seed, "epoch", key)
    )
    # The random values are uniform, so their leading bits give balanced slices without sampling.
    sliced = with_expressions(
        randomized, {SLICE: f"shiftright(_draw, {64 - num_bits})"}
    )
    return with_position(sliced, ["_draw", quote(key)], ["epoch"], "place").drop(
        "_draw"
    )


def _with_epochs(rows: DataFrame, epochs: int) -> DataFrame:
    return rows.selectExpr(f"explode({literal(list(range(epochs)))}) AS epoch", "*")
