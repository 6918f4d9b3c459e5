"""Pack tokenised documents into a small number of training sequences without unnecessary splits.

Spark tokenises the documents, splits them into pieces and builds a histogram of piece lengths. The
packing plan for that histogram (see :mod:`clickmill.llm.patterns`) has numbered slots for every
length, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from clickmill.functions.sql import quote
from clickmill.llm import patterns
from clickmill.llm.texts import places, utf8, with_analysis
from clickmill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from clickmill.operators.ordering import SLICE, with_position
from clickmill.sources.buffers import binary_from_offsets, sizes_to_offsets
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import materialize

DEFAULT_SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Pieces of each length are ranked across this many salt buckets to limit skew from common lengths.
NUM_SALT_BUCKETS = 256
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "length bigint, first bigint, end bigint, run bigint, sequence bigint, offset bigint"


def split_documents(
    docs: DataFrame,
    tokenizer_path: str | Path | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise and split documents into rows of key, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split; the first piece may be shorter and the rest are
    full. ``ids`` holds little-endian unsigned 32-bit integers. Rows are processed independently,
    even with null or duplicate keys, and other columns are ignored.

    ``tokenizer_path`` is the JSON file of a ``tokenizers`` model, by default ``byte_bpe_50k.json``
    in the ``TOKENIZER_DIR`` directory. The file is only needed on the driver.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")

    def make_splitter():
        encoder = Encoder(tokenizer_json)

        def split_batch(texts: pa.Array) -> list:
            ids, bounds = encoder.encode(texts)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            piece_indices = places(piece_counts)
            ends = (
                np.repeat(doc_lengths - capacity * (piece_counts - 1), piece_counts)
                + capacity * piece_indices
            )
            lengths = np.minimum(ends, capacity)
            token_bytes = np.insert(ids, bounds[1:], eos_token_id).view(np.uint8)
            contents = binary_from_offsets(
                token_bytes, sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary())
            columns = [
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
                contents,
            ]
            pieces = pa.StructArray.from_arrays(
                columns, ["piece", "start", "length", "ids"]
            )
            return [pa.ListArray.from_arrays(sizes_to_offsets(piece_counts), pieces)]

        return split_batch

    input_df = docs.select(
        col(quote(key_col)).alias("id"), utf8(text_col).alias("text")
    )
    split_df = with_analysis(
        input_df, "text", f"pieces array<struct<{_PIECE_SCHEMA}>>", make_splitter
    )
    return split_df.select(col("id").alias(key_col), inline("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and a contiguous ``offset``.

    Every row gets its own slot, including duplicates. Other columns are preserved unless their
    names collide with an output column. Rows of equal length are ordered by hash, so the result is
    independent of row order and partitioning. Raises ``ValueError`` if a length is null or outside
    the range 1 to ``capacity``.
    """
    input_df = pieces.drop("sequence_id", "offset")
    df = input_df.select(
        col("length").cast("bigint").alias("length"), struct("*").alias("row")
    )
    df = materialize(df.withColumn("draw", xxhash64("row")), "pieces")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} rows have no length between 1 and {capacity}")

    # The plan is small enough to broadcast: a few rows for each length up to the capacity.
    plan_df = broadcast(
        create_local_dataframe(
            df.sparkSession, _places(patterns.plan(histogram)), _PLACEMENT_SCHEMA
        )
    )
    salted_df = df.withColumn(SLICE, pmod("draw", lit(NUM_SALT_BUCKETS)))
    ranked_df = with_position(salted_df, ["draw"], ["length"], "rank")
    return (
        ranked_df.join(plan_df, "length")
        .filter("rank >= first AND rank < end")
        .selectExpr(
            "row.*",
            "sequence + (rank - first) DIV run AS sequence_id",
            "offset + (rank - first) % run * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its piece ``lengths`` and concatenated ``ids``."""
    parts = array_sort(collect_list(struct("offset", "length", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _places(plan: list[tuple[patterns.Pattern, int]]) -> Iterator[tuple]:
    """Yield placement rows that map rank ranges of each length to sequences.

    Each sequence in a range takes ``run`` consecutive pieces, starting at ``offset``.
    """
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, run in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + run * num_sequences, run, sequence_id, offset
            next_rank[length] += run * num_sequences
            offset += run * length
        sequence_id += num_sequences
