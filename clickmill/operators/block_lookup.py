"""Join a large lookup table to the token columns of wide rows, one block of rows at a time.

Tokens are deduplicated within each block before the lookup, which avoids hot keys and makes
frequent tokens cheap. Each block's rows are serialized into a single compressed binary value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from clickmill.sources.workspace import PACKED_WRITE_OPTIONS, new_scratch_path

BLOCK_BYTES = 32 << 20
BLOCK_ROWS = 100_000
BLOCKS_PER_TASK = 4
_BLOCK_SCHEMA = "content binary, token_count int, tokens array<array<string>>"


def store_blocks(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Materialize one row per ``block`` with its serialized rows and distinct tokens per field."""

    def serialize_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        tokens = []
        sink = pa.BufferOutputStream()
        for field in fields:
            encoded = (
                table[field].cast(pa.string()).combine_chunks().dictionary_encode()
            )
            table = table.set_column(
                table.column_names.index(field), field, encoded.indices
            )
            tokens.append(
                pa.ListArray.from_arrays(
                    [0, len(encoded.dictionary)], encoded.dictionary
                )
            )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        tokens = pa.concat_arrays(tokens)
        return pa.record_batch(
            {
                "content": [sink.getvalue().to_pybytes()],
                "token_count": np.int32([len(tokens.values)]),
                "tokens": pa.ListArray.from_arrays([0, len(tokens)], tokens),
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if (
                sum(b.nbytes for b in buffer) >= BLOCK_BYTES
                or sum(map(len, buffer)) >= BLOCK_ROWS
            ):
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    blocks_df = df.mapInArrow(pack, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    path = new_scratch_path(df.sparkSession, "blocks")
    blocks_df.write.options(**PACKED_WRITE_OPTIONS | {"compression": "zstd"}).parquet(
        path
    )
    return df.sparkSession.read.schema(blocks_df.schema).parquet(path)


def build_lookup_requests(blocks_df: DataFrame) -> DataFrame:
    """Explode each block's distinct tokens into ``(_asker, _field_no, _place, _token)`` rows."""
    per_field_df = blocks_df.selectExpr(
        "block AS _asker", "posexplode(tokens) AS (_field_no, own)"
    )
    return per_field_df.selectExpr(
        "_asker", "_field_no", "posexplode(own) AS (_place, _token)"
    )


def apply_lookup_values(
    blocks_df: DataFrame,
    lookup_df: DataFrame,
    schema: StructType,
    fields: Sequence[str],
) -> DataFrame:
    """Unpack the blocks, replacing each token with its lookup ``_value``, or null if unmatched."""

    def unpack(block: pa.Table, lookup: pa.Table) -> pa.Table:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        table = pa.ipc.open_stream(
            block["content"][0].as_buffer(), options=options
        ).read_all()
        for i, field in enumerate(fields):
            field_lookup = lookup.filter(pc.equal(lookup["_field_no"], i))
            values = field_lookup["_value"].take(
                pc.index_in(table[field], field_lookup["_place"])
            )
            table = table.set_column(table.column_names.index(field), field, values)
        return table

    dtype = lookup_df.schema["_value"].dataType
    out_schema = StructType(
        [StructField(f.name, dtype) if f.name in fields else f for f in schema]
    )
    num_blocks = blocks_df.count()
    cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    partitions = max(min(num_blocks, 2 * cores), num_blocks // BLOCKS_PER_TASK, 1)
    values_df = lookup_df.select("_asker", "_field_no", "_place", "_value").repartition(
        partitions, "_asker"
    )
    content_df = blocks_df.select("block", "content").repartition(partitions, "block")
    return (
        content_df.groupBy("block")
        .cogroup(values_df.groupBy("_asker"))
        .applyInArrow(unpack, out_schema)
    )
