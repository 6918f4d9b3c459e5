"""Skew-aware joins against lookup tables that may grow with the data.

A table is broadcast only after its size has been measured. Above the broadcast limit, only the
entries for the few hot keys are broadcast, and the remaining, unskewed rows use a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from clickmill.functions.sql import (
    named_expressions,
    literal,
    quote,
    quote_all,
    with_expressions,
)
from clickmill.operators import block_lookup
from clickmill.sources.workspace import materialize

BROADCAST_LIMIT_KEY = "spark.clickmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# A broadcast needs several times its size in memory to build, and is retained until garbage
# collection. Jobs with many consecutive lookups use this lower limit for each one.
SMALL_BROADCAST_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 32
# A key is hot if it occurs at least HOT_KEY_THRESHOLD times in about HOT_KEY_SAMPLE_SIZE sampled
# rows. This caps hot keys at roughly 20,000, and any other key at roughly 1/20,000 of the rows.
HOT_KEY_SAMPLE_SIZE = 400_000
HOT_KEY_THRESHOLD = 20
# Whole-stage codegen fuses a chain of joins into one method, and the JVM does not JIT-compile
# methods above 8 KB. A no-op coalesce breaks the chain without a shuffle.
JOINS_PER_METHOD = 13
_KEEP_ALL_PARTITIONS = 2**30
# Bloom filter size in 64-bit words. Each word can hold a few keys at a low false positive rate.
BLOOM_FILTER_WORDS = 1 << 18


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame, max_bytes: float = math.inf) -> bool:
    """Measure a table and return whether it is small enough to broadcast."""
    size_bytes = table.selectExpr(f"sum({_row_bytes(table)})").first()[0]
    return (size_bytes or 0) <= min(max_bytes, broadcast_limit(table.sparkSession))


def attach(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    skewed_like: DataFrame | None = None,
    max_bytes: float = math.inf,
) -> DataFrame:
    """Left-join ``rows`` to a materialized table with unique join keys; null keys never match.

    If ``rows`` is expensive to compute, pass a materialized table as ``skewed_like`` to sample for
    hot keys instead. ``max_bytes`` lowers the broadcast limit for this lookup.
    """
    if fits_broadcast(table, max_bytes):
        return rows.join(broadcast(table), list(keys), "left")
    keys = list(keys)
    sample = _sample(rows if skewed_like is None else skewed_like, HOT_KEY_SAMPLE_SIZE)
    hot_key_counts = (
        sample.groupBy(*keys).count().filter(f"count >= {HOT_KEY_THRESHOLD}")
    )
    hot_keys = broadcast(
        materialize(hot_key_counts.select(struct(*keys).alias("_hot")), "hot-keys")
    )
    is_hot = struct(*keys) == col("_hot")
    hot_entries = broadcast(table.join(hot_keys, is_hot, "left_semi"))
    hot_rows = rows.join(hot_keys, is_hot, "left_semi").join(hot_entries, keys, "left")
    other_rows = rows.join(hot_keys, is_hot, "left_anti").join(
        table.hint("merge"), keys, "left"
    )
    return hot_rows.unionByName(other_rows)


def prefilter_by_keys(keys_df: DataFrame, table: DataFrame) -> DataFrame:
    """Prefilter a large table with a broadcast semi join against a materialized set of keys.

    This takes one scan and no shuffle. If the keys are too large to broadcast, the table is
    returned unfiltered.
    """
    return (
        table.join(broadcast(keys_df), keys_df.columns, "semi")
        if fits_broadcast(keys_df)
        else table
    )


def apply_bloom_filter(
    table: DataFrame, hashes: DataFrame, hash_column: str, invert: bool = False
) -> DataFrame:
    """Return rows whose ``hash_column`` value is in ``hashes``, plus a few false positives.

    The table is not shuffled, and the broadcast Bloom filter has a fixed size. ``invert``
    returns the exact complement instead.
    """
    word_index = f"{quote(hash_column)} & {BLOOM_FILTER_WORDS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int({quote(hash_column)} >> {shift} & 63))"
        for shift in (32, 38, 44)
    )
    bloom_filter = hashes.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"_word = ({word_index}) AND (({bitmask}) & ~_bits) = 0")
    return table.join(
        broadcast(bloom_filter), might_contain, "anti" if invert else "semi"
    )


class LookupTable:
    """A materialized table mapping ``(field, token)`` to one ``value``, for enriching wide rows.

    If the entries have a ``row_count`` column, it is used to detect hot tokens, which avoids
    materializing the input rows.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._counted = entries if "row_count" in entries.columns else None
        self.entries = entries.select("field", "token", "value")
        sizes = self.entries.groupBy("field").agg(
            expr(f"sum({_row_bytes(self.entries)})")
        )
        self._field_bytes = dict(sizes.collect())

    def look_up(
        self,
        rows: DataFrame,
        fields: Sequence[str],
        primary_key: Sequence[str],
        reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ) -> DataFrame:
        """Replace the token in each string field with its lookup value, or null if unmatched.

        ``primary_key`` identifies a row. The smallest fields share one broadcast and need no
        shuffle; for the other fields, only the tokens are extracted and shuffled for the lookup.

        ``reduce_fn`` receives the rows and the fields just looked up, and may sum and drop those
        fields. It runs on the small fields first, which narrows the rows before the shuffle lookup.
        """
        small_fields, large_fields = self.split_by_size(fields)
        if reduce_fn is None:
            return self.through_broadcast(
                self.through_shuffle(rows, large_fields, primary_key), small_fields
            )
        reduced_df = reduce_fn(self.through_broadcast(rows, small_fields), small_fields)
        return reduce_fn(
            self.through_shuffle(reduced_df, large_fields, primary_key), large_fields
        )

    def split_by_size(self, fields: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split fields into the smallest ones that fit in a single broadcast and the rest."""
        small_fields = []
        remaining_bytes = broadcast_limit(self.entries.sparkSession)
        for field in sorted(fields, key=lambda name: self._field_bytes.get(name, 0)):
            remaining_bytes -= self._field_bytes.get(field, 0)
            if remaining_bytes >= 0:
                small_fields.append(field)
        return small_fields, [field for field in fields if field not in small_fields]

    def through_broadcast(self, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Look up the small fields from :meth:`split_by_size` using broadcast joins."""
        if not fields:
            return rows
        # A single numeric join key for all fields lets Spark build its fastest hash table once and
        # reuse it. Tokens are also compared, with a range predicate to keep them out of that key.
        hash_expr = f"xxhash64(token) ^ (array_position({literal(fields)}, field) - 1)"
        entries = self.entries.filter(col("field").isin(*fields))
        entries = broadcast(entries.selectExpr(hash_expr, "token", "value"))
        joined_df = rows
        for i, field in enumerate(fields):
            if i % JOINS_PER_METHOD == 0:
                joined_df = joined_df.coalesce(_KEEP_ALL_PARTITIONS)
            key = f"_key_{i}"
            token = f"_entry_{i}"
            column = quote(field)
            condition = f"{key} = xxhash64({column}) ^ {i} AND {token} BETWEEN {column} AND {column}"
            joined_df = joined_df.join(
                entries.toDF(key, token, f"_value_{i}"), expr(condition), "left"
            )
        value_exprs = {field: f"_value_{i}" for i, field in enumerate(fields)}
        columns = (
            f"{value_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in rows.columns
        )
        return joined_df.selectExpr(*columns).coalesce(_KEEP_ALL_PARTITIONS)

    def through_shuffle(
        self, rows: DataFrame, fields: Sequence[str], primary_key: Sequence[str]
    ) -> DataFrame:
        """Look up fields of any size using a shuffle join.

        If token counts are available, ``rows`` is scanned once for these fields and once for the
        rest. Otherwise it is materialized in blocks; see :mod:`clickmill.operators.block_lookup`.
        """
        if not fields:
            return rows
        join_keys = ["_field_no", "_token"]

        def unpivot_tokens(wide_df: DataFrame) -> DataFrame:
            explode_expr = (
                f"posexplode(array({quote_all(fields)})) AS (_field_no, _token)"
            )
            return wide_df.select(*primary_key, expr(explode_expr)).filter(
                "_token IS NOT NULL"
            )

        def select_with_join_keys(table: DataFrame, column: str) -> DataFrame:
            index_expr = (
                f"int(array_position({literal(fields)}, field) - 1) AS _field_no"
            )
            filtered_df = table.filter(col("field").isin(fields))
            return filtered_df.selectExpr(index_expr, "token AS _token", column)

        entries = select_with_join_keys(self.entries, "value AS _value")
        if self._counted is None:
            blocks = block_lookup.store_blocks(rows, fields)
            requests = block_lookup.build_lookup_requests(blocks)
            if (
                blocks.selectExpr("sum(token_count)").first()[0] or 0
            ) <= HOT_KEY_SAMPLE_SIZE:
                # Avoid shuffling all entries for a small input, such as a streaming micro-batch.
                entries = prefilter_by_keys(requests.select(join_keys), entries)
            matched_df = requests.join(entries.hint("merge"), join_keys)
            return block_lookup.apply_lookup_values(
                blocks, matched_df, rows.schema, fields
            )
        counts = select_with_join_keys(self._counted, "row_count")
        frequency = col("row_count") / counts.agg(F.sum("row_count")).scalar()
        scaled_counts = counts.withColumn("count", frequency * HOT_KEY_SAMPLE_SIZE)
        hot_tokens = scaled_counts.filter(f"count >= {HOT_KEY_THRESHOLD}").select(
            join_keys
        )
        hot_tokens = broadcast(rows.sparkSession.createDataFrame(hot_tokens.toArrow()))
        hot_tokens = hot_tokens.join(
            entries.join(hot_tokens, join_keys, "semi"), join_keys, "left"
        )
        hot_tokens = broadcast(
            hot_tokens.selectExpr(*join_keys, "_value AS _hot_value", "true AS _hot")
        )
        # Hot tokens get their value from the broadcast and are salted by primary key to avoid skew.
        joined_df = with_expressions(
            unpivot_tokens(rows).join(hot_tokens, join_keys, "left"),
            _spread=f"if(_hot, xxhash64({quote_all(primary_key)}), 0L)",
        )
        shuffle_entries = with_expressions(
            entries, _spread="bigint(_token IS NULL)"
        ).hint("merge")
        joined_df = joined_df.join(shuffle_entries, [*join_keys, "_spread"], "left")
        joined_df = with_expressions(joined_df, _value="if(_hot, _hot_value, _value)")
        values_by_row = joined_df.groupBy(*primary_key).agg(
            *named_expressions(
                _found="map_from_entries(collect_list(struct(_field_no, _value)))"
            )
        )
        value_exprs = {field: f"_found[{i}]" for i, field in enumerate(fields)}
        return with_expressions(
            rows.join(values_by_row, list(primary_key), "left"), value_exprs
        ).select(rows.columns)


def _sample(rows: DataFrame, sample_size: int) -> DataFrame:
    return rows.sample(min(1.0, sample_size / max(rows.count(), 1)), seed=0)


def _row_bytes(table: DataFrame) -> str:
    column_bytes = " + ".join(
        _value_bytes(quote(field.name), field.dataType) for field in table.schema
    )
    return f"{ROW_OVERHEAD_BYTES}L + {column_bytes}"


def _value_bytes(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes(f"{value_expr}.{quote(f.name)}", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8 + 8 * coalesce(array_size({value_expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes("item", data_type.elementType)
        return f"8 + coalesce(aggregate({value_expr}, 0L, (total, item) -> total + {element_bytes}), 0)"
    return "8"
