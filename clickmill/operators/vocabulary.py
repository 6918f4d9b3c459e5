"""Vocabularies, kept as ``(field, token, ...)`` DataFrames because they grow with the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from clickmill.functions.features import fill_missing_token
from clickmill.functions.sql import named_expressions, literal, quote, with_expressions
from clickmill.operators.cleaning import impute_categorical
from clickmill.operators.counting import field_name, unpivot, value_counts
from clickmill.operators.joins import LookupTable
from clickmill.operators.ordering import with_position
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import materialize
from clickmill.spec import MISSING_TOKEN, UNKNOWN_TOKEN


def extract_tokens(
    df: DataFrame, fields: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot fields to ``(id_cols..., field, token)``, excluding nulls and the missing token."""
    return (
        unpivot(df, [*map(quote, fields)], id_cols)
        .filter(f"value != {literal(MISSING_TOKEN)}")
        .select(
            *id_cols,
            *named_expressions(field=field_name(fields), token="string(value)"),
        )
    )


def with_missing_token(
    tokens: DataFrame, groups: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Append a missing-token row for each field and each group in ``groups``."""
    missing_tokens = groups.selectExpr(
        "*",
        f"explode(cast({literal(fields)} AS array<string>)) AS field",
        f"{literal(MISSING_TOKEN)} AS token",
    )
    return tokens.unionByName(missing_tokens)


def build_vocabulary(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``(by..., field, token)`` rows, always including the missing token."""
    groups = (
        df.select(*by).distinct() if by else df.sparkSession.range(1, numPartitions=1)
    )
    tokens = extract_tokens(df, fields, by).distinct()
    return with_missing_token(tokens, groups.select(*by), fields)


def vocabulary_sizes(vocabulary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count tokens per group and field, returning ``(by..., field, vocab_size, missing_token)``."""
    sizes = vocabulary.groupBy(*by, "field").agg(count("*").alias("vocab_size"))
    return sizes.withColumn("missing_token", lit(MISSING_TOKEN))


def index_by_token(vocabulary: DataFrame) -> DataFrame:
    """Add a one-based ``idx`` per field in UTF-8 byte order; 0 is reserved for unknown tokens."""
    indexed = with_position(
        materialize(vocabulary, "vocabulary"), ["token"], ["field"], "idx"
    )
    return with_expressions(indexed, idx="idx + 1")


def merge_vocabularies(shard_vocabularies: DataFrame) -> DataFrame:
    """Merge vocabularies into ``(field, token, idx, shards)``, counting the shards per token."""
    merged = shard_vocabularies.groupBy("field", "token").agg(
        count("*").alias("shards")
    )
    return index_by_token(merged).select("field", "token", "idx", "shards")


def token_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(field, token, row_count)``, counting nulls as the missing token."""
    counts = value_counts(impute_categorical(df, fields), fields)
    return counts.selectExpr("field", "string(value) AS token", "row_count")


def index_by_frequency(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``(field, token, row_count, idx)``, indexed from 0 by descending frequency.

    Ties are broken by UTF-8 byte order.
    """
    return index_counts(token_counts(df, fields))


def index_counts(counts: DataFrame) -> DataFrame:
    """Index precomputed token counts as in :func:`index_by_frequency`."""
    counts = materialize(counts, "token-counts")
    return with_position(counts, ["-row_count", "token"], ["field"], "idx")


def look_up_indexes(
    df: DataFrame,
    vocabulary: DataFrame,
    fields: Sequence[str],
    key: str,
    oov_index: int | None = 0,
) -> DataFrame:
    """Map tokens to their ``idx`` in a stored vocabulary, treating nulls as the missing token."""
    lookup = LookupTable(vocabulary.withColumnRenamed("idx", "value"))
    indexed = lookup.look_up(impute_categorical(df, fields), fields, [key])
    return with_expressions(
        indexed, {f: f"coalesce({quote(f)}, {literal(oov_index)})" for f in fields}
    )


def mask_unknown_tokens(
    df: DataFrame, vocabulary: DataFrame, fields: Sequence[str], key: str
) -> DataFrame:
    """Impute nulls and replace tokens not in a stored vocabulary with the unknown token."""
    backup_cols = {field: f"_token_{i}" for i, field in enumerate(fields)}
    imputed = impute_categorical(df, fields)
    copied = with_expressions(
        imputed, {col: quote(field) for field, col in backup_cols.items()}
    )
    flagged = LookupTable(vocabulary.withColumn("value", lit(True))).look_up(
        copied, fields, [key]
    )
    mask_exprs = {
        field: f"if({quote(field)}, {fill_missing_token(col)}, {literal(UNKNOWN_TOKEN)})"
        for field, col in backup_cols.items()
    }
    return with_expressions(flagged, mask_exprs).drop(*backup_cols.values())


def initial_vocabulary(spark: SparkSession, fields: Sequence[str]) -> DataFrame:
    """Initialize an incremental vocabulary with each field's missing token at index 1."""
    return create_local_dataframe(
        spark,
        [(field, MISSING_TOKEN, 1, None) for field in fields],
        "field string, token string, idx bigint, first_shard int",
    )


def index_new_tokens(
    vocabulary: DataFrame, df: DataFrame, fields: Sequence[str], shard: str = "shard"
) -> DataFrame:
    """Index the out-of-vocabulary tokens in ``df``, continuing from each field's maximum index.

    Tokens are ordered by lowest shard and then by UTF-8 bytes, so indexes do not depend on how
    ascending shards are grouped into batches.
    """
    grouped = extract_tokens(df, fields, [shard]).groupBy("field", "token")
    unseen = grouped.agg(F.min(shard).alias("first_shard")).join(
        vocabulary, ["field", "token"], "left_anti"
    )
    indexed = with_position(
        materialize(unseen, "new-tokens"), ["first_shard", "token"], ["field"]
    )
    # Safe to broadcast: one row per field.
    max_indexes = broadcast(
        vocabulary.groupBy("field").agg(F.max("idx").alias("last_idx"))
    )
    return indexed.join(max_indexes, "field").selectExpr(
        "field", "token", "last_idx + position + 1 AS idx", "first_shard"
    )


def unknown_tokens_by_fold(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute out-of-vocabulary (OOV) statistics per fold and field, relative to the other folds.

    A token is OOV for a fold if and only if it appears in no other fold, so a single count per
    token and fold covers all folds at once.
    """
    counts = value_counts(df, fields, ["fold"])
    is_oov = "value IS NOT NULL AND count(*) OVER (PARTITION BY field, value) = 1"
    is_first_fold = (
        "value IS NOT NULL AND fold = min(fold) OVER (PARTITION BY field, value)"
    )
    per_fold = (
        with_expressions(counts, alone=is_oov, first=is_first_fold)
        .groupBy("fold", "field")
        .agg(
            *named_expressions(
                first_seen="count_if(first)",
                present="sum(if(value IS NULL, 0, row_count))",
                unknown_tokens="count_if(alone)",
                unknown_rows="sum(if(alone, row_count, 0))",
            )
        )
    )
    return per_fold.selectExpr(
        "fold",
        "field",
        "sum(first_seen) OVER (PARTITION BY field) - unknown_tokens AS train_tokens",
        "present",
        "unknown_tokens",
        "unknown_rows",
        "try_divide(unknown_rows, present) AS unknown_share",
    )
