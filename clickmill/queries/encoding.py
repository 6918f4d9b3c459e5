"""Queries that encode numeric and categorical features as bins, indices and sparse vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.sql import with_expressions
from clickmill.operators import binning, encoding, vocabulary
from clickmill.operators.counting import top_tokens
from clickmill.plans.clean_encode import run_clean_encode
from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries.shared import (
    CATEGORIES,
    FIELDS,
    KEY,
    LABEL,
    NUMBERS,
    new_store,
    table_config,
    train_log,
)
from clickmill.queries.statements import (
    RANKED_TOKENS,
    cells,
    for_each_field,
    numeric_statistics,
    pivot_fields,
)
from clickmill.queries.vocabularies import FREQUENCY_INDEX_SQL
from clickmill.sources import folders
from clickmill.sources.store import Overwrite
from clickmill.sources.tables import RowCost, read_table
from clickmill.sources.workspace import materialize, new_scratch_path

HASHED_FEATURES = 1000


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's width and offset in the one-hot vector, and write the layout as JSON."""
    token_counts = vocabulary.token_counts(train_log(spark, data_dir), CATEGORIES)
    layout = encoding.Layout.of(DISPLAY_ADS_SPEC, token_counts)
    folders.write_json(
        spark, f"{new_scratch_path(spark, 'layout')}/layout.json", layout.to_json()
    )
    return layout.to_table(spark)


FEATURE_LAYOUT_SQL = f"""
WITH widths AS (
    SELECT unnest({list(NUMBERS)}) AS field, 'numeric' AS role, 1::BIGINT AS width
    UNION ALL SELECT field, 'categorical', count(*) FROM ({FREQUENCY_INDEX_SQL}) GROUP BY field
)
SELECT field, list_position({list(FIELDS)}, field) - 1 AS field_no, role, width,
       (sum(width) OVER (ORDER BY field_no) - width)::BIGINT AS first_slot,
       (sum(width) OVER ())::BIGINT AS total_width
FROM widths"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each categorical column, indexing tokens by descending frequency."""
    index, layout = _frequency_layout(spark, data_dir)
    return encoding.one_hot(
        train_log(spark, data_dir, RowCost.MODERATE), index, layout, KEY
    )


ONE_HOT_SLOTS_SQL = f"""
SELECT row_id, field, width, idx AS slot
FROM (SELECT *, coalesce(value, '__MISSING__') AS token
      FROM {cells("train_log", CATEGORIES, "row_id")})
JOIN ({FREQUENCY_INDEX_SQL}) USING (field, token) JOIN ({FEATURE_LAYOUT_SQL}) USING (field)"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a sparse vector per impression: numeric features, then one-hot categorical features."""
    index, layout = _frequency_layout(spark, data_dir)
    log = train_log(spark, data_dir, RowCost.MODERATE)
    vectors = encoding.assemble(encoding.with_slots(log, index, layout, KEY), layout)
    return vectors.select(KEY, LABEL, "width", "slots", "slot_values")


FEATURE_VECTORS_SQL = f"""
WITH entries AS (
    SELECT *, 0 AS idx FROM {cells("train_log", NUMBERS, "row_id, label")} WHERE value != 0
    UNION ALL
    SELECT row_id, label, v.field, 1, idx
    FROM {cells("train_log", CATEGORIES, "row_id, label")} v
    JOIN ({FREQUENCY_INDEX_SQL}) i ON i.field = v.field AND token = coalesce(value, '__MISSING__')
)
SELECT row_id, label, total_width AS width, list(first_slot + idx ORDER BY field_no) AS slots,
       list(value::DOUBLE ORDER BY field_no) AS slot_values
FROM entries JOIN ({FEATURE_LAYOUT_SQL}) USING (field) GROUP BY row_id, label, total_width"""


def indicator_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each ad's bid keywords using the keyword vocabulary."""
    keywords = read_table(spark, data_dir, "keyword_vectors")
    index = vocabulary.index_by_token(
        keywords.selectExpr("'keyword' AS field", "keyword AS token")
    )
    ads = read_table(spark, data_dir, "ad_catalog")
    return encoding.multi_hot(
        ads, "bid_keywords", materialize(index, "keywords"), "ad_id"
    )


KEYWORD_INDICATORS_SQL = """
WITH known AS (SELECT keyword, row_number() OVER (ORDER BY keyword) AS idx FROM keyword_vectors),
ones AS (
    SELECT ad_id, list_sort(list(DISTINCT coalesce(idx, 0))) AS found
    FROM (SELECT ad_id, unnest(bid_keywords) AS keyword FROM ad_catalog)
    LEFT JOIN known USING (keyword) WHERE keyword IS NOT NULL GROUP BY ad_id
)
SELECT ad_id, (SELECT count(*) + 1 FROM known) AS width, coalesce(found, []) AS slots,
       [slot - 1 FOR slot IN coalesce(found, []) IF slot > 0] AS known_slots
FROM ad_catalog LEFT JOIN ones USING (ad_id)"""


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all categorical columns into 1,000 binary features without building a vocabulary."""
    log = train_log(spark, data_dir).select(KEY, *CATEGORIES)
    hashed = encoding.hash_fields(log, CATEGORIES, HASHED_FEATURES)
    return with_expressions(hashed, slots=encoding.distinct_slots(CATEGORIES))


def log_square_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin count features into categorical tokens on a squared-log scale."""
    return binning.log_square_bins(
        train_log(spark, data_dir).select(KEY, *NUMBERS), NUMBERS
    )


_LOG_SQUARE = """'I{n}-' || CASE WHEN {f} IS NULL THEN '' WHEN {f} <= 2 THEN 'SP' || {f}
    ELSE floor(ln({f}) * ln({f}))::INT::VARCHAR END AS {f}"""

LOG_SQUARE_TOKENS_SQL = (
    f"SELECT row_id, {for_each_field(_LOG_SQUARE, NUMBERS)} FROM train_log"
)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each numeric column into deciles and store the bin edges for reuse."""
    log = train_log(spark, data_dir).select(KEY, *NUMBERS)
    store = new_store(spark, "bins")
    store.commit({"edges": Overwrite(binning.quantile_edges(log, NUMBERS))})
    return binning.apply_edges(log, store.read("edges"), NUMBERS)


DECILE_BINS_SQL = f"""
WITH edges AS (
    SELECT field, list_distinct([vs[(k * present + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM {numeric_statistics()}
), binned AS (
    SELECT row_id, field, if(value IS NULL, NULL, len([e FOR e IN edges IF e < value]))::INT AS bin
    FROM {cells("train_log", NUMBERS, "row_id")} JOIN edges USING (field)
)
SELECT row_id, {pivot_fields("bin", NUMBERS)} FROM binned GROUP BY row_id"""


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical column's top 20 tokens by frequency rank, and all others as 0."""
    log = train_log(spark, data_dir).select(KEY, *CATEGORIES)
    store = new_store(spark, "frequent")
    store.commit({"tokens": Overwrite(top_tokens(log, CATEGORIES, keep=20))})
    return encoding.keep_frequent(log, store.read("tokens"), CATEGORIES)


FREQUENT_TOKEN_SLOTS_SQL = f"""
SELECT row_id, {pivot_fields("if(token_rank <= 20, token_rank, 0)", CATEGORIES)}
FROM (SELECT *, value AS token FROM {cells("train_log", CATEGORIES, "row_id")})
LEFT JOIN {RANKED_TOKENS} USING (field, token) GROUP BY row_id"""


def clean_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write balanced, cleaned, one-hot encoded folds and return each retained row's field values."""
    return run_clean_encode(spark, table_config(spark, data_dir)).by_field(KEY)


def _frequency_layout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, encoding.Layout]:
    index = vocabulary.index_by_frequency(train_log(spark, data_dir), CATEGORIES)
    materialized_index = materialize(index, "token-index")
    return materialized_index, encoding.Layout.of(DISPLAY_ADS_SPEC, materialized_index)
