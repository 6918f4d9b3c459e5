"""Queries that select, impute, clean and scale features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.sql import named_expressions
from clickmill.operators import cleaning, splitting
from clickmill.operators.counting import null_counts, get_null_actions
from clickmill.operators.statistics import describe
from clickmill.plans import prepare
from clickmill.plans.profile import run_profile
from clickmill.presets import DISPLAY_ADS_SPEC, preset
from clickmill.queries.shared import (
    CATEGORIES,
    FIELDS,
    KEY,
    LABEL,
    NUMBERS,
    new_store,
    raw_logs_config,
    table_config,
    train_log,
    unlabelled_log,
)
from clickmill.queries.statements import (
    LOG_AS_TEXT,
    NULL_ACTIONS,
    RAW_LOG,
    cells,
    for_each_field,
    numeric_statistics,
    pivot_fields,
)
from clickmill.sources.store import Overwrite
from clickmill.sources.tables import RowCost, read_table
from clickmill.spec import FeatureSpec

_FILLED_TOKENS = for_each_field("coalesce({f}, '__MISSING__') AS {f}", CATEGORIES)
_FILLED = "coalesce({f}, s_{f}.fill_value)"
_STANDARDIZED = f"coalesce(({_FILLED} - s_{{f}}.mean) / nullif(s_{{f}}.stddev, 0), 0)"


def _with_statistics(table: str, fit_table: str, by: str = "") -> str:
    """Build a DuckDB join that adds a statistics struct ``s_f`` for each numeric column ``f``."""
    stat_columns = "fill_value, mean, stddev, min_value, max_value, median, lower_fence, upper_fence"
    structs = for_each_field(
        f"max(struct_pack({stat_columns})) FILTER (field = '{{f}}') AS s_{{f}}", NUMBERS
    )
    stats = numeric_statistics(fit_table, by)
    pivoted_stats = f"(SELECT {by and by + ','} {structs} FROM {stats} GROUP BY ALL)"
    return f"{table} LEFT JOIN {pivoted_stats} " + (
        f"USING ({by})" if by else "ON true"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features listed in the display preset, numeric features first."""
    return train_log(spark, data_dir).select(
        KEY, LABEL, *preset("display").selected.fields
    )


SELECTED_FEATURES_SQL = (
    "SELECT * EXCLUDE (shard, i12, c3, c12, c16, c21) FROM train_log"
)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select search log features by column type: numeric, then categorical, each sorted by name."""
    log = read_table(spark, data_dir, "search_log")
    spec = FeatureSpec.from_schema(log.schema, "clicked", ignore=["impression_id"])
    return log.select("impression_id", spec.label, *spec.fields)


FEATURES_BY_TYPE_SQL = """
SELECT impression_id, clicked, ad_id, ad_position, channel_id, keyword FROM search_log"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicked impressions where ``i1`` is not null and ``c6`` is null."""
    return splitting.filter_rows(train_log(spark, data_dir), LABEL, 1, ["i1"], ["c6"])


FILTERED_ROWS_SQL = (
    "SELECT * FROM train_log WHERE label = 1 AND i1 IS NOT NULL AND c6 IS NULL"
)


def fill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, imputation strategy and fill value per shard and numeric column."""
    plan = cleaning.plan_imputation(
        describe(train_log(spark, data_dir), NUMBERS, ["shard"])
    )
    return plan.select(
        "shard", "field", "total", "nulls", "mode", "strategy", "fill_value"
    )


FILL_PLAN_SQL = f"""
SELECT shard, field, total, nulls, mode, strategy, fill_value
FROM {numeric_statistics(by="shard")}"""


def attach_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each numeric column's per-shard mean and stddev to every row, defaulting to 0 and 1."""
    log = train_log(spark, data_dir)
    defaults = {"mean": 0, "stddev": 1}
    stats = describe(log, NUMBERS, ["shard"])
    with_stats = cleaning.attach_statistics(
        log, stats, NUMBERS, list(defaults), ["shard"]
    )
    columns = {
        f"{field}_{name}": f"coalesce(`{name}({field})`, {default})"
        for field in NUMBERS
        for name, default in defaults.items()
    }
    return with_stats.select(KEY, "shard", *named_expressions(columns))


_MOMENTS = (
    "coalesce(s_{f}.mean, 0) AS {f}_mean, coalesce(s_{f}.stddev, 1) AS {f}_stddev"
)

SHARD_MOMENTS_SQL = f"""
SELECT row_id, shard, {for_each_field(_MOMENTS, NUMBERS)}
FROM {_with_statistics("train_log", "train_log", "shard")}"""


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in numeric columns using per-shard statistics."""
    log = train_log(spark, data_dir).select(KEY, "shard", *NUMBERS)
    return cleaning.fill_numbers(
        log, describe(log, NUMBERS, ["shard"]), NUMBERS, ["shard"]
    )


FILLED_NUMBERS_SQL = f"""
SELECT row_id, shard, {for_each_field(_FILLED + " AS {f}", NUMBERS)}
FROM {_with_statistics("train_log", "train_log", "shard")}"""


def impute_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls in categorical columns with the missing-value token."""
    return cleaning.impute_categorical(
        train_log(spark, data_dir).select(KEY, *CATEGORIES), CATEGORIES
    )


FILLED_TOKENS_SQL = f"SELECT row_id, {_FILLED_TOKENS} FROM train_log"


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values remaining in each column after imputation."""
    log = train_log(spark, data_dir)
    imputed = cleaning.fill_numbers(
        log, describe(log, NUMBERS, ["shard"]), NUMBERS, ["shard"]
    )
    imputed = cleaning.impute_categorical(imputed, CATEGORIES)
    return null_counts(imputed, (LABEL, *FIELDS), count_nan=True).drop("field_no")


MISSING_AFTER_FILLING_SQL = f"""
WITH filled AS (
    SELECT {for_each_field("{f}::VARCHAR AS {f}", (LABEL, *FIELDS))}
    FROM (SELECT row_id, label FROM train_log) JOIN ({FILLED_NUMBERS_SQL}) USING (row_id)
    JOIN ({FILLED_TOKENS_SQL}) USING (row_id)
)
SELECT field, count(*) AS total, count(*) - count(value) AS nulls
FROM {cells("filled", (LABEL, *FIELDS))} GROUP BY field"""


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop mostly null columns. The output schema depends on the data."""
    log = train_log(spark, data_dir)
    return cleaning.drop_sparse(log, get_null_actions(log, FIELDS))


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace moderately sparse columns with '0'/'1' presence flags. Types depend on the data."""
    log = train_log(spark, data_dir)
    return cleaning.flag_sparse(log, get_null_actions(log, FIELDS))


def cleanup_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop mostly null columns, convert moderately sparse ones to flags, and store the result.

    The stored schema depends on the data, so all feature columns are returned as strings.
    """
    actions = get_null_actions(train_log(spark, data_dir), FIELDS)
    log = train_log(spark, data_dir, RowCost.MODERATE)
    store = new_store(spark, "cleaned-log")
    cleaned = cleaning.flag_sparse(cleaning.drop_sparse(log, actions), actions)
    store.commit({"log": Overwrite(cleaned)})
    string_casts = {
        field: f"string({'NULL' if actions[field] == 'drop' else field})"
        for field in FIELDS
    }
    return store.read("log").select(KEY, LABEL, *named_expressions(string_casts))


SPARSE_COLUMNS_CLEANED_SQL = f"""
SELECT row_id, label, {pivot_fields("cleaned", FIELDS)}
FROM (SELECT *, CASE action WHEN 'fill' THEN value WHEN 'flag' THEN if(value IS NULL, '0', '1') END
                    AS cleaned
      FROM {cells(LOG_AS_TEXT, FIELDS, "row_id, label")} JOIN {NULL_ACTIONS} USING (field))
GROUP BY row_id, label"""


def impute_mode_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in categorical columns with the mode among rows with the same label."""
    log = train_log(spark, data_dir).select(KEY, LABEL, *CATEGORIES)
    return cleaning.impute_categorical_by_label(log, CATEGORIES, LABEL)


TOKENS_FILLED_BY_LABEL_SQL = f"""
WITH v AS {cells("train_log", CATEGORIES, "row_id, label")}, modes AS (
    SELECT label, field, value AS mode FROM v WHERE value IS NOT NULL GROUP BY label, field, value
    QUALIFY row_number() OVER (PARTITION BY label, field ORDER BY count(*) DESC, value) = 1
), filled AS (
    SELECT *, if(label IN (0, 1), coalesce(value, mode, '__MISSING__'), value) AS token
    FROM v LEFT JOIN modes USING (label, field)
)
SELECT row_id, label, {pivot_fields("token", CATEGORIES)} FROM filled GROUP BY row_id, label"""


def impute_median_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in numeric columns with the median and clip negative input values to 0."""
    log = train_log(spark, data_dir).select(KEY, *NUMBERS)
    stats = describe(log, NUMBERS)
    return cleaning.apply_statistics(log, stats, NUMBERS, cleaning.IMPUTE_AND_CLIP_SQL)


_FLOORED = "if({f} IS NULL, coalesce(s_{f}.median, 0), greatest({f}, 0))"

FLOORED_NUMBERS_SQL = f"""
SELECT row_id, {for_each_field(_FLOORED + " AS {f}", NUMBERS)}
FROM {_with_statistics("train_log", "train_log")}"""


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls, clip negatives to 0, and replace IQR outliers with the median."""
    log = train_log(spark, data_dir).select(KEY, *NUMBERS)
    return cleaning.replace_outliers(log, describe(log, NUMBERS), NUMBERS)


_IS_OUTLIER = _FLOORED + " NOT BETWEEN s_{f}.lower_fence AND s_{f}.upper_fence"

OUTLIERS_REPLACED_SQL = f"""
SELECT row_id, {for_each_field("if(" + _IS_OUTLIER + ", s_{f}.median, " + _FLOORED + ") AS {f}", NUMBERS)}
FROM {_with_statistics("train_log", "train_log")}"""


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns, then standardize them using the per-shard mean and stddev."""
    log = train_log(spark, data_dir).select(KEY, "shard", *NUMBERS)
    stats = describe(log, NUMBERS, ["shard"])
    return cleaning.fill_numbers(log, stats, NUMBERS, ["shard"], "standard")


STANDARDIZED_NUMBERS_SQL = f"""
SELECT row_id, shard, {for_each_field(_STANDARDIZED + " AS {f}", NUMBERS)}
FROM {_with_statistics("train_log", "train_log", "shard")}"""


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns, then min-max scale them within each shard."""
    log = train_log(spark, data_dir).select(KEY, "shard", *NUMBERS)
    stats = describe(log, NUMBERS, ["shard"])
    return cleaning.fill_numbers(log, stats, NUMBERS, ["shard"], "minmax")


_VALUE_RANGE = "nullif(s_{f}.max_value::DOUBLE - s_{f}.min_value, 0)"
_MIN_MAX_SCALED = f"coalesce(({_FILLED} - s_{{f}}.min_value) / {_VALUE_RANGE}, 0)"

MIN_MAX_SCALED_NUMBERS_SQL = f"""
SELECT row_id, shard, {for_each_field(_MIN_MAX_SCALED + " AS {f}", NUMBERS)}
FROM {_with_statistics("train_log", "train_log", "shard")}"""


def nan_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN elements in the keyword vectors with 0."""
    return cleaning.nan_to_zero(read_table(spark, data_dir, "keyword_vectors"))


VECTORS_WITHOUT_NAN_SQL = """
SELECT keyword, [if(isnan(x), 0::FLOAT, x) FOR x IN keyword_embedding] AS keyword_embedding
FROM keyword_vectors"""


def prepare_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation, scaling and vocabularies on training data only; apply them to unlabelled rows."""
    store = new_store(spark, "preparation")
    prepare.fit_preparation(store, train_log(spark, data_dir), DISPLAY_ADS_SPEC)
    return prepare.apply_preparation(
        store, unlabelled_log(spark, data_dir), DISPLAY_ADS_SPEC, KEY
    )


_MASKED = """CASE WHEN {f} IS NULL OR {f} = '__MISSING__' THEN '__MISSING__'
    WHEN {f} IN (SELECT {f} FROM train_log) THEN {f} ELSE '[UNK]' END AS {f}"""

PREPARED_TEST_ROWS_SQL = f"""
SELECT row_id, {for_each_field(_STANDARDIZED + " AS {f}", NUMBERS)}, {for_each_field(_MASKED, CATEGORIES)}
FROM {_with_statistics("test_log", "train_log")}"""


def prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw log files to imputed training records and read them back."""
    config = raw_logs_config(spark, data_dir)
    run_profile(spark, config)
    records = prepare.read_prepared(prepare.run_prepare(spark, config), config.records)
    return records.select("shard", LABEL, *FIELDS)


PREPARED_RECORDS_SQL = f"""
WITH log AS {RAW_LOG}
SELECT shard, label::BIGINT AS label, {for_each_field(_FILLED + "::FLOAT AS {f}", NUMBERS)}, {_FILLED_TOKENS}
FROM {_with_statistics("log", "log", "shard")}"""


def prepare_scaled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize each shard, write training records, and read them back."""
    config = table_config(spark, data_dir, scaling="standard", audit_missing=True)
    run_profile(spark, config)
    records = prepare.read_prepared(prepare.run_prepare(spark, config), config.records)
    return records.select(KEY, "shard", LABEL, *FIELDS)


SCALED_RECORDS_SQL = f"""
SELECT row_id, shard, label::BIGINT AS label, {for_each_field(_STANDARDIZED + "::FLOAT AS {f}", NUMBERS)},
       {_FILLED_TOKENS}
FROM {_with_statistics("train_log", "train_log", "shard")}"""
