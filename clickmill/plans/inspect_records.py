"""Inspect and import record files written by external tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from clickmill.functions.sql import named_expressions, literal, with_expressions
from clickmill.operators.conforming import with_defaults
from clickmill.sources.records import read_features, read_records
from clickmill.sources.store import Overwrite, Store
from clickmill.sources.workspace import materialize
from clickmill.spec import RecordField, natural_sort

MAX_INFERRED_FIELDS = 10_000
KIND_TO_TYPE = {"int64": "int64", "float": "float32", "bytes": "string"}


def import_records(store: Store, root: str, fields: Sequence[RecordField]) -> DataFrame:
    """Return valid records under ``root`` with defaults applied, and write errors to ``faults``."""
    records = materialize(read_records(store.spark, root, fields), "records")
    store.commit(
        {
            "faults": Overwrite(
                records.select("record_file", "record_no", "fault").dropna()
            )
        }
    )
    return with_defaults(records.filter("fault IS NULL").drop("fault"), fields)


def infer_record_fields(spark: SparkSession, root: str) -> list[RecordField]:
    """Infer the fields of the files under ``root``, using each feature's most common type."""
    feature_stats = infer_record_schema(read_features(spark, root)).take(
        MAX_INFERRED_FIELDS + 1
    )
    if len(feature_stats) > MAX_INFERRED_FIELDS:
        raise ValueError(
            f"{root} holds too many different features to give each a column"
        )
    fields = {}
    for row in sorted(feature_stats, key=lambda row: (row.records, row.kind)):
        length = row.max_length if row.min_length == row.max_length > 0 else None
        fields[row.feature] = RecordField(row.feature, KIND_TO_TYPE[row.kind], length)
    return [fields[name] for name in natural_sort(fields)]


def infer_record_schema(records: DataFrame) -> DataFrame:
    """Return present, absent and NaN record counts and min/max length per feature name and kind."""
    features = records.filter("fault IS NULL").selectExpr(
        "posexplode_outer(features) AS (place, f)"
    )
    size_exprs = (f"array_size(f.{kind}_list)" for kind in KIND_TO_TYPE)
    length_expr = f"coalesce({', '.join(size_exprs)})"
    feature_stats = features.groupBy(
        *named_expressions(feature="f.name", kind="f.kind")
    ).agg(
        *named_expressions(
            records="count(*)",
            first_in="count_if(coalesce(place, 0) = 0)",
            nan_records="count_if(isnan(array_max(f.float_list)))",
            min_length=f"min({length_expr})",
            max_length=f"max({length_expr})",
        )
    )
    feature_stats = materialize(feature_stats, "record-schema")
    # first_in sums to the record count: each record has one first feature, or one null row if empty.
    with_total = feature_stats.withColumn(
        "used", feature_stats.select(F.sum("first_in")).scalar()
    )
    return (
        with_expressions(
            with_total, absent="used - sum(records) OVER (PARTITION BY feature)"
        )
        .filter("feature IS NOT NULL")
        .select(
            "feature",
            "kind",
            "records",
            "absent",
            "nan_records",
            "min_length",
            "max_length",
        )
    )


def explode_feature_values(records: DataFrame, key: str) -> DataFrame:
    """Explode to one row per record, feature and value, keyed by the int64 feature ``key``."""
    key_expr = f"filter(features, f -> f.name = {literal(key)})[0].int64_list[0]"
    value_arrays = ", ".join(f"coalesce({kind}_list, array())" for kind in KIND_TO_TYPE)
    exploded = (
        with_expressions(records, {key: key_expr})
        .select(key, inline("features"))
        .selectExpr("*", f"posexplode(arrays_zip({value_arrays})) AS (value_no, value)")
    )
    return exploded.select(
        key,
        *named_expressions(
            feature="name",
            value_no="value_no",
            kind="kind",
            int_value="value.`0`",
            float_value="value.`1`",
            text_value="string(value.`2`)",
        ),
    )
