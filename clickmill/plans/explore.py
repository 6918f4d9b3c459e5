"""Exploratory data analysis of a full log before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from clickmill.config import JobConfig
from clickmill.functions.features import nan_as_null
from clickmill.functions.sql import quote
from clickmill.operators import counting
from clickmill.operators.distributions import (
    correlations,
    histograms_from_counts,
    pair_density,
)
from clickmill.operators.statistics import describe_counts
from clickmill.plans.inputs import read_impressions
from clickmill.sources.store import Overwrite, Store
from clickmill.sources.workspace import materialize
from clickmill.spec import FeatureSpec

HISTOGRAM_BINS = 10
TOP_TOKENS = 20


def run_explore(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Decide which fields to drop, flag or impute, and store the source table for each plot."""
    df = read_impressions(spark, config)
    if config.source != "table":
        df = materialize(df, "typed-log")
    return explore(Store(spark, config.folder("exploration")), df, config.roles)


def explore(store: Store, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Store each field's null-handling action and the distributions of the fields to impute.

    Returns one row per field with its null count and action, plus IQR fences for numeric fields
    and top-token coverage for categorical fields. The input is scanned once for value counts and
    once for each of the two pairwise tables (correlations and density).
    """
    spark = store.spark
    profile = counting.ValueCountProfile.of(df, (spec.label, *spec.fields))
    null_actions = spark.createDataFrame(
        counting.triage(profile.nulls(spec.fields)).toArrow()
    )
    impute_cols = {row.field for row in null_actions.collect() if row.action == "fill"}
    numeric_cols = [field for field in spec.numbers if field in impute_cols]
    categorical_cols = [field for field in spec.categories if field in impute_cols]
    value = expr(nan_as_null("value"))
    min_max = (
        profile.numbers(numeric_cols).groupBy("field").agg(F.min(value), F.max(value))
    )
    min_max = {field: (low, high) for field, low, high in min_max.collect()}
    ranges = {field: min_max[field] for field in numeric_cols}
    label_counts = profile.numbers([spec.label]).filter("row_count > 0")
    label_counts = label_counts.selectExpr(f"value AS {quote(spec.label)}", "row_count")
    ratio = col("row_count") / label_counts.agg(F.sum("row_count")).scalar()
    tables = {
        "triage": null_actions.coalesce(1),
        "labels": label_counts.withColumn("ratio", ratio),
        "statistics": describe_counts(profile.numbers(numeric_cols)),
        "histograms": histograms_from_counts(
            profile.numbers(numeric_cols), ranges, [HISTOGRAM_BINS]
        ),
        "correlations": correlations(df, numeric_cols),
        "pair_density": pair_density(df, ranges, HISTOGRAM_BINS),
        "top_tokens": counting.top_token_coverage_from_counts(
            profile.texts(categorical_cols), TOP_TOKENS
        ),
    }
    store.commit({name: Overwrite(table) for name, table in tables.items()})

    fences = store.read("statistics").select("field", "lower_fence", "upper_fence")
    coverage = counting.total_coverage(store.read("top_tokens"))
    coverage = coverage.withColumnRenamed("coverage_pct", f"top{TOP_TOKENS}_pct")
    return null_actions.join(fences, "field", "left").join(coverage, "field", "left")
