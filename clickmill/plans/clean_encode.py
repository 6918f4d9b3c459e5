"""Transform a log into balanced, cleaned, one-hot encoded training folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickmill.config import JobConfig
from clickmill.functions.sql import (
    array_of,
    named_expressions,
    literal,
    quote,
    with_expressions,
)
from clickmill.operators import cleaning
from clickmill.operators.counting import (
    ValueCountProfile,
    field_name,
    triage,
    value_counts,
)
from clickmill.operators.encoding import Layout, assemble, densify, with_slots
from clickmill.operators.splitting import downsample_negatives, with_random_fold
from clickmill.operators.statistics import describe_counts
from clickmill.operators.vocabulary import index_counts
from clickmill.plans.folds import read_folds, write_folds
from clickmill.plans.inputs import read_identified
from clickmill.sources import folders
from clickmill.sources.store import Overwrite, Store
from clickmill.sources.tables import RowCost, create_local_dataframe
from clickmill.sources.workspace import materialize
from clickmill.spec import MISSING_TOKEN, FeatureSpec


@dataclass(frozen=True)
class EncodedFolds:
    """Cleaned numeric and slot-encoded categorical features, with layout and output folder."""

    rows: DataFrame
    layout: Layout
    folder: str

    def by_field(self, key: str) -> DataFrame:
        """Unpivot to one row per impression and field, with its token, slot and value."""
        spec = self.layout.spec
        numeric_count = len(spec.numbers)
        slots = array_of(
            [*map(str, range(numeric_count)), *map(quote, spec.categories)]
        )
        values = array_of([*map(quote, spec.numbers), *["1D"] * len(spec.categories)])
        with_values = with_expressions(
            self.rows, _values=f"cast({values} AS array<double>)"
        )
        exploded = with_values.selectExpr(
            "*", f"posexplode({slots}) AS (field_no, slot)"
        )
        return exploded.selectExpr(
            quote(key),
            f"{field_name(spec.fields)} AS field",
            quote(spec.label),
            "fold",
            f"get(_tokens, field_no - {numeric_count}) AS token",
            "bigint(slot) AS slot",
            "_values[field_no] AS value",
        )


def run_clean_encode(spark: SparkSession, config: JobConfig) -> EncodedFolds:
    """Clean, balance and encode the configured log, and write its folds and their layout.

    Drop/flag decisions and numeric statistics use the full log. Modes and token indexes use the
    balanced rows, since those are the model's input. The log is therefore profiled once before
    balancing and once after, then scanned again for encoding.
    """
    label = config.roles.label
    seed = config.training.seed
    log_df, key = read_identified(spark, config, RowCost.LIGHT)
    log_df = log_df.drop("shard")
    if config.source != "table":
        log_df = materialize(log_df, "typed-log")
    input_spec = FeatureSpec.from_schema(log_df.schema, label, [key])
    null_masks = {
        field: f"nvl2({quote(field)}, '', NULL)" for field in input_spec.categories
    }
    profile = ValueCountProfile.of(
        with_expressions(log_df, null_masks), (label, *input_spec.fields)
    )
    actions = dict(
        triage(profile.nulls(input_spec.fields)).select("field", "action").collect()
    )
    log_df = cleaning.flag_sparse(cleaning.drop_sparse(log_df, actions), actions)
    spec = FeatureSpec.from_schema(log_df.schema, label, [key])

    class_counts = dict(
        profile.numbers([label]).filter("value IN (0, 1)").drop("field").collect()
    )
    balanced = downsample_negatives(
        log_df, label, key, class_counts.get(1, 0) / class_counts.get(0, 1), seed
    )
    counts_by_label = materialize(
        value_counts(balanced, spec.categories, [label]), "tokens-by-label"
    )
    modes = cleaning.label_modes(counts_by_label, label)
    index = materialize(
        index_counts(_imputed_token_counts(counts_by_label, modes, label)),
        "token-index",
    )
    statistics = describe_counts(profile.numbers(spec.numbers))
    balanced = cleaning.replace_outliers(balanced, statistics, spec.numbers, "standard")
    balanced = cleaning.impute_categorical_by_label(
        balanced, spec.categories, label, modes
    )
    balanced = with_random_fold(balanced, key, config.folds, seed)
    layout = Layout.of(spec, index)
    tokens_expr = f"cast({array_of(map(quote, spec.categories))} AS array<string>)"
    encoded = with_slots(
        with_expressions(balanced, _tokens=tokens_expr), index, layout, key
    )
    encoded = materialize(encoded, "slots")

    store = Store(spark, config.folder("encoded"))
    folder_name = store.new_folder()
    folder = f"{store.path}/{folder_name}"
    vectors = assemble(encoded, layout).select("fold", label, "slots", "slot_values")
    if config.dense_vectors:
        vectors = densify(vectors, layout)
    if write_folds(vectors, f"{folder}/folds"):
        _verify_fold_round_trip(vectors, f"{folder}/folds")
    folders.write_json(spark, f"{folder}/layout.json", layout.to_json())
    store.commit({"index": Overwrite(index)}, folder=folder_name)
    return EncodedFolds(encoded, layout, folder)


def _imputed_token_counts(
    counts_by_label: DataFrame, modes: dict[tuple[int, str], str], label: str
) -> DataFrame:
    """Compute the token counts that result from imputing nulls with per-label modes."""
    mode_rows = [(int(y), field, mode) for (y, field), mode in modes.items()]
    modes_df = create_local_dataframe(
        counts_by_label.sparkSession,
        mode_rows,
        f"{quote(label)} int, field string, mode string",
    )
    token_expr = named_expressions(
        token=f"coalesce(string(value), mode, {literal(MISSING_TOKEN)})"
    )
    joined = counts_by_label.join(modes_df, [label, "field"], "left")
    return joined.groupBy("field", *token_expr).agg(
        *named_expressions(row_count="sum(row_count)")
    )


def _verify_fold_round_trip(vectors: DataFrame, root: str) -> None:
    fold = vectors.select("fold").first().fold
    # TFRecords store single-precision floats, so compare both sides at that precision.
    dtypes = {name: dtype.replace("double", "float") for name, dtype in vectors.dtypes}
    casts = [f"cast({quote(name)} AS {dtype})" for name, dtype in dtypes.items()]
    aggs = named_expressions(
        records="count(*)", checksum=f"bit_xor(xxhash64({', '.join(casts)}))"
    )
    actual = read_folds(vectors.sparkSession, root, vectors.schema, fold)
    if actual.agg(*aggs).first() != vectors.filter(f"fold = {fold}").agg(*aggs).first():
        raise RuntimeError(
            f"fold {fold} in {root} does not read back as it was written"
        )
