"""Click models stored as weight tables and checkpointed by fold and step."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.features import signed_log
from clickmill.functions.sql import named_expressions
from clickmill.models.settings import lists_to_tuples
from clickmill.operators.cleaning import (
    IMPUTE_AND_CLIP_SQL,
    REPLACE_OUTLIERS_SQL,
    chain,
)
from clickmill.sources.store import NotStoredError, Overwrite, Store
from clickmill.sources.tables import read_table
from clickmill.spec import FeatureSpec

# SQL templates applied to a numeric feature {x} before standardization.
NUMERIC_TRANSFORMS = {
    "raw": "{x}",
    "log": signed_log("{x}"),
    "fenced": chain(IMPUTE_AND_CLIP_SQL, REPLACE_OUTLIERS_SQL),
}
_TABLES = ("token_weights", "layer_weights", "statistics")
_OPTIONS = ("number_treatment", "plain", "activation", "cross_activation", "training")


@dataclass(frozen=True)
class ClickModel:
    """The weights, statistics and options required for scoring.

    ``token_weights`` is ``(field, token, linear_weight, embedding)`` with an unknown-token row per
    field, and also serves as the vocabulary. ``layer_weights`` is ``(layer, unit, bias, weights)``.
    Without ``statistics``, numeric features are left unscaled; otherwise they are transformed by
    the selected entry of ``NUMERIC_TRANSFORMS`` and then standardized.
    """

    spec: FeatureSpec
    token_weights: DataFrame
    layer_weights: DataFrame
    statistics: DataFrame | None = None
    number_treatment: str = "raw"
    plain: bool = False
    activation: str = "relu"
    cross_activation: str = "linear"
    training: Mapping = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls, spark: SparkSession, directory: str, spec: FeatureSpec, plain: bool = False
    ) -> ClickModel:
        """Load a model from the ``token_weights`` and ``layer_weights`` tables in a directory."""
        tokens_df, layers_df = (
            read_table(spark, directory, name) for name in _TABLES[:2]
        )
        return cls(spec, tokens_df, layers_df, plain=plain)

    def save(self, root: str, fold: int, step: int) -> None:
        """Write the checkpoint for a fold and step, leaving all others untouched."""
        tables = [name for name in _TABLES if getattr(self, name) is not None]
        _checkpoint_store(self.token_weights.sparkSession, root, fold, step).commit(
            {name: Overwrite(getattr(self, name)) for name in tables},
            tables=tables,
            spec=asdict(self.spec),
            options={name: getattr(self, name) for name in _OPTIONS},
        )

    @classmethod
    def restore(
        cls, spark: SparkSession, root: str, fold: int, step: int
    ) -> ClickModel:
        """Load a checkpoint, raising :class:`NotStoredError` if it is missing or incomplete."""
        store = _checkpoint_store(spark, root, fold, step)
        if not store.version:
            raise NotStoredError(
                f"{root} has no complete checkpoint of fold {fold}, step {step}"
            )
        spec = FeatureSpec(**lists_to_tuples(store.notes["spec"]))
        tables = {name: store.read(name) for name in store.notes["tables"]}
        return cls(spec, **tables, **store.notes["options"])

    def describe_tensors(self) -> DataFrame:
        """Return each tensor's unit count, entry count and sums of squared weights and biases."""
        tensors = (
            "struct(concat('embedding_', field) AS tensor, embedding AS weights),"
            " struct(concat('linear_', field) AS tensor, array(linear_weight) AS weights)"
        )
        tokens_df = self.token_weights.selectExpr(
            f"inline(array({tensors}))", "0F AS bias"
        )
        layers_df = self.layer_weights.selectExpr("layer AS tensor", "weights", "bias")
        aggregations = named_expressions(
            units="count(*)",
            entries="sum(size(weights))",
            sum_squares="sum(aggregate(weights, 0D, (total, w) -> total + double(w) * w))",
            bias_squares="sum(double(bias) * bias)",
        )
        return tokens_df.unionByName(layers_df).groupBy("tensor").agg(*aggregations)


def _checkpoint_store(spark: SparkSession, root: str, fold: int, step: int) -> Store:
    return Store(spark, f"{root}/fold{fold}/step{step}")
