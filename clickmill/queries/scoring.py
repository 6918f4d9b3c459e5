"""Queries that score impressions with the stored click model or its individual components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.models.scoring import Scorer
from clickmill.models.stored import ClickModel
from clickmill.operators.metrics import evaluate
from clickmill.operators.splitting import filter_labelled
from clickmill.plans.predict import run_inference
from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries.shared import (
    CATEGORIES,
    KEY,
    LABEL,
    NUMBERS,
    table_config,
    train_log,
    unlabelled_log,
)
from clickmill.queries.statements import cells
from clickmill.sources.tables import RowCost
from clickmill.sources.workspace import new_scratch_path


def load_scorer(spark: SparkSession, data_dir: str, plain: bool = False) -> Scorer:
    """Build a scorer from the click model's weight tables in ``data_dir``."""
    return Scorer(ClickModel.from_tables(spark, data_dir, DISPLAY_ADS_SPEC, plain), KEY)


def _token_weights_subquery(table: str) -> str:
    return f"""(
    SELECT row_id, v.field, own.token IS NULL AS is_unknown,
           coalesce(own.linear_weight, other.linear_weight)::DOUBLE AS linear_weight,
           coalesce(own.embedding, other.embedding)::DOUBLE[] AS embedding
    FROM {cells(table, CATEGORIES, "row_id")} v
    LEFT JOIN token_weights own
           ON own.field = v.field AND own.token = coalesce(value, '__MISSING__')
    JOIN token_weights other ON other.field = v.field AND other.token = '[UNK]')"""


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model as a checkpoint, restore it, and summarize every restored tensor."""
    checkpoint_dir = new_scratch_path(spark, "checkpoints")
    ClickModel.from_tables(spark, data_dir, DISPLAY_ADS_SPEC).save(
        checkpoint_dir, fold=0, step=0
    )
    return ClickModel.restore(spark, checkpoint_dir, fold=0, step=0).describe_tensors()


TENSOR_SUMMARY_SQL = """
SELECT tensor, count(*) AS units, sum(len(weights))::BIGINT AS entries,
       sum(list_sum([w::DOUBLE * w FOR w IN weights])) AS sum_squares,
       sum(bias::DOUBLE * bias) AS bias_squares
FROM (SELECT layer AS tensor, weights, bias FROM layer_weights
      UNION ALL SELECT 'embedding_' || field, embedding, 0 FROM token_weights
      UNION ALL SELECT 'linear_' || field, [linear_weight], 0 FROM token_weights)
GROUP BY tensor"""


def embed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the field embeddings for each unlabelled impression."""
    log_df = unlabelled_log(spark, data_dir, RowCost.MODERATE)
    return load_scorer(spark, data_dir).embeddings(log_df)


FIELD_EMBEDDINGS_SQL = f"""
SELECT row_id, field, {", ".join(f"embedding[{d + 1}] AS e{d}" for d in range(10))} FROM (
    SELECT row_id, field, embedding FROM {_token_weights_subquery("test_log")}
    UNION ALL
    SELECT row_id, field,
           [coalesce(value, 0) * a.weights[d]::DOUBLE + b.weights[d] FOR d IN range(1, 11)]
    FROM {cells("test_log", NUMBERS, "row_id")}
    JOIN layer_weights a ON a.layer = 'num_scale' AND a.unit = field[2:]::INT - 1
    JOIN layer_weights b ON b.layer = 'num_shift' AND b.unit = a.unit)"""


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-order logit for each impression in the training log."""
    return load_scorer(spark, data_dir).linear_logits(
        train_log(spark, data_dir, RowCost.MODERATE)
    )


LINEAR_LOGITS_SQL = f"""
SELECT row_id, of_numbers + of_tokens AS linear_logit, unknown_fields
FROM (SELECT row_id, bias + sum(coalesce(value, 0) * weights[field[2:]::INT]::DOUBLE) AS of_numbers
      FROM {cells("train_log", NUMBERS, "row_id")} JOIN layer_weights ON layer = 'linear'
      GROUP BY row_id, bias)
JOIN (SELECT row_id, sum(linear_weight) AS of_tokens, sum(is_unknown::INT)::INT AS unknown_fields
      FROM {_token_weights_subquery("train_log")} GROUP BY row_id) USING (row_id)"""


def score_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logit of the explicit feature interactions, split by interaction order."""
    log_df = unlabelled_log(spark, data_dir, RowCost.HEAVY)
    return load_scorer(spark, data_dir).interaction_logits(log_df)


def score_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logit of the dense layers from each impression's embeddings."""
    return load_scorer(spark, data_dir).deep_logits(
        unlabelled_log(spark, data_dir, RowCost.HEAVY)
    )


def score_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click probability and three component logits from the normalized model variant."""
    log_df = unlabelled_log(spark, data_dir, RowCost.HEAVY)
    return load_scorer(spark, data_dir).probabilities(log_df)


def score_clicks_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click probability and three component logits from the plain model variant."""
    log_df = unlabelled_log(spark, data_dir, RowCost.HEAVY)
    return load_scorer(spark, data_dir, plain=True).probabilities(log_df)


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled impressions and write the prediction file."""
    inference_config = {"weights": data_dir, "input": f"{data_dir}/test_log.parquet"}
    predictions_df = run_inference(
        spark, table_config(spark, data_dir, inference=inference_config)
    )
    return predictions_df.toDF(KEY, "predicted")


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's log loss, ROC AUC and calibration per shard of the labelled log."""
    labelled_df = filter_labelled(train_log(spark, data_dir, RowCost.HEAVY), LABEL)
    scored_df = load_scorer(spark, data_dir).probabilities(
        labelled_df, keep=["shard", LABEL]
    )
    return evaluate(scored_df, ["shard"], thresholds=200).selectExpr(
        "shard",
        "row_count",
        "click_rate",
        "mean_score",
        "log_loss",
        "auc_trapezoid AS auc",
    )
