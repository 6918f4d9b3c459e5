"""Batch inference: score unlabelled impressions and write the predictions."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickmill.config import JobConfig
from clickmill.models.scoring import Scorer
from clickmill.models.stored import ClickModel
from clickmill.models.training import TrainingRun
from clickmill.plans.inputs import model_input, read_identified
from clickmill.plans.prepare import fill_like_latest_shard
from clickmill.plans.train import publish, published_model
from clickmill.plans.vocabularies import VOCABULARY
from clickmill.sources.store import Store
from clickmill.sources.tables import RowCost

# Header of the prediction CSV files.
PREDICTION_COLUMNS = ("Id", "Predicted")

logger = logging.getLogger(__name__)


def run_inference(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Score unlabelled impressions and write their click probabilities as CSV.

    Each task writes its own part file with a header. Returns the predictions read back from CSV.
    """
    inference = config.inference
    if not inference.input:
        raise ValueError("the configuration names no inference.input")
    input_config = replace(config, input=inference.input)
    df, key = read_identified(spark, input_config, RowCost.HEAVY, labelled=False)
    if inference.weights:
        model = ClickModel.from_tables(spark, inference.weights, config.roles)
    elif inference.checkpoints:
        model = ClickModel.restore(
            spark, inference.checkpoints, inference.fold, inference.step
        )
    elif inference.published:
        model = published_model(Store(spark, inference.published))
        df = model_input(df, config)
    else:
        model = _publish_trained_model(spark, config)
        df = _preprocess_for_inference(df, config)
    scored = Scorer(model, key).probabilities(df)
    predictions = scored.select(key, "score").toDF(*PREDICTION_COLUMNS)

    store = Store(spark, config.folder("predictions"))
    folder = store.new_folder()
    predictions.write.csv(f"{store.path}/{folder}", header=True)
    store.commit({}, folder=folder)
    logger.info("wrote the predictions to %s/%s", store.path, folder)
    return spark.read.csv(f"{store.path}/{folder}", predictions.schema, header=True)


def _publish_trained_model(spark: SparkSession, config: JobConfig) -> ClickModel:
    run = TrainingRun(Store(spark, config.folder("models")))
    vocabulary = Store(spark, config.folder(VOCABULARY)).read(VOCABULARY)
    return publish(run, vocabulary, config.folder("checkpoints"), config.inference.fold)


def _preprocess_for_inference(df: DataFrame, config: JobConfig) -> DataFrame:
    imputed = (
        fill_like_latest_shard(df, config) if config.train_from == "records" else df
    )
    return model_input(imputed, config)
