"""Queries that train click models and baselines, and score held-out rows with them.

Shards are assigned to ten folds. A query that trains a single model holds out fold 0.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickmill.models.linear import LinearProblem
from clickmill.models.scoring import Scorer
from clickmill.models.settings import ModelSpec
from clickmill.models.training import TrainingRun
from clickmill.models.trees import CategoryEncoding, TreeSettings
from clickmill.operators.metrics import evaluate
from clickmill.operators.splitting import (
    HELD_OUT,
    HELD_OUT_FOLD,
    TRAINING,
    union_datasets,
    filter_labelled,
    shard_folds,
    with_shard_fold,
)
from clickmill.operators.vocabulary import build_vocabulary
from clickmill.plans import baselines, model_search
from clickmill.plans.chain import run_chain
from clickmill.plans.cross_validate import fold_report, run_cross_validation
from clickmill.plans.epochs import train_epochs
from clickmill.plans.predict import run_inference
from clickmill.plans.train import publish, start_training
from clickmill.plans.update import update_model
from clickmill.presets import DISPLAY_ADS_SPEC, preset
from clickmill.queries.shared import (
    FOLDS,
    KEY,
    LABEL,
    new_store,
    raw_logs_config,
    table_config,
    train_log,
)
from clickmill.sources.store import Overwrite, Store
from clickmill.sources.tables import RowCost, create_local_dataframe
from clickmill.sources.workspace import run_concurrently, new_scratch_path

COUNTS_TREE_SETTINGS = TreeSettings(trees=77)
HASHED_TREE_SETTINGS = TreeSettings(trees=507, feature_share=0.33)
HASHED_ENCODING = CategoryEncoding("hashed", 1000)
TUNING_FOLDS = 3
SHARDS_PER_DELIVERY = 4
_EPOCH_ROWS_SCHEMA = (
    "epoch int, row_id bigint, label int, place bigint, score double, best_epoch int"
)
_DELIVERY_SCORES_SCHEMA = "row_id bigint, delivery int, label int, trained_rows bigint, unknown_fields int, score double"


def cross_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the log's records, then score each of ten folds with a model trained on the rest."""
    results = run_chain(spark, table_config(spark, data_dir))
    return results.read("scores").select(KEY, "fold", LABEL, "score")


def cross_validate_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the click model on search ads, using ten folds grouped by day."""
    config = preset("search", input=data_dir, work_dir=new_scratch_path(spark, "job"))
    scores_df = run_cross_validation(spark, config).read("scores")
    return scores_df.selectExpr("impression_id", "fold", "label AS clicked", "score")


def raw_to_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate two models from raw log files, passing data between stages as files."""
    config = raw_logs_config(spark, data_dir, "display_chain")
    run_chain(spark, config)
    counts_df = Store(spark, config.folder("profile")).read("counts")
    return fold_report(spark, config, shard_folds(counts_df, config.folds))


def cross_validate(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Return per-fold loss and ROC AUC for models trained directly on the input table."""
    config = table_config(spark, data_dir, train_from="input", folds=folds)
    run_cross_validation(spark, config)
    return fold_report(spark, config, shard_folds(train_log(spark, data_dir), folds))


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole labelled week, and write the prediction file for the following day."""
    log_df = train_log(spark, data_dir, RowCost.MODERATE)
    model_spec = preset("display_table").recipe
    run = start_training(new_store(spark, "run"), log_df, model_spec, [KEY]).train()
    checkpoint_dir = new_scratch_path(spark, "checkpoints")
    publish(run, build_vocabulary(log_df, model_spec.spec.categories), checkpoint_dir)
    inference_config = {
        "input": f"{data_dir}/test_log.parquet",
        "checkpoints": checkpoint_dir,
        "fold": HELD_OUT_FOLD,
        "step": run.step_of(HELD_OUT_FOLD),
    }
    return run_inference(
        spark, table_config(spark, data_dir, inference=inference_config)
    )


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model on all fields, save it, and score with the reloaded model."""
    return _train_and_score(
        spark, data_dir, preset("display_table", features=[]).recipe, "log"
    )


def train_plain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the plain model on cleaned, standardized numeric features with large batches."""
    return _train_and_score(spark, data_dir, preset("display_plain").recipe, "fenced")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss, ROC AUC and learning rate per step for five epochs over the whole log."""
    log_df = train_log(spark, data_dir, RowCost.MODERATE)
    model_spec = preset("display_history").recipe
    run = start_training(new_store(spark, "run"), log_df, model_spec, [KEY])
    return run.train().history().drop("fold")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scores of an uninterrupted run with those of a run that was stopped and resumed."""
    log_df = _read_log_with_folds(spark, data_dir)
    model_spec = preset("display_resumable").recipe

    def compute_scores(score_column: str) -> DataFrame:
        run = start_training(new_store(spark, "run"), log_df, model_spec, [KEY])
        if score_column == "resumed_score":
            stopped_run = run.train(until_step=1)
            run = TrainingRun(Store(spark, stopped_run.store.path))
        return (
            run.train()
            .score_held_out()
            .selectExpr(KEY, LABEL, f"score AS {score_column}")
        )

    uninterrupted_df, resumed_df = run_concurrently(
        spark, compute_scores, ["score", "resumed_score"]
    )
    return uninterrupted_df.join(resumed_df.drop(LABEL), KEY)


def train_epochs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five reshuffled epochs; return training row order, held-out scores and best epoch."""
    config = preset("display_epochs")
    store = new_store(spark, "epochs")
    train_epochs(
        store,
        _read_log_with_folds(spark, data_dir),
        config.recipe,
        KEY,
        config.shuffle_seed,
    )
    if "epochs" not in store:
        return create_local_dataframe(spark, [], _EPOCH_ROWS_SCHEMA)
    epochs_df = union_datasets([store.read("orders"), store.read("scores")])
    return epochs_df.withColumn(
        "best_epoch", lit(store.notes["best_epoch"]).cast("int")
    )


def update_model_job(
    spark: SparkSession, data_dir: str, shards_per_delivery: int = SHARDS_PER_DELIVERY
) -> DataFrame:
    """Score each delivery (a batch of shards) with the saved model, then train the model on it."""
    log_df = train_log(spark, data_dir)
    model_spec = preset("display_table", features=[]).recipe
    shards = sorted(shard for (shard,) in log_df.select("shard").distinct().collect())
    store = new_store(spark, "current-model")
    for delivery_id, start in enumerate(range(0, len(shards), shards_per_delivery)):
        delivery_shards = shards[start : start + shards_per_delivery]
        delivery_df = log_df.filter(
            col("shard").between(delivery_shards[0], delivery_shards[-1])
        )
        store = update_model(store.path, delivery_df, str(delivery_id), model_spec, KEY)
    if "scores" not in store:
        return create_local_dataframe(spark, [], _DELIVERY_SCORES_SCHEMA)
    return store.read("scores").selectExpr(
        KEY,
        "int(delivery) AS delivery",
        LABEL,
        "trained_rows",
        "unknown_fields",
        "score",
    )


def fit_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model to convergence and save its weights and objective history.

    Returns one interpretable weight per numeric feature and token.
    """
    fit_result = LinearProblem(DISPLAY_ADS_SPEC).fit(
        train_log(spark, data_dir, RowCost.MODERATE)
    )
    history_df = create_local_dataframe(
        spark, enumerate(fit_result.objectives), "iteration int, objective double"
    )
    store = new_store(spark, "linear-model")
    store.commit(
        {
            "weights": Overwrite(fit_result.weights),
            "objectives": Overwrite(history_df.coalesce(1)),
        }
    )
    return store.read("weights")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated scores from a logistic regression on hashed features."""
    log_df = _read_log_with_folds(spark, data_dir)
    store = new_store(spark, "logistic")
    scores_df = baselines.logistic_baseline(store, log_df, DISPLAY_ADS_SPEC, KEY)
    return scores_df.select(KEY, "fold", LABEL, "score")


def factorization_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out scores from a field-aware factorization machine."""
    log_df = _read_log_with_folds(spark, data_dir)
    store = new_store(spark, "factorization")
    return baselines.factorization_baseline(
        store, log_df, DISPLAY_ADS_SPEC, KEY
    ).select(KEY, LABEL, "score")


def boosted_counts_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out scores from gradient-boosted trees on numeric features only."""
    log_df = _read_log_with_folds(spark, data_dir)
    store = new_store(spark, "trees")
    scores_df = baselines.boosted_baseline(
        store, log_df, DISPLAY_ADS_SPEC, KEY, settings=COUNTS_TREE_SETTINGS
    )
    return scores_df.select(KEY, LABEL, "score")


def boosted_hashed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out scores from gradient-boosted trees on numeric and 1,000 hashed features."""
    log_df = _read_log_with_folds(spark, data_dir)
    store = new_store(spark, "trees")
    scores_df = baselines.boosted_baseline(
        store, log_df, DISPLAY_ADS_SPEC, KEY, HASHED_ENCODING, HASHED_TREE_SETTINGS
    )
    return scores_df.select(KEY, LABEL, "score")


def boosted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out loss and ROC AUC of boosted trees with and without categorical features."""
    variants = {
        "numbers": boosted_counts_baseline,
        "numbers_and_hashed": boosted_hashed_baseline,
    }

    def score_variant(name: str) -> DataFrame:
        return variants[name](spark, data_dir).withColumn("features", lit(name))

    scores_df = union_datasets(run_concurrently(spark, score_variant, variants))
    return evaluate(scores_df, ["features"]).selectExpr(
        "features", "row_count", "log_loss", "auc_trapezoid AS auc"
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical encodings and tree settings by cross-validated loss, and keep the best."""
    encodings = [
        CategoryEncoding("hashed", 128),
        HASHED_ENCODING,
        CategoryEncoding("frequent", 20),
    ]
    tree_settings = [HASHED_TREE_SETTINGS, replace(HASHED_TREE_SETTINGS, depth=2)]
    log_df = _read_log_with_folds(spark, data_dir, TUNING_FOLDS)
    store = new_store(spark, "tree-search")
    return model_search.tune_trees(
        store, log_df, DISPLAY_ADS_SPEC, KEY, encodings, tree_settings
    )


def compare_numeric_binnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank squared-log, quantile and skew-aware binning of the count features by held-out loss."""
    return model_search.compare_binnings(
        _read_log_with_folds(spark, data_dir), DISPLAY_ADS_SPEC
    )


def _read_log_with_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    return filter_labelled(
        with_shard_fold(train_log(spark, data_dir, RowCost.MODERATE), folds), LABEL
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, model_spec: ModelSpec, numeric_transform: str
) -> DataFrame:
    log_df = _read_log_with_folds(spark, data_dir)
    run = start_training(
        new_store(spark, "run"), log_df, model_spec, [KEY], numeric_transform
    ).train()
    vocab_df = build_vocabulary(log_df.filter(TRAINING), model_spec.spec.categories)
    scorer = Scorer(publish(run, vocab_df, new_scratch_path(spark, "checkpoints")), KEY)
    return scorer.probabilities(log_df.filter(HELD_OUT), keep=[LABEL]).select(
        KEY, LABEL, "score"
    )
