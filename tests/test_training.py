"""Training tests on a synthetic log where clicks depend on two interacting categorical features."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from clickmill.models.linear import LinearProblem
from clickmill.models.settings import ModelSpec, TrainingSettings
from clickmill.models.stored import ClickModel
from clickmill.operators.vocabulary import build_vocabulary
from clickmill.sources.store import NotStoredError
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import materialize
from clickmill.spec import FeatureSpec
from tests import brute_force
from tests.comparison import values

SPEC = FeatureSpec("label", ("n",), ("a", "b", "noise"))
SETTINGS = TrainingSettings(
    learning_rate=0.02, batch_size=32, epochs=4, sync_steps=30, workers=3
)
RECIPE = ModelSpec(
    SPEC, "click", {"embedding": 4, "cross": (5, 3), "deep": (8,)}, SETTINGS
)


@pytest.fixture(scope="module")
def log(spark):
    rng, rows = np.random.default_rng(0), []
    for row_id in range(3200):
        a, b, flip_label = rng.random(3) < (0.5, 0.5, 0.1)
        number = [None, 0, -3, 2**31 - 1, int(rng.integers(50))][rng.integers(5)]
        tokens = "x" if a else None, "é" if b else "", f"{rng.integers(2)}"
        rows.append((row_id, row_id % 4, int(a ^ b ^ flip_label), number, *tokens))
    rows += [(-1, 0, 1, None, "unseen", "unseen", None), (-2, 1, None, 1, "x", "", "0")]
    schema = (
        "row_id bigint, fold int, label int, n int, a string, b string, noise string"
    )
    return materialize(create_local_dataframe(spark, rows, schema), "test")


def compute_holdout_auc(scored_df):
    return brute_force.auc(*zip(*scored_df.select("label", "score").collect()))


def test_restore_rejects_missing_or_incomplete_checkpoint(spark, log, tmp_path):
    log.write.parquet(
        str(tmp_path / "fold0" / "step5" / "v000001-draft" / "token_weights")
    )
    for step in (4, 5):
        with pytest.raises(NotStoredError, match=f"fold 0, step {step}"):
            ClickModel.restore(spark, str(tmp_path), 0, step)


def test_linear_weights_converge_with_frequent_and_rare_tokens(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = np.random.default_rng(3)
    tokens = np.array(["hot"] * 120 + [f"rare{i % 8}" for i in range(80)])
    numbers = rng.normal(size=200)
    labels = (
        rng.random(200) < np.where(tokens < "rare4", 0.2, 0.8) + numbers / 9
    ).astype(int)
    rows = zip(range(200), labels.tolist(), numbers.tolist(), tokens.tolist())
    train_df = table(rows, "row_id int, label int, n double, c string")
    spec = FeatureSpec("label", ("n",), ("c",))
    fit = LinearProblem(spec, l2=0.05).fit(train_df)

    weights = {row.token or row.field: row.weight for row in fit.weights.collect()}
    columns = {
        "bias": np.ones(200),
        "n": (numbers - numbers.mean()) / numbers.std(ddof=1),
    }
    columns |= {token: tokens == token for token in set(tokens)}
    features = np.column_stack(list(columns.values()))
    objective, min_loss = brute_force.build_logistic_objective(
        features, labels, (0.25, 0.75), 0.05
    )
    final_loss = objective(np.array([weights[name] for name in columns]))
    assert (
        fit.objectives[-1] == pytest.approx(final_loss)
        and final_loss <= 1.001 * min_loss
    )
