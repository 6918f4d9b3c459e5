"""Test the scoring queries against a row-by-row reference implementation of the stored model."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from clickmill.presets import DISPLAY_ADS_SPEC
from clickmill.queries import scoring, streams
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.fixture
def model(read):
    return brute_force.ClickModel(
        DISPLAY_ADS_SPEC, read("token_weights"), read("layer_weights")
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_interactions,
        scoring.score_deep,
        scoring.score_clicks,
        scoring.score_clicks_plain,
        scoring.predict_job,
        streams.stream_scores,
    ],
)
def test_unlabelled_row_outputs_match_reference_model(query, result, rows, read, model):
    output_names = [
        name.replace("predicted", "score") for name in result.schema.names[1:]
    ]
    expected = []
    for row in read("test_log"):
        outputs = model.outputs(row, plain=query is scoring.score_clicks_plain)
        expected.append(
            (row["row_id"], *(float(outputs[name]) for name in output_names))
        )
    assert_same_rows([row.values() for row in rows], expected)


@pytest.mark.parametrize("query", [scoring.evaluate_stored_model])
def test_evaluates_each_shard_on_labelled_rows(rows, read, model):
    pairs_by_shard, expected = defaultdict(list), []
    for row in read("train_log"):
        if row["label"] in (0, 1):
            pairs_by_shard[row["shard"]].append(
                (row["label"], model.outputs(row)["score"])
            )
    for shard, pairs in pairs_by_shard.items():
        labels, scores = zip(*pairs)
        score_bins = np.searchsorted(np.arange(1, 199) / 199, scores)
        auc = (
            float(brute_force.auc(labels, score_bins))
            if len(set(labels)) == 2
            else None
        )
        loss = float(brute_force.log_loss(labels, scores))
        expected.append((shard, len(pairs), fmean(labels), fmean(scores), loss, auc))
    assert_same_rows([row.values() for row in rows], expected)
