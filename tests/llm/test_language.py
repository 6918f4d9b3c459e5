import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import gru
from clickmill.llm.language import LanguageSettings, fit_language_model, with_language
from clickmill.sources.tables import create_local_dataframe
from tests.comparison import values
from tests.llm.corpora import SYLLABLES, generate_text, with_clashing_columns

SETTINGS = LanguageSettings(sample_rows=90, steps=60)
LABELLED_SCHEMA = "text string, lang string"
RNG = random.Random(0)
TRAINING_ROWS = [
    (generate_text(RNG, 40, lang), lang) for lang in [*SYLLABLES] * 20 + ["north"] * 300
]
TRAINING_ROWS += [TRAINING_ROWS[0]] * 200 + [
    (None, "void"),
    ("123", "void"),
    ("unlabelled", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_clashing_columns(
            create_local_dataframe(spark, TRAINING_ROWS, LABELLED_SCHEMA)
        ),
        settings=SETTINGS,
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 3, rng))
    )
    windows = np.array([[1, 2, 3, 1], [2, 2, gru.PADDING, gru.PADDING]]).T
    labels = np.array([2, 0])
    non_padding_mask = windows != gru.PADDING

    def compute_loss():
        return -np.log(
            gru.probabilities(network, windows)[:, labels, [0, 1]][non_padding_mask]
        ).mean()

    for weights, gradient in zip(
        network, gru.compute_gradient(network, windows, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        if weights is network.inputs:
            perturbation[:, gru.PADDING :: gru.NUM_SYMBOLS] = 0
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(4, 2, np.random.default_rng(1))

    def predict(*symbols):
        return gru.probabilities(network, np.array([symbols]).T)[:3, 0, 0]

    assert predict(1, 2, 3) == pytest.approx(predict(1, 2, 3, gru.PADDING, gru.PADDING))
    assert predict(9, 2, 3)[1] != predict(1, 2, 3)[1] != predict(1, 2, 9)[1]


def test_predicts_language_of_held_out_texts(model, documents):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 30
    result = with_language(
        documents([generate_text(rng, 12, lang) for lang in languages]), model
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert values(result, "lang_pred", "doc_id") == languages
    assert all(0.7 < score <= 1 for score in values(result, "score", "doc_id"))


def test_pooling_covers_entire_long_text_and_is_independent_of_batch(model):
    rng = random.Random(2)
    mixed_text = (
        f"{generate_text(rng, 30_000, 'north')} {generate_text(rng, 70_000, 'south')}"
    )
    (unbatched_probs,) = model.probabilities(pa.array([mixed_text]))
    assert unbatched_probs == pytest.approx([0, 0.32, 0.68], abs=0.05)
    assert model.probabilities(pa.array(["a", mixed_text, ""]))[1] == pytest.approx(
        unbatched_probs, abs=1e-6
    )


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    model, documents
):
    rows = [(1, None), (2, ""), (3, "12 ?! 😀"), (None, "жика"), (None, "жика")]
    result = with_language(with_clashing_columns(documents(rows)), model).collect()
    assert [row.lang_pred for row in result] == ["und"] * 3 + ["east"] * 2
    assert [row.score for row in result[:3]] == [0] * 3 and result[3] == result[4]
    assert {row.label for row in result} == {"extra"}


def test_model_is_independent_of_row_order_and_partitioning(model, table):
    refitted = fit_language_model(
        table(TRAINING_ROWS[::-1], LABELLED_SCHEMA).repartition(5), settings=SETTINGS
    )
    assert all(map(np.array_equal, refitted.network, model.network))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("a", "only")], ("only", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(
    table, documents, rows, expected
):
    trivial_model = fit_language_model(
        table(rows, LABELLED_SCHEMA), settings=replace(SETTINGS, sample_rows=1)
    )
    assert with_language(documents(["text"]), trivial_model).first()[2:] == expected
    assert with_language(documents([]), trivial_model).collect() == []
