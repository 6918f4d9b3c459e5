import random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import quality
from clickmill.llm.quality import QualitySettings, fit_quality_model, with_quality
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from clickmill.sources.tables import create_local_dataframe
from tests.comparison import values
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

SETTINGS = QualitySettings(hash_bits=14, sample_rows=120)
LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(seed, count):
    """Generate synthetic (text, label) pairs: prose (1) and three kinds of low-quality text (0)."""
    rng = random.Random(seed)
    low_quality_generators = [
        lambda: generate_text(rng, 40).upper().replace(" ", "!! "),
        lambda: f"{generate_text(rng, 1, 'south')} " * 40,
        lambda: " ".join(f"{generate_text(rng, 3)} buy now" for _ in range(10)),
    ]
    return [
        (
            (low_quality_generators[i % 3](), 0)
            if i % 4 == 0
            else (generate_text(rng, 40), 1)
        )
        for i in range(count)
    ]


TEXTS, MARKS = zip(*generate_labelled_texts(0, 240), (None, 1))


@pytest.fixture(scope="module")
def model(spark):
    docs = create_local_dataframe(spark, enumerate(TEXTS), "doc_id bigint, text string")
    labels = create_local_dataframe(spark, enumerate(MARKS), LABEL_SCHEMA)
    return fit_quality_model(
        *map(with_clashing_columns, (docs, labels)), settings=SETTINGS
    )


def test_predicts_quality_of_held_out_texts(model, documents):
    texts, labels = zip(
        *generate_labelled_texts(1, 120), (generate_text(random.Random(2), 200_000), 1)
    )
    assert values(with_quality(documents(texts), model), "predicted", "doc_id") == list(
        labels
    )


def test_log_count_ratios_use_ngram_document_frequencies(model):
    counts = np.zeros((2, 2**14), int)
    for text, label in zip(TEXTS, MARKS):
        counts[label, quality.ngram_slots(pa.array([text or ""]), 14)[1]] += 1
    smoothed_freqs = counts / counts.sum(axis=1, keepdims=True) + 1 / counts.sum()
    assert model.ratios == pytest.approx(
        np.log(smoothed_freqs[1] / smoothed_freqs[0]), abs=1e-5
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["a b", "", "b", "b B c a b"]
    text_indices, slots = quality.ngram_slots(pa.array(texts), 20)
    for i, text in enumerate(texts):
        assert (
            slots[text_indices == i].tolist()
            == quality.ngram_slots(pa.array([text]), 20)[1].tolist()
        )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 2))
    labels = np.sign(features @ [1, -2] + 0.5 + rng.normal(size=60))
    settings = QualitySettings(cost=0.5, tolerance=1e-6, max_epochs=20_000)
    weights, bias = quality.fit_linear_svm(
        [np.arange(2)] * 60, list(features), labels, 2, settings
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - labels * (features @ params[:2] + params[2]), 0).sum()
        )

    solution = np.append(weights, bias)
    perturbed = (
        solution + rng.normal(size=(2000, 3)) * np.geomspace(1e-3, 1, 2000)[:, None]
    )
    assert objective(solution) <= min(map(objective, perturbed)) + 1e-5


def test_model_is_independent_of_invalid_labels_row_order_and_join_strategy(
    model, table, documents, configure
):
    configure(BROADCAST_LIMIT_KEY, 0)
    invalid_labels = [(-1, None), (-2, 7), (-3, 0), (-3, 1), (None, 0), (999, 0)]
    labels = table(
        [*enumerate(MARKS), *enumerate(MARKS[:50]), *invalid_labels], LABEL_SCHEMA
    )
    docs = documents(
        [*[(doc_id, "x y") for doc_id in (-1, -2, -3, None)], *enumerate(TEXTS)][::-1]
    )
    refitted = fit_quality_model(docs.repartition(5), labels, settings=SETTINGS)
    assert (
        np.array_equal(refitted.weights, model.weights) and refitted.bias == model.bias
    )


def test_edge_case_rows_are_scored_and_other_columns_are_preserved(model, documents):
    result = with_quality(
        with_clashing_columns(documents(EDGE_CASE_TEXTS * 2)), model
    ).collect()
    scores = [row.score for row in result]
    assert (
        scores[: len(EDGE_CASE_TEXTS)] * 2 == scores
        and scores[0] == scores[1] == scores[2]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert {row.label for row in result} == {"extra"}
    assert with_quality(documents([]), model).collect() == []


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([1, 1], 0.982), ([0], 0.018)])
def test_score_is_constant_with_fewer_than_two_classes(table, documents, marks, score):
    docs = documents(["a b", "c"][: len(marks)])
    trivial_model = fit_quality_model(
        docs, table(enumerate(marks), LABEL_SCHEMA), settings=SETTINGS
    )
    assert trivial_model.scores(pa.array(["a", "d e"])) == pytest.approx(
        [score] * 2, abs=0.002
    )
