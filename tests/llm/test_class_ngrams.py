import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import class_ngrams, exchange
from clickmill.llm.class_ngrams import (
    ClassSettings,
    suffix_units,
    fit_class_model,
    score_texts,
)
from clickmill.llm.texts import Words
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from clickmill.sources.tables import create_local_dataframe
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    words_of,
)

SETTINGS = ClassSettings(classes=6, sweeps=6, min_count=5, held_words=20)
# Synthetic grammar: a sentence contains one word from each class, in order.
WORD_CLASSES = [[f"{prefix}{i}" for i in range(6)] for prefix in ("the", "cat", "runs")]
END = " "


def generate_sentences(rng, count):
    return " ".join(rng.choice(words) for _ in range(count) for words in WORD_CLASSES)


RNG = random.Random(0)
TRAINING_TEXTS = [
    *(f"{generate_sentences(RNG, 40)} {generate_text(RNG, 3)}" for _ in range(60)),
    *EDGE_CASE_TEXTS,
    "x" * 99,
]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_local_dataframe(
        spark, enumerate(TRAINING_TEXTS), "doc_id bigint, text string"
    )
    return fit_class_model(with_clashing_columns(docs), settings=SETTINGS)


def make_word_classifier(model):
    """Return a function mapping a text's words to classes, falling back to their suffix classes."""
    class_by_word = {
        bytes(word): class_id
        for word, class_id in model.word_classes.select("word", "class").collect()
    }

    def classify_words(text):
        words = Words.of(pa.array([text or ""])).lowered
        return list(
            map(
                class_by_word.get,
                words.to_pylist(),
                model.classes[suffix_units(words)].tolist(),
            )
        )

    return classify_words


def assert_same_model(actual, expected):
    shared_units = slice(
        class_ngrams.FIRST_WORD_UNIT
        + min(m.lexicon.clustered for m in (actual, expected))
    )
    assert np.array_equal(actual.classes[shared_units], expected.classes[shared_units])
    assert sorted(actual.word_classes.collect()) == sorted(
        expected.word_classes.collect()
    )
    assert np.array_equal(actual.bigrams, expected.bigrams)


def expected_scores(model, rows):
    """Compute reference scores token by token, using only the model's word class assignments."""
    classify_words = make_word_classifier(model)
    word_counts = Counter()
    bigram_counts = Counter()
    class_counts = Counter()
    vocab_sizes = Counter()
    for text in TRAINING_TEXTS:
        classes = [0, *classify_words(text), 0]
        bigram_counts.update(zip(classes, classes[1:]))
        for word, class_id in zip([*words_of(text), END], classes[1:]):
            vocab_sizes[class_id] += word not in word_counts
            word_counts[word] += 1
            class_counts[class_id] += 1
    for doc_id, text in rows:
        tokens, classes = [*words_of(text), END], [0, *classify_words(text), 0]
        smoothed_total = word_counts.total() + 0.1 * (len(word_counts) + 1)
        base_score = math.fsum(
            math.log10((word_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        score = math.fsum(
            math.log10(
                (bigram_counts[prev_class, class_id] + 0.5)
                / (class_counts[prev_class] + 0.5 * SETTINGS.classes)
            )
            + math.log10(
                (word_counts[token] + 0.5)
                / (
                    class_counts[class_id]
                    + 0.5 * (vocab_sizes[class_id] + (class_id > 0))
                )
            )
            for token, prev_class, class_id in zip(tokens, classes, classes[1:])
        )
        num_known = sum(token in word_counts for token in tokens)
        yield doc_id, len(tokens), num_known, base_score, score, 10 ** (
            -score / len(tokens)
        )


def test_scores_match_reference_implementation(model, documents):
    texts = [
        *TRAINING_TEXTS,
        "The0 unseen CAT1",
        f"{generate_sentences(random.Random(1), 30_000)} unseen",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result = score_texts(with_clashing_columns(documents(rows)), model)
    assert_same_rows(result.collect(), expected_scores(model, rows))


def test_exchange_separates_word_classes_and_scores_depend_on_word_order(
    model, documents
):
    classify_words = make_word_classifier(model)
    class_sets = [set(classify_words(" ".join(words))) for words in WORD_CLASSES]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))
    unseen = generate_sentences(random.Random(2), 50)
    scored = score_texts(documents([unseen, " ".join(reversed(unseen.split()))]), model)
    (forward_score, reversed_score), (base_score, reversed_base_score) = values(
        scored, "score", "doc_id"
    ), values(scored, "base_score", "doc_id")
    assert (
        base_score == pytest.approx(reversed_base_score)
        and reversed_score < base_score < forward_score - 150 * 0.4
    )


def test_model_is_independent_of_partitioning_and_held_words_setting(model, documents):
    shuffled = documents(TRAINING_TEXTS[::-1]).repartition(5)
    refitted = fit_class_model(shuffled, settings=replace(SETTINGS, held_words=1000))
    assert_same_model(refitted, model)
    assert_same_rows(*(score_texts(shuffled, m).collect() for m in (model, refitted)))


def test_every_frequent_word_is_clustered_by_its_own_context(documents):
    # Synthetic words sharing a suffix: too many for 16-bit IDs, and two too long for the lexicon.
    words = [f"{prefix}-word" for prefix in (*range(70_000), "x" * 99, "y" * 99)]
    contexts = "a {} b", "c {} d"
    sentences = [contexts[i % 2].format(word) for i, word in enumerate(words)]
    training_texts = [" ".join(sentences[i::99]) for i in range(99)] * 2
    settings = ClassSettings(classes=12, min_count=2, held_words=30_000)
    fitted = fit_class_model(documents(training_texts), settings=settings)

    # Equally frequent words forced into one class would get the same score in the same context.
    scored = score_texts(documents(map(contexts[0].format, words)), fitted)
    scores = values(scored, "score", "doc_id")
    assert min(scores[::2]) > max(scores[1::2]) + 1
    assert fitted.word_classes.select("unit").distinct().count() == len(
        [*words, *"abcd"]
    )
    assert fitted.tokens == 2 * 3 * len(words) + len(training_texts)


def test_joining_all_words_and_classes_gives_the_same_model(
    model, documents, configure
):
    configure(BROADCAST_LIMIT_KEY, 0)
    refitted = fit_class_model(
        documents(TRAINING_TEXTS), settings=replace(SETTINGS, held_words=0)
    )
    assert_same_model(refitted, model)
    result = score_texts(documents(TRAINING_TEXTS), refitted).collect()
    assert_same_rows(result, expected_scores(model, enumerate(TRAINING_TEXTS)))


def test_word_filter_false_positives_fall_back_to_suffix_classes(model, documents):
    lexicon = replace(
        model.lexicon, marks=np.full(class_ngrams.WORD_FILTER_BITS // 64, -1)
    )
    rows = list(enumerate([*TRAINING_TEXTS, "unseen the0 never seen"]))
    result = score_texts(documents(rows), replace(model, lexicon=lexicon))
    assert_same_rows(result.collect(), expected_scores(model, rows))


def test_shard_count_and_pair_key_width_scale_with_unit_count():
    layout = exchange.Layout.of(units=50_000_000, bigrams=10**9)
    assert (
        layout.units / layout.shards <= exchange.UNITS_PER_SHARD and layout.span > 2**32
    )
    max_unit_ids = np.full(3, layout.units - 1, np.int32)
    (batch,) = exchange.counted([(max_unit_ids, max_unit_ids - 1)], layout)
    (row,) = batch.to_pylist()
    local_index, second_unit = divmod(
        np.frombuffer(row["pairs"], np.uint64).item(), layout.units
    )
    assert (local_index * layout.shards + row["shard"], second_unit) == (
        max_unit_ids[0],
        max_unit_ids[0] - 1,
    )
    assert list(row["counts"]) == [3]


def test_move_gain_matches_log_likelihood_change_up_to_a_constant():
    rng = np.random.default_rng(0)
    bigrams, (outgoing, incoming) = rng.integers(9, size=(5, 5)), rng.integers(
        3, size=(2, 5)
    )
    for target, gain in enumerate(
        exchange.likelihood_gains(bigrams, outgoing, incoming, 4)
    ):
        merged = bigrams.copy()
        merged[target] += outgoing
        merged[:, target] += incoming
        merged[target, target] += 4
        unmerged = np.block([[bigrams, incoming[:, None]], [outgoing, 4]])
        delta = exchange.log_likelihood(merged) - exchange.log_likelihood(unmerged)
        offset = delta - gain if target == 0 else offset
        assert delta - gain == pytest.approx(offset)


def test_every_token_is_unknown_with_empty_training_data(documents):
    untrained = fit_class_model(documents([]), settings=SETTINGS)
    (row,) = score_texts(documents(["a b"]), untrained).collect()
    assert (untrained.tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert row.base_score == pytest.approx(0) and row.perplexity == pytest.approx(
        SETTINGS.classes
    )
    assert score_texts(documents([]), untrained).collect() == []
