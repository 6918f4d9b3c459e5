"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import itertools
import random
import re

import pytest

from clickmill.llm.decontamination import with_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = "doc_id", "n_words", "spans", "item_ids", "n_hit", "contaminated"


def expected_row(doc_id, text, items):
    words = words_of(text, WORD_PATTERN)
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                hit_indices.update(range(i, i + n))
                matched_ids.add(item_id)
    word_offsets = [word.span() for word in re.finditer(WORD_PATTERN, text or "")]
    spans = []
    for is_hit, run in itertools.groupby(range(len(words)), hit_indices.__contains__):
        if is_hit:
            run = list(run)
            spans.append(
                (word_offsets[run[0]][0], word_offsets[run[-1]][1], run[0], run[-1] + 1)
            )
    return (
        doc_id,
        len(words),
        spans,
        sorted(map(str, matched_ids - {None})),
        len(hit_indices),
        bool(hit_indices),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_hits_and_spans_match_brute_force_ngram_search(
    table, documents, automaton_bytes
):
    rng = random.Random(0)
    long_text, other_text, null_id_text = (
        generate_text(rng, 25, "south") for _ in range(3)
    )
    suffix = " ".join(long_text.split()[12:])
    items = [
        (10, long_text),
        (9, f"{suffix} {other_text}"),
        (9, "Zwölf, Boxkämpfer!"),
        (3, "ja"),
        (None, null_id_text),
    ]
    items += [(4, None), (5, "..."), items[0], (11, long_text)]
    texts = [
        f"😀 {generate_text(rng, 9)} -- {long_text.replace(' ', ' ,\n').replace('a', 'A')}; {other_text}. ø {long_text}",
        " ".join(long_text.split()[:9]),
        f"x{' '.join(long_text.split()[:10])}",
        "ZWöLF_boxkämpfer ja ja nein JA jaa",
        null_id_text,
        f"{generate_text(rng, 40_000)} {suffix}",
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0])]
    docs, benchmark = map(
        with_clashing_columns, (documents(rows), table(items, ITEM_SCHEMA))
    )
    result = with_contamination(docs, benchmark, automaton_bytes=automaton_bytes)
    assert sorted(result.select(*RESULT_COLUMNS).collect()) == sorted(
        expected_row(*r, items) for r in rows
    )
    assert sorted(result.columns) == sorted({*docs.columns, *RESULT_COLUMNS})


def test_question_and_answer_columns_are_matched_separately(table, documents):
    benchmark = table(
        [("q", "Why so?", "Because.")], "name string, question string, answer string"
    )
    docs = documents(["so, because", "why not"])
    result = with_contamination(
        docs, benchmark, item_key="name", item_texts=["question", "answer"]
    )
    assert result.select("spans", "item_ids").collect() == [
        ([(4, 11, 1, 2)], ["q"]),
        ([], []),
    ]


def test_empty_inputs_produce_no_matches(table, documents):
    assert (
        with_contamination(documents([]), table([(1, "a")], ITEM_SCHEMA)).collect()
        == []
    )
    result = with_contamination(documents([(None, "a b")]), table([], ITEM_SCHEMA))
    assert result.select(*RESULT_COLUMNS).collect() == [(None, 2, [], [], 0, False)]
