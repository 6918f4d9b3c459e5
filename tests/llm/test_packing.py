import itertools
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm import patterns
from clickmill.llm.packing import (
    DEFAULT_TOKENIZER,
    split_documents,
    pack_pieces,
    assemble_sequences,
)
from clickmill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

FRAGMENTS = [
    *" \n\r\t  \u0085\x1c'.,!<|é中😀1",
    "  ",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=25)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**12]), min_size=1, max_size=20))
def test_packing_plan_matches_length_histogram_exactly(counts):
    packed_counts = Counter()
    for pattern, repeats in patterns.plan(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(
            length * num_pieces for length, num_pieces in pattern
        ) <= len(counts)
        for length, num_pieces in pattern:
            packed_counts[length] += num_pieces * repeats
    assert [packed_counts[length + 1] for length in range(len(counts))] == counts


def test_least_squares_finds_a_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [27, 27, 46] * 300, minlength=101)
    assert sum(repeats for _, repeats in patterns.plan(histogram)) == 900
    assert sum(repeats for _, repeats in patterns.best_fit_decreasing(histogram)) > 950


def test_pattern_counts_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(100, size=24))
    full_patterns = patterns.enumerate_full_patterns(histogram > 0)
    repeats = patterns.fit_pattern_counts(full_patterns, histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=25) for pattern in full_patterns]
    )
    gradient = packing_matrix @ (
        np.linspace(0, 1, 25) * (repeats @ packing_matrix - histogram)
    )
    assert (
        repeats.min() >= 0
        and gradient.min() > -0.01
        and np.abs(gradient[repeats > 0]).max() < 0.01
    )


def test_documents_round_trip_through_packed_sequences(documents):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 100,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 20_000),
    ]
    packed = pack_pieces(
        split_documents(with_clashing_columns(documents(texts)), capacity=64),
        capacity=64,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    pieces = sorted(packed.collect())
    assert {row.doc_id for row in pieces} == set(range(len(texts)))
    for doc_id, doc_pieces in itertools.groupby(pieces, lambda row: row.doc_id):
        restored = []
        for i, row in enumerate(doc_pieces):
            assert (row.piece, row.start) == (i, len(restored)) and (
                i == 0 or row.length == 64
            )
            ids = np.frombuffer(sequences[row.sequence_id].ids, TOKEN_ID_DTYPE)
            restored += ids[row.offset :][: row.length].tolist()
        assert restored == [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(sum(row.lengths) for row in sequences.values()) == 64
    assert len(sequences) <= 1.02 * sum(row.length for row in pieces) / 64


def test_duplicate_rows_get_distinct_positions_regardless_of_row_order(table):
    rows = [(None, 3, -1)] * 5 + [(1, 2, -1), (2, 2, -1)]
    schema = "key int, length int, offset int"
    result, shuffled_result = (
        sorted(
            pack_pieces(with_clashing_columns(pieces), 8).collect(),
            key=lambda row: row[-2:],
        )
        for pieces in (table(rows, schema), table(rows[::-1], schema).repartition(3))
    )
    assert (
        result == shuffled_result
        and len({(row.sequence_id, row.offset) for row in result}) == 7
    )
    assert result[-1].sequence_id == 2 and {row.row for row in result} == {"extra"}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(table, length):
    with pytest.raises(ValueError, match="1 rows have no length"):
        pack_pieces(table([(length,), (1,)], "length int"), 8)


def test_empty_input_returns_no_rows(documents):
    assert pack_pieces(split_documents(documents([]))).collect() == []


def test_trailing_whitespace_tokens_are_unaffected_by_next_text(both):
    encoder, tokenizer = both
    ids, offsets = encoder.encode(pa.array(["\n\n", "0"]))
    assert (
        ids[: offsets[1]].tolist()
        == tokenizer.encode("\n\n", add_special_tokens=False).ids
    )
