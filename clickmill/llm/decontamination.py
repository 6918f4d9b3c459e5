"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions, answers and documents share the same normalisation: A-Z is lowercased, and each run of
ASCII punctuation and whitespace collapses to one space. The automaton indexes the word n-grams of
all benchmark items. Each document is scanned once and matches are mapped back to the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clickmill.functions.sql import quote
from clickmill.llm.texts import (
    PUNCTUATION_AND_SPACE,
    Analyzer,
    Words,
    as_bytes,
    character_offsets,
    utf8,
    with_analysis,
)
from clickmill.sources.buffers import sizes_to_offsets
from clickmill.sources.workspace import materialize

SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_NORMALISE_TABLE = bytes.maketrans(
    PUNCTUATION_AND_SPACE, b" " * len(PUNCTUATION_AND_SPACE)
).lower()
# Estimated per-item overhead for the id and bookkeeping, in equivalent bytes of text.
_ITEM_OVERHEAD = 8
# Sort spans and merge those that overlap or are adjacent.
_MERGED_SPANS_SQL = f"""
    aggregate(array_sort(concat(earlier_spans, spans)), CAST(array() AS {SPANS_TYPE}), (done, next) ->
        CASE WHEN try_element_at(done, -1).end_word >= next.end_word THEN done
             WHEN try_element_at(done, -1).end_word >= next.first_word
             THEN array_append(slice(done, 1, size(done) - 1), named_struct(
                 'start', element_at(done, -1).start, 'end', next.end,
                 'first_word', element_at(done, -1).first_word, 'end_word', next.end_word))
             ELSE array_append(done, next) END)
"""


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 512 << 10,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` to every row.

    ``item_texts`` names the benchmark's question and answer columns. An item text shorter than
    ``window_words`` is matched as a single n-gram. ``spans`` contains the maximal runs of words
    covered by matched n-grams, as half-open code point and word ranges. ``item_ids`` contains the
    keys of the matched items as sorted strings.

    Null text is treated as empty in both inputs. Benchmark items are deduplicated, and an item with
    a null key still matches but is omitted from ``item_ids``. Each row of ``docs`` is processed
    independently. Input columns are preserved unless their names collide with an output column.

    An automaton uses roughly 500 times as much memory as its input text. A benchmark larger than
    ``automaton_bytes`` is hash-partitioned into shards whose automata are applied sequentially.
    Sharding does not affect the result.
    """
    items_df = benchmark.select(
        col(quote(item_key)).cast("string").alias("item"),
        explode(array(*map(utf8, item_texts))).alias("text"),
    ).distinct()
    total_bytes = items_df.agg(F.sum(length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    n_shards = math.ceil(total_bytes / automaton_bytes)

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items_df.filter(
            pmod(xxhash64("item", "text"), lit(n_shards)) == shard
        ).toArrow()
        schema = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"
        return with_analysis(
            df,
            col("row")[text],
            schema,
            lambda: _build_scanner(shard_items, window_words),
        )

    scanned_df = match_shard(docs.select(struct("*").alias("row")), 0)
    for shard in range(1, n_shards):
        previous_df = scanned_df.selectExpr(
            "row", "spans AS earlier_spans", "item_ids AS earlier_ids"
        )
        merged_ids = array_sort(array_union("earlier_ids", "item_ids"))
        scanned_df = match_shard(materialize(previous_df, "contamination"), shard)
        scanned_df = scanned_df.withColumns(
            {"spans": expr(_MERGED_SPANS_SQL), "item_ids": merged_ids}
        )
    output_exprs = {
        "n_words": "n_words",
        "spans": "spans",
        "item_ids": "item_ids",
        "n_hit": "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)",
        "contaminated": "size(spans) > 0",
    }
    passthrough_cols = (
        f"row.{quote(name)}"
        for name in docs.columns
        if name.lower() not in output_exprs
    )
    return scanned_df.selectExpr(
        *passthrough_cols, *(f"{sql} AS {name}" for name, sql in output_exprs.items())
    )


def _normalise_words(words: Sequence[bytes]) -> str:
    """Join words with single spaces, pad both ends, and decode as one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_scanner(items: pa.Table, window_words: int) -> Analyzer:
    items_by_ngram = defaultdict(set)
    for item_id, content in zip(items["item"].to_pylist(), items["text"].to_pylist()):
        words = content.translate(_NORMALISE_TABLE).split()
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            items_by_ngram[_normalise_words(words[start : start + window_words])].add(
                item_id
            )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, ngram in enumerate(items_by_ngram):
        automaton.add_word(ngram, ngram_id)
    automaton.make_automaton()
    ngram_lengths = np.array([ngram.count(" ") - 1 for ngram in items_by_ngram])
    postings = [tuple(item_ids - {None}) for item_ids in items_by_ngram.values()]

    def scan_document(content: bytes) -> tuple[int, list, list]:
        words = content.translate(_NORMALISE_TABLE).split()
        matches = automaton.iter(_normalise_words(words)) if postings else ()
        end_offsets, ngram_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        if not len(end_offsets):
            return len(words), [], []
        matched_items = set().union(
            *(postings[ngram_id] for ngram_id in np.unique(ngram_ids))
        )
        return (
            len(words),
            _matches_to_spans(content, end_offsets, ngram_lengths[ngram_ids]),
            sorted(matched_items),
        )

    return lambda texts: list(zip(*map(scan_document, as_bytes(texts))))


def _matches_to_spans(
    content: bytes, end_offsets: np.ndarray, ngram_lengths: np.ndarray
) -> list[tuple]:
    """Convert match end offsets in the normalised text to merged spans in the original text."""
    words = Words.of(pa.array([content], pa.large_binary()), PUNCTUATION_AND_SPACE)
    space_offsets = sizes_to_offsets(words.sizes + 1)
    match_ends = np.searchsorted(space_offsets, end_offsets)
    start_counts, end_counts = (
        np.bincount(idx, minlength=len(space_offsets))
        for idx in (match_ends - ngram_lengths, match_ends)
    )
    is_hit = np.cumsum(start_counts - end_counts) > 0
    first_word, end_word = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )
    byte_offsets = np.stack(
        [words.starts[first_word], (words.starts + words.sizes)[end_word - 1]]
    )
    return list(
        zip(
            *character_offsets(content, byte_offsets).tolist(),
            first_word.tolist(),
            end_word.tolist(),
        )
    )
