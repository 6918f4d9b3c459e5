"""Text scoring with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class), both additively smoothed.
Classes are assigned by exchange clustering. Every word with at least ``min_count`` occurrences is
its own clustering unit, with no cap on the number of units. Rarer words have too little context to
be clustered individually, so they share one unit per suffix bucket. An out-of-vocabulary word gets
its class the same way, along with the probability mass of one unseen word in that class.

All word counts are exact. The vocabulary and class assignments are DataFrames of unbounded size:
tasks keep the most frequent words in an in-memory lexicon, and the rest are looked up with a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from clickmill.functions.sql import named_expressions, quote
from clickmill.llm.exchange import COUNTS_SCHEMA, Layout, cluster_units, counted
from clickmill.llm.texts import Words, as_bytes, iter_text_slices, utf8, with_analysis
from clickmill.operators.joins import attach
from clickmill.operators.ordering import running_sums, with_slices
from clickmill.sources.buffers import to_buffer_and_offsets
from clickmill.sources.workspace import materialize

# Unit of the end-of-text token, which also precedes the first word. The only member of class 0.
BOUNDARY_UNIT = 0
SUFFIX_BYTES = 4
NUM_SUFFIX_BUCKETS = 4093
FIRST_WORD_UNIT = 1 + NUM_SUFFIX_BUCKETS
# Longer words are excluded from the lexicon to bound the bytes sent to each task.
MAX_LEXICON_WORD_BYTES = 64
# Number of word counts a task buffers in memory before aggregating and emitting them.
MAX_BUFFERED_WORDS = 600_000
UNIGRAM_SMOOTHING = 0.1
# Size of the Bloom filter that lets most rare words skip a join. Does not affect scores.
WORD_FILTER_BITS = 2**24
# Bigrams to resolve with a join. A word column is set if the word may be a unit not in the lexicon.
PENDING_SCHEMA = "first bigint, second bigint, first_word binary, second_word binary"


@dataclass(frozen=True)
class ClassSettings:
    """Model size and training hyperparameters."""

    classes: int = 64  # class 0 is reserved for the boundary token
    sweeps: int = 8  # exchange clustering passes
    min_count: int = 30  # minimum frequency for a word to get its own unit
    held_words: int = (
        200_000  # maximum size of the in-memory lexicon; does not affect scores
    )
    emission_smoothing: float = 0.5
    transition_smoothing: float = 0.5


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts; the first ``clustered`` have their own units."""

    words: pa.Array
    counts: np.ndarray
    clustered: int
    marks: (
        np.ndarray | None
    )  # CRC32 Bloom filter of the word units outside the lexicon, if any

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's rank (-1 if not in the lexicon), unit and pending flag.

        A pending word falls back to its suffix unit unless a join finds a unit of its own.
        """
        encoded = words.lowered.dictionary_encode()
        ranks = pc.index_in(encoded.dictionary, self.words).fill_null(-1).to_numpy()
        is_unit = (ranks >= 0) & (ranks < self.clustered)
        units = np.where(
            is_unit, FIRST_WORD_UNIT + ranks, suffix_units(encoded.dictionary)
        )
        is_pending = np.zeros(len(ranks), bool)
        if self.marks is not None:
            missed_words = as_bytes(encoded.dictionary.filter(ranks < 0))
            bits = (
                np.fromiter(map(zlib.crc32, missed_words), np.int64) % WORD_FILTER_BITS
            )
            is_pending[ranks < 0] = (self.marks[bits // 64] >> (bits % 64)) & 1
        return (
            ranks[encoded.indices],
            units[encoded.indices],
            is_pending[encoded.indices],
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Apart from the two DataFrames, its size is bounded by its settings."""

    vocabulary: DataFrame  # word and count
    word_classes: DataFrame  # word, unit and class of every word with its own unit
    lexicon: Lexicon
    classes: (
        np.ndarray
    )  # class of the boundary, each suffix unit and each word unit in the lexicon
    bigrams: np.ndarray  # class x class bigram counts
    types: np.ndarray  # number of distinct tokens per class
    settings: ClassSettings

    @property
    def tokens(self) -> int:
        """The number of training tokens, including one end-of-text token per text."""
        return int(self.bigrams.sum())

    def log_factors(self) -> np.ndarray:
        """Return log10(token probability / smoothed count), indexed by previous class and class."""
        transitions = self.bigrams + self.settings.transition_smoothing
        num_outcomes = self.types + 1
        num_outcomes[BOUNDARY_UNIT] = 1
        class_totals = (
            self.bigrams.sum(axis=0) + self.settings.emission_smoothing * num_outcomes
        )
        return np.log10(
            transitions / transitions.sum(axis=1, keepdims=True) / class_totals
        )


def fit_class_model(
    docs_df: DataFrame,
    text_col: str = "text",
    settings: ClassSettings = ClassSettings(),
) -> ClassModel:
    """Count words and bigrams across all rows, then cluster the words into classes.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Null texts are treated as empty, and rows are not deduplicated. Frequency ties are broken by
    comparing word bytes, so row order and partitioning do not affect the model.
    """
    texts_df = docs_df.select(utf8(text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word binary, count bigint, unit int"
    )
    vocab_df = partial_counts_df.groupBy("word", "unit").agg(
        F.sum("count").alias("count")
    )
    vocab_df = materialize(vocab_df, "vocabulary")
    units_df = _build_units(vocab_df, settings)
    layout = Layout.of(*units_df.agg(F.count("*"), F.sum("count")).first())
    lexicon = _build_lexicon(vocab_df, units_df, settings)
    unit_bigrams_df = _count_unit_bigrams(texts_df, units_df, lexicon, layout)
    assignments_df, bigrams = cluster_units(
        unit_bigrams_df, units_df, layout, settings.classes, settings.sweeps
    )
    units_df = materialize(
        units_df.drop("class").join(assignments_df.hint("merge"), "unit"),
        "word-classes",
    )

    lexicon_units_df = units_df.filter(
        col("unit") < FIRST_WORD_UNIT + lexicon.clustered
    )
    classes = (
        lexicon_units_df.select("unit", "class")
        .toArrow()
        .sort_by("unit")["class"]
        .to_numpy()
    )
    class_sizes = units_df.groupBy("class").agg(F.sum("types")).toArrow()
    type_counts = np.bincount(class_sizes[0], class_sizes[1], settings.classes)
    type_counts[BOUNDARY_UNIT] = bigrams.any()
    word_classes_df = _filter_word_units(units_df).select("word", "unit", "class")
    return ClassModel(
        vocab_df.select("word", "count"),
        word_classes_df,
        lexicon,
        classes,
        bigrams,
        type_counts,
        settings,
    )


def score_texts(
    docs_df: DataFrame,
    model: ClassModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each text with a fitted model.

    Returns ``key_col``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the text including its end-of-text token, and
    ``base_score`` is the equivalent under a smoothed unigram model with the same counts.
    ``n_known`` counts the tokens seen in training. A null or blank text has only the end-of-text
    token. Rows are scored independently, even with null or duplicate keys, and other columns are
    ignored.
    """
    lexicon = model.lexicon
    classes = model.classes
    log_factors = model.log_factors()
    pseudocounts = UNIGRAM_SMOOTHING, model.settings.emission_smoothing
    # Append the end-of-text count last so that rank -1 indexes it.
    counts = np.append(lexicon.counts, model.bigrams[BOUNDARY_UNIT].sum())

    def make_analyzer():
        terms = [counts > 0, *(np.log10(counts + alpha) for alpha in pseudocounts)]

        def analyze(texts: pa.Array) -> list:
            words = Words.of(texts)
            token_offsets = words.bounds + np.arange(len(words.bounds))
            ranks, units, is_pending = lexicon.look_up(words)
            hits = np.flatnonzero(ranks >= 0)
            misses = np.flatnonzero(ranks < 0)
            text_indices, ranks = words.owners()[hits], ranks[hits]
            num_known, base_score, word_score = (
                np.bincount(text_indices, term[ranks], len(texts)) + term[-1]
                for term in terms
            )
            bigram_scores = log_factors[_bigrams(classes[units], words.bounds)]
            positions, pending = _find_pending_bigrams(
                words, classes[units], is_pending
            )
            bigram_scores[positions] = 0
            score = word_score + np.add.reduceat(bigram_scores, token_offsets[:-1])
            missed_words = words.lowered.take(misses).cast(pa.binary())
            missed_words = pa.ListArray.from_arrays(
                np.searchsorted(misses, words.bounds), missed_words
            )
            pending = pa.ListArray.from_arrays(
                np.searchsorted(positions, token_offsets), pending
            )
            return [
                words.counts() + 1,
                num_known,
                base_score,
                score,
                missed_words,
                pending,
            ]

        return analyze

    texts_df = docs_df.select(
        col(quote(key_col)).alias("id"), utf8(text_col).alias("text")
    )
    schema = (
        "n_tokens bigint, known bigint, base double, score double, unheld array<binary>,"
        f" pending array<struct<{PENDING_SCHEMA}>>"
    )
    scores_df = with_analysis(texts_df, "text", schema, make_analyzer).drop("text")
    scores_df = materialize(
        scores_df.withColumn("row", monotonically_increasing_id()), "scores"
    )
    count = coalesce("count", lit(0))
    adjustments_df = (
        attach(
            scores_df.select("row", explode("unheld").alias("word")),
            model.vocabulary,
            ["word"],
        )
        .select("row", "count", *(log10(count + alpha) for alpha in pseudocounts))
        .toDF("row", "count", "base", "score")
    )
    if lexicon.marks is not None:
        adjustments_df = adjustments_df.unionByName(
            _score_pending_bigrams(scores_df, model), allowMissingColumns=True
        )
    adjustments_df = adjustments_df.groupBy("row").agg(
        *named_expressions(
            more_known="count(count)", more_base="sum(base)", more_score="sum(score)"
        )
    )
    unigram_total = model.tokens + UNIGRAM_SMOOTHING * (int(model.types.sum()) + 1)
    totals_df = scores_df.join(adjustments_df, "row", "left").selectExpr(
        "id",
        "n_tokens",
        "known + coalesce(more_known, 0) AS n_known",
        f"base + coalesce(more_base, 0) - n_tokens * log10({unigram_total}D) AS base_score",
        "score + coalesce(more_score, 0) AS score",
    )
    perplexity = expr("pow(10, -score / n_tokens)")
    return totals_df.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", key_col
    )


def suffix_units(words: pa.Array) -> np.ndarray:
    """Hash the trailing bytes of each word to a suffix unit."""
    data, offsets = to_buffer_and_offsets(words)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, SUFFIX_BYTES + 1):
        positions = offsets[1:] - offset_from_end
        suffixes = suffixes << 8 | data[np.maximum(positions, 0)] * (
            positions >= offsets[:-1]
        )
    return (1 + suffixes % NUM_SUFFIX_BUCKETS).astype(np.int32)


def _bigrams(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's previous and current value, padding each text with the boundary unit."""
    return np.insert(values, offsets[:-1], BOUNDARY_UNIT), np.insert(
        values, offsets[1:], BOUNDARY_UNIT
    )


def _find_pending_bigrams(
    words: Words, values: np.ndarray, is_pending: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the positions and ``PENDING_SCHEMA`` rows of bigrams that contain a pending word."""
    pending_masks = _bigrams(is_pending, words.bounds)
    positions = np.flatnonzero(pending_masks[0] | pending_masks[1])
    columns = [
        side[positions].astype(np.int64) for side in _bigrams(values, words.bounds)
    ]
    for pending_mask, word_indices in zip(
        pending_masks, _bigrams(np.arange(len(values)), words.bounds)
    ):
        pending_words = words.lowered.take(
            pa.array(word_indices[positions], mask=~pending_mask[positions])
        )
        columns.append(pending_words.cast(pa.binary()))
    names = ["first", "second", "first_word", "second_word"]
    return positions, pa.StructArray.from_arrays(columns, names)


def _resolve_pending_bigrams(pending_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join materialized pending bigrams to a (word, value) lookup, overriding values on a match."""
    resolved_df = pending_df
    for side in "first", "second":
        word_col = f"{side}_word"
        resolved_df = attach(
            resolved_df,
            lookup_df.toDF(word_col, "own"),
            [word_col],
            skewed_like=pending_df,
        )
        resolved_df = resolved_df.withColumn(side, coalesce("own", side)).drop(
            word_col, "own"
        )
    return resolved_df


def _score_pending_bigrams(scores_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return the ``row`` ID and ``score`` contribution of each pending bigram."""
    lookup_df = _filter_word_units(model.word_classes, model.lexicon.clustered).select(
        "word", "class"
    )
    bigrams_df = _resolve_pending_bigrams(
        scores_df.select("row", inline("pending")), lookup_df
    )
    first, second = np.indices(model.bigrams.shape).reshape(2, -1)
    log_factors = pa.table(
        {"first": first, "second": second, "score": model.log_factors().ravel()}
    )
    log_factors = broadcast(scores_df.sparkSession.createDataFrame(log_factors))
    return bigrams_df.join(log_factors, ["first", "second"]).select("row", "score")


def _count_unit_bigrams(
    texts_df: DataFrame, units_df: DataFrame, lexicon: Lexicon, layout: Layout
) -> DataFrame:
    """Count all unit bigrams in the texts, returning ``COUNTS_SCHEMA`` rows."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
        return map(Words.of, iter_text_slices(batch["text"] for batch in batches))

    def extract_non_pending(words: Words) -> tuple[np.ndarray, ...]:
        _, unit_ids, is_pending = lexicon.look_up(words)
        keep_mask = ~np.logical_or(*_bigrams(is_pending, words.bounds))
        return tuple(side[keep_mask] for side in _bigrams(unit_ids, words.bounds))

    def extract_pending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in tokenize(batches):
            _, rows = _find_pending_bigrams(words, *lexicon.look_up(words)[1:])
            yield pa.RecordBatch.from_struct_array(rows)

    def count_non_pending(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return counted(map(extract_non_pending, tokenize(batches)), layout)

    def count_resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_pairs = (
            (batch["first"].to_numpy(), batch["second"].to_numpy()) for batch in batches
        )
        return counted(unit_pairs, layout)

    counts_df = texts_df.mapInArrow(count_non_pending, COUNTS_SCHEMA)
    if lexicon.marks is None:
        return counts_df
    pending_df = materialize(
        texts_df.mapInArrow(extract_pending, PENDING_SCHEMA), "pending-bigrams"
    )
    pending_df = _resolve_pending_bigrams(
        pending_df,
        _filter_word_units(units_df, lexicon.clustered).select("word", "unit"),
    )
    return counts_df.unionByName(pending_df.mapInArrow(count_resolved, COUNTS_SCHEMA))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(buffer: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(buffer).flatten()
        encoded = words.dictionary_encode()
        totals = np.bincount(encoded.indices, counts).astype(np.int64)
        words = encoded.dictionary
        columns = [words.cast(pa.binary()), totals, suffix_units(words)]
        return pa.record_batch(columns, ["word", "count", "unit"])

    buffer = []
    for texts in iter_text_slices(batch["text"] for batch in batches):
        buffer.append(pc.value_counts(Words.of(texts).lowered))
        if sum(map(len, buffer)) >= MAX_BUFFERED_WORDS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _build_lexicon(
    vocab_df: DataFrame, units_df: DataFrame, settings: ClassSettings
) -> Lexicon:
    max_words = settings.held_words
    candidates_df = vocab_df.filter(length("word") <= MAX_LEXICON_WORD_BYTES).select(
        "word", "count"
    )
    # N tokens have fewer than sqrt(2 N) distinct counts, so the histogram is small. It gives the
    # lexicon's cutoff count, so tasks can drop rarer words before computing their local top-k.
    histogram = (
        candidates_df.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    tail_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"]) >= max_words
    ]
    cutoff = lit(int(tail_counts.max(initial=0)))
    top_words = candidates_df.filter(col("count") >= cutoff).orderBy(
        desc("count"), "word"
    )
    top_words = top_words.limit(max_words).toArrow()
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    counts = top_words["count"].to_numpy()
    num_clustered = int((counts >= settings.min_count).sum())
    return Lexicon(
        words,
        counts,
        num_clustered,
        _build_word_filter(_filter_word_units(units_df, num_clustered)),
    )


def _build_word_filter(words_df: DataFrame) -> np.ndarray | None:
    bits_df = words_df.selectExpr(f"int(crc32(word) % {WORD_FILTER_BITS}) AS bit")
    blocks_df = bits_df.groupBy(expr("bit div 64")).agg(
        expr("bit_or(shiftleft(1L, bit % 64))")
    )
    block_indices, bitmasks = blocks_df.toArrow().columns
    bitset = np.zeros(WORD_FILTER_BITS // 64, np.int64)
    bitset[block_indices.to_numpy()] = bitmasks.to_numpy()
    return bitset if len(block_indices) else None


def _build_units(vocab_df: DataFrame, settings: ClassSettings) -> DataFrame:
    """Build each ``unit`` with its ``count``, distinct word count (``types``) and initial ``class``.

    ``word`` is empty for the boundary and suffix units. Words are numbered in lexicon order, with
    those too long for the lexicon last. Classes are assigned round-robin by descending count.
    """
    spark = vocab_df.sparkSession
    is_unit = col("count") >= settings.min_count
    words_df = vocab_df.withColumn("types", lit(1))
    shared_units = spark.range(FIRST_WORD_UNIT).selectExpr(
        "id AS unit", "0 AS count", "0 AS types"
    )
    shared_units = shared_units.unionByName(
        words_df.filter(~is_unit).drop("word")
    ).groupBy("unit")
    shared_units = shared_units.agg(
        *named_expressions(word="X''", count="sum(count)", types="sum(types)")
    )
    units_df = materialize(
        shared_units.unionByName(words_df.filter(is_unit)), "unit-sizes"
    )
    sort_keys = [f"length(word) > {MAX_LEXICON_WORD_BYTES}", "-count", "word", "unit"]
    sum_exprs = {"turn": f"unit != {BOUNDARY_UNIT}", "word_no": "length(word) > 0"}
    numbered_df = running_sums(
        with_slices(units_df, [], sort_keys), [], sort_keys, sum_exprs
    ).selectExpr(
        "word",
        "count",
        "types",
        f"if(length(word) > 0, {FIRST_WORD_UNIT} + word_no - 1, unit) AS unit",
        f"int(if(unit = {BOUNDARY_UNIT}, 0, 1 + (turn - 1) % {settings.classes - 1})) AS class",
    )
    return materialize(numbered_df, "units")


def _filter_word_units(units_df: DataFrame, offset: int = 0) -> DataFrame:
    """Return the single-word units, skipping the first ``offset`` of them."""
    return units_df.filter(col("unit") >= FIRST_WORD_UNIT + offset)
