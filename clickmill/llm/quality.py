"""Document quality classification with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: one or two words, and one to three word shapes.
Spark counts them per class over all labelled rows. Each binary feature is scaled by its log-count
ratio, and a linear hinge-loss model is fitted to a bounded sample by dual coordinate descent (Hsieh
et al., 2008). Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from clickmill.functions.sql import quote
from clickmill.llm.texts import Words, as_bytes, iter_text_slices, utf8, with_analysis
from clickmill.operators.joins import attach
from clickmill.sources.buffers import sizes_to_offsets
from clickmill.sources.workspace import materialize

WORD_ORDER = 2
SHAPE_ORDER = 3
# Maps a margin of 1, where the hinge loss reaches zero, to a score of 0.98.
SCORE_SLOPE = 4.0
# Number of hash slot ranges used to shuffle partial counts between tasks.
COUNT_RANGES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A word's shape records which of these character classes it contains; the last is a catch-all.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    bytes(range(128)),
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(1 << i for i, chars in enumerate(_CHAR_CLASSES) if byte in chars)
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualitySettings:
    """Model size and training hyperparameters."""

    hash_bits: int = 20  # the model has 2 ** hash_bits weights
    smoothing: float = (
        1.0  # pseudocount per n-gram, split proportionally between the classes
    )
    sample_rows: int = 8000  # maximum number of rows used to fit the SVM
    sample_ngrams: int = (
        8_000_000  # fewer rows are sampled if they would exceed this many n-grams
    )
    cost: float = (
        10.0  # SVM C: weight of the hinge loss relative to half the squared L2 norm
    )
    tolerance: float = 0.02  # training stops when no projected gradient exceeds this
    max_epochs: int = 200


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM with a log-count ratio and a weight for each hash slot."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each UTF-8 text by applying the logistic function to its margin."""
        text_ids, slots = ngram_slots(texts, len(self.ratios).bit_length() - 1)
        values = _scale_features(self.ratios, text_ids, slots)
        margins = (
            np.bincount(text_ids, values * self.weights[slots], len(texts)) + self.bias
        )
        return 0.5 + 0.5 * np.tanh(SCORE_SLOPE * margins / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on the documents whose ``key`` is labelled 0 or 1 in ``labels``.

    Other labels, null keys and keys with conflicting labels are ignored, and duplicate labels count
    once. Null text is treated as empty. With only one class, every text is assigned that class;
    with no labels, every text scores 0.5. Row order and partitioning do not affect the model.
    """
    targets = labels.selectExpr(
        f"{quote(key)} AS id", f"try_cast({quote(label)} AS double) AS label"
    )
    targets = (
        targets.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label"))
    )
    targets = (
        targets.toDF("id", "label")
        .filter("label IN (0, 1)")
        .selectExpr("id", "int(label) label")
    )
    targets = materialize(targets, "labels")
    texts = docs.select(col(quote(key)).alias("id"), utf8(text).alias("text"))
    counts, n_rows = _count_by_class(
        attach(texts, targets, ["id"]).dropna(), settings.hash_bits
    )
    ratios = log_count_ratios(counts, settings.smoothing)

    fraction = min(
        settings.sample_rows / max(n_rows, 1),
        settings.sample_ngrams / max(counts.sum(), 1),
    )
    is_sampled = xxhash64("id") / 2.0**64 + 0.5 <= float(fraction)
    sample = attach(
        texts.filter(is_sampled), targets.filter(is_sampled), ["id"]
    ).dropna()
    sample = _with_slots(sample, settings.hash_bits)
    sample = sample.select(xxhash64("id", "text").alias("draw"), "label", "slots")
    sample = (
        materialize(sample, "sample")
        .orderBy("draw")
        .limit(settings.sample_rows)
        .toArrow()
    )
    examples = list(sample["slots"].to_numpy())
    values = [
        _scale_features(ratios, np.zeros(len(slots), np.intp), slots)
        for slots in examples
    ]
    signs = 2.0 * sample["label"].to_numpy() - 1
    weights, bias = fit_linear_svm(examples, values, signs, len(ratios), settings)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def with_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``predicted``: 1 if it reaches ``threshold``.

    Null or blank text is scored by the bias alone. Rows are scored independently. Existing columns
    are preserved unless they share a name with an output column.
    """
    scored = with_analysis(
        docs, text, "score double", lambda: lambda texts: [model.scores(texts)]
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def ngram_slots(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash slot) pairs as two parallel arrays."""
    words = Words.of(texts)
    encoded = words.lowered.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    hashes = hashes[encoded.indices.to_numpy()]
    text_ids = words.owners()
    prefixes = text_ids.astype(np.uint64) << hash_bits
    pair_arrays = []
    for tokens, order in (hashes, WORD_ORDER), (
        _word_shapes(words, hashes),
        SHAPE_ORDER,
    ):
        ngrams = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(order):
            ngrams = (
                ngrams[:-1] ^ (ngrams[:-1] >> 29) ^ tokens[offset:]
            ) * _HASH_MULTIPLIER
            in_same_text = text_ids[offset:] == text_ids[: len(ngrams)]
            pair_arrays.append(
                (prefixes[offset:] | (ngrams >> (64 - hash_bits)))[in_same_text]
            )
    pairs = np.sort(np.concatenate(pair_arrays).view(np.int64))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> hash_bits, pairs & ((1 << hash_bits) - 1)


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return each slot's log ratio of relative frequency in class 1 to class 0; 0 if unseen."""
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1], np.float32)
    log_negative, log_positive = np.log(counts / totals + smoothing / totals.sum())
    return (log_positive - log_negative).astype(np.float32)


def fit_linear_svm(
    slots: list[np.ndarray],
    values: list[np.ndarray],
    signs: np.ndarray,
    n_features: int,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias."""
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(signs))
    curvatures = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    all_indices = np.arange(len(signs))
    active = all_indices
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(active):
            gradient = signs[i] * (weights[slots[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / curvatures[i], 0.0), settings.cost)
            if step := (dual - duals[i]) * signs[i]:
                max_gradient, duals[i] = max(max_gradient, abs(gradient)), dual
                weights[slots[i]] += step * values[i]
                bias += step
        if max_gradient < settings.tolerance and len(active) == len(all_indices):
            break
        # Shrink the active set to the support vectors until they converge, then recheck all rows.
        active = (
            all_indices if max_gradient < settings.tolerance else np.flatnonzero(duals)
        )
    return weights, float(bias)


def _word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's character classes, final class and whether it repeats the previous word."""
    char_classes = _BYTE_TO_CHAR_CLASS.take(words.letters)
    offsets = sizes_to_offsets(words.sizes)
    class_masks = np.bitwise_or.reduceat(char_classes, offsets[:-1]).astype(np.uint64)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = False
    return (class_masks << 8 | char_classes[offsets[1:] - 1]) << 1 | is_repeat[:-1]


def _scale_features(
    ratios: np.ndarray, text_ids: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Scale binary features by their log-count ratios and L2-normalise them per text."""
    values = ratios[slots]
    norms = np.sqrt(np.bincount(text_ids, np.square(values))).astype(np.float32)
    return values / np.maximum(norms, 1e-12)[text_ids]


def _with_slots(df: DataFrame, hash_bits: int) -> DataFrame:
    def analyze(texts: pa.Array) -> list:
        text_ids, slots = ngram_slots(texts, hash_bits)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(offsets, slots.astype(np.int32))]

    return with_analysis(df, "text", "slots array<int>", lambda: analyze)


def _count_by_class(labelled: DataFrame, hash_bits: int) -> tuple[np.ndarray, int]:
    """Return a class-by-slot matrix of document frequencies and the total document count."""
    n_ranges = min(COUNT_RANGES, 1 << hash_bits)
    schema = "range int, counts binary, texts bigint"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << hash_bits), np.int64)
        n_rows = 0
        for batch in batches:
            n_rows += len(batch)
            for label, class_counts in enumerate(counts):
                for texts in iter_text_slices(
                    [batch["text"].filter(pc.equal(batch["label"], label))]
                ):
                    np.add.at(class_counts, ngram_slots(texts, hash_bits)[1], 1)
        if n_rows:
            parts = [part.tobytes() for part in counts.reshape(n_ranges, -1)]
            range_ids = np.arange(n_ranges, dtype=np.int32)
            yield pa.record_batch(
                {"range": range_ids, "counts": parts, "texts": [n_rows] * n_ranges}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for range_id, part, n_rows in zip(*batch.to_pydict().values()):
                total, n_texts = sums.get(range_id, (0, 0))
                sums[range_id] = total + np.frombuffer(part, np.int64), n_texts + n_rows
        for range_id, (total, n_texts) in sums.items():
            columns = {
                "range": np.int32([range_id]),
                "counts": [total.tobytes()],
                "texts": [n_texts],
            }
            yield pa.record_batch(columns)

    partial = labelled.select("label", "text").mapInArrow(count_partition, schema)
    counts, n_texts = np.zeros((2, 1 << hash_bits), np.int64), 0
    for range_id, part, n_texts in (
        partial.repartition("range").mapInArrow(merge_counts, schema).collect()
    ):
        counts.reshape(n_ranges, -1)[range_id] = np.frombuffer(part, np.int64)
    return counts, n_texts
