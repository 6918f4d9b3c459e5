"""Language identification with a byte-level bidirectional GRU.

The network is fitted on a bounded sample. Tasks then split each text into windows, classify every
byte, and mean-pool the probabilities over all bytes of the document. Inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    when,
    xxhash64,
)

from clickmill.functions.sql import quote
from clickmill.llm import gru
from clickmill.llm.texts import LOWER_CASE, places, utf8, with_analysis
from clickmill.sources.buffers import to_buffer_and_offsets

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Windows per batch, sized so that the arrays for one step fit in the CPU cache.
INFERENCE_BATCH_SIZE = 512
_BYTE_TO_SYMBOL = np.frombuffer(LOWER_CASE, np.uint8).astype(np.int16)


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training hyperparameters."""

    sample_rows: int = (
        8000  # maximum number of training rows, split evenly across languages
    )
    excerpt_chars: int = (
        512  # maximum excerpt length per row, taken from anywhere in its text
    )
    units: int = (
        8  # hidden units per direction; increase this and steps for dozens of languages
    )
    steps: int = 400
    batch_windows: int = 96
    training_window: int = 48  # sequence length in bytes for backpropagation
    window: int = 256  # sequence length in bytes for inference
    rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted network and its language labels."""

    languages: tuple[str, ...]
    network: gru.Network
    window: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities (text x language) averaged over UTF-8 bytes; zero for empty text."""
        data, offsets = to_buffer_and_offsets(texts)
        text_lengths = np.diff(offsets)
        window_counts = -(-text_lengths // self.window)
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_ids] + places(window_counts) * self.window
        lengths = np.minimum(offsets[text_ids + 1] - starts, self.window)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        length_order = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(length_order), INFERENCE_BATCH_SIZE):
            batch_indices = length_order[
                batch_start : batch_start + INFERENCE_BATCH_SIZE
            ]
            windows = _extract_windows(
                data, starts[batch_indices], lengths[batch_indices]
            )
            np.add.at(
                prob_sums,
                text_ids[batch_indices],
                gru.probabilities(self.network, windows).sum(axis=0).T,
            )
        return np.minimum(prob_sums / np.maximum(text_lengths, 1)[:, None], 1)


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Train on at most ``settings.sample_rows`` rows, sampled by text hash.

    Rows with a null label or no letters are ignored, and duplicates count once. The model is
    independent of row order and partitioning. Empty input produces a model with no languages.
    """
    sample = _sample_training_rows(labelled_df, text_col, label_col, settings)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    network = gru.init_network(settings.units, len(languages), rng)
    if len(languages) > 1:
        batches = _generate_batches(
            sample["excerpt"].combine_chunks(), labels, settings, rng
        )
        gru.train(
            network,
            batches,
            np.linspace(settings.rate, 0, settings.steps, False).tolist(),
        )
    return LanguageModel(tuple(languages), network, settings.window)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each document's most likely language as ``lang_pred`` and its probability as ``score``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties go to the first language. Rows are processed independently. Other columns are
    preserved unless their names collide with an output column.
    """
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(texts: pa.Array) -> tuple:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            probs[:, 1:] = model.probabilities(texts)
        return labels[probs.argmax(axis=1)], probs.max(axis=1)

    return with_analysis(
        docs,
        _null_if_no_letters(text_col),
        "lang_pred string, score double",
        lambda: predict_batch,
    )


def _null_if_no_letters(text_col: str) -> Column:
    content = col(quote(text_col)).cast("string")
    return when(content.rlike(r"\p{L}"), content)


def _sample_training_rows(
    labelled_df: DataFrame, text_col: str, label_col: str, settings: LanguageSettings
) -> pa.Table:
    df = labelled_df.selectExpr(
        f"string({quote(label_col)}) AS label", f"string({quote(text_col)}) AS text"
    )
    df = df.filter("label IS NOT NULL").filter(_null_if_no_letters("text").isNotNull())
    df = df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    # Always sample the text with the lowest hash in each language, however few texts it has.
    label_stats = df.groupBy("label").agg(approx_count_distinct("draw"), F.min("draw"))
    label_stats = label_stats.limit(MAX_LANGUAGES + 1).collect()
    if len(label_stats) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} different values")
    rows_per_label = settings.sample_rows / max(len(label_stats), 1)
    sampling_rates = map_from_arrays(
        lit([label for label, _, _ in label_stats]).cast("array<string>"),
        lit(
            [
                max(rows_per_label / max(count, 1), min_draw)
                for _, count, min_draw in label_stats
            ]
        ).cast("array<double>"),
    )
    max_offset = greatest(length("text") - settings.excerpt_chars, lit(0))
    start = 1 + pmod(F.hash("draw"), max_offset + 1)
    priority = col("draw") / sampling_rates[col("label")]
    sampled_df = df.withColumn("priority", priority).filter("priority <= 1")
    excerpt = utf8(substring("text", start, settings.excerpt_chars)).alias("excerpt")
    distinct_df = sampled_df.select("priority", "label", excerpt).distinct()
    return (
        distinct_df.orderBy("priority", "label").limit(settings.sample_rows).toArrow()
    )


def _generate_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, truncating a quarter to mimic short texts."""
    data, offsets = to_buffer_and_offsets(excerpts)
    max_length = settings.training_window
    batch_size = settings.batch_windows
    while True:
        row_indices = rng.integers(len(labels), size=batch_size)
        excerpt_lengths = offsets[row_indices + 1] - offsets[row_indices]
        lengths = np.minimum(
            np.minimum(rng.integers(1, 4 * max_length, batch_size), max_length),
            excerpt_lengths,
        )
        starts = offsets[row_indices] + rng.integers(excerpt_lengths - lengths + 1)
        yield _extract_windows(data, starts, lengths), labels[row_indices]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    steps = np.arange(lengths.max())[:, None]
    symbols = _BYTE_TO_SYMBOL.take(data.take(starts + steps, mode="clip"))
    symbols[steps >= lengths] = gru.PADDING
    return symbols
