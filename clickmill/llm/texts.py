"""Helpers for running NumPy code over a text column in bounded slices and splitting it into words."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickmill.functions.sql import quote
from clickmill.sources.buffers import (
    to_buffer_and_offsets,
    binary_from_offsets,
    sizes_to_offsets,
)

SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION_AND_SPACE = bytes(byte for byte in range(128) if not chr(byte).isalnum())
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# Maps a slice of UTF-8 texts to one sequence of values per output column.
Analyzer = Callable[[pa.Array], Sequence]


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    column = col(quote(text)) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def with_analysis(
    rows: DataFrame,
    text: str | Column,
    schema: str,
    analyzer_factory: Callable[[], Analyzer],
) -> DataFrame:
    """Add the columns in ``schema``, computed independently from each row's text.

    Existing columns with the same names are replaced. Each task calls ``analyzer_factory`` once.
    Only the text column is sent to Python.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def analyze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyzer = analyzer_factory()
        for texts in iter_text_slices(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(analyzer(texts), fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    analyze_udf = arrow_udf(analyze, struct).asNondeterministic()
    struct_col = struct.names[0]
    analyzed = rows.withColumn(struct_col, analyze_udf(utf8(text)))
    return analyzed.withColumns({name: col(struct_col)[name] for name in struct.names})


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each within ``SLICE_BYTES`` excluding its last text."""
    for texts in batches:
        byte_offsets = to_buffer_and_offsets(texts)[1][:-1]
        slice_starts = np.unique(byte_offsets // SLICE_BYTES, return_index=True)[1]
        for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
            yield texts[start:end]
        # Workers are reused across tasks, so release memory that Arrow's pool would retain.
        pa.default_memory_pool().release_unused()


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert an Arrow binary array to a list of Python bytes."""
    return values.to_numpy(zero_copy_only=False).tolist()


def places(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges ``0 .. size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def character_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in a UTF-8 text to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays."""

    lowered: pa.Array  # words with A-Z lowercased
    letters: np.ndarray  # concatenated bytes of all words, in their original case
    starts: np.ndarray  # byte offset of each word within its text
    sizes: np.ndarray  # length of each word in bytes
    bounds: np.ndarray  # text n spans word indices bounds[n]:bounds[n + 1]

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split UTF-8 texts on runs of the ASCII characters in ``separators``."""
        data, offsets = to_buffer_and_offsets(texts)
        data = data.tobytes()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + data.translate(is_word_byte) + b"\0", bool)
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        bounds = np.searchsorted(starts, offsets)
        word_bytes = data.translate(None, separators)
        lowered = np.frombuffer(word_bytes.translate(LOWER_CASE), np.uint8)
        return cls(
            binary_from_offsets(lowered, sizes_to_offsets(ends - starts)),
            np.frombuffer(word_bytes, np.uint8),
            starts - np.repeat(offsets[:-1], np.diff(bounds)),
            ends - starts,
            bounds,
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())
