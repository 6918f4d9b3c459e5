"""Detect licences in text using the Dice coefficient over word bigrams.

Texts and templates are normalised to lowercase words without punctuation. A passage P matches a
template T if ``2 * shared / (|P| + |T|)``, computed over bigram multisets, reaches a threshold t.
This requires ``t / (2 - t) <= |P| / |T| <= (2 - t) / t``, and at least as many shared bigrams as
the shortest such passage contains. These size bounds prune nearly all templates for a text up
front. For the remaining candidates, every passage of an allowed size is scored, so a notice can be
found in a text of any length. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from clickmill.llm.license_texts import Template, standard_templates
from clickmill.llm.texts import (
    PUNCTUATION_AND_SPACE,
    Words,
    character_offsets,
    places,
    with_analysis,
)
from clickmill.sources.buffers import to_buffer_and_offsets, binary_from_offsets

MAX_TEMPLATE_BYTES = 16 << 20
MATCHES_TYPE = (
    "array<struct<license: string, dice: double, start: bigint, end: bigint>>"
)
# Spelling variants that are treated as the same word.
CANONICAL_SPELLINGS = {
    b"licence": b"license",
    b"licenced": b"licensed",
    b"https": b"http",
}
# Unicode spaces, dashes and quotation marks that separate words like their ASCII equivalents.
UNICODE_SEPARATORS = tuple(char.encode() for char in " ‐‑–—‘’“”")
_EPSILON = 1e-9


def with_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add ``matches``, plus the best match's ``license`` and ``dice`` (null if there is none).

    ``matches`` holds non-overlapping passages as half-open code point ranges, best first. They are
    ranked by shared minus unshared bigrams, with ties broken by passage position and then template
    order. A null or empty text has no matches. Rows are processed independently. Other columns are
    preserved unless their names collide with an output column.
    """
    templates = standard_templates() if templates is None else list(templates)
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in parts"
        )
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    matches_df = with_analysis(
        docs,
        text_col,
        f"matches {MATCHES_TYPE}",
        lambda: _TemplateIndex(templates, threshold),
    )
    best_match = get("matches", 0)
    return matches_df.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def _normalise_texts(texts: pa.Array) -> Words:
    data, offsets = to_buffer_and_offsets(texts)
    content = data.tobytes()
    for separator in UNICODE_SEPARATORS:
        if separator[:1] in content:
            content = content.replace(separator, b" " * len(separator))
    return Words.of(binary_from_offsets(content, offsets), PUNCTUATION_AND_SPACE)


class _TemplateMatch(NamedTuple):
    """A passage matching a template. Better matches sort first."""

    deficit: int  # unshared bigram count minus shared bigram count
    first_word: int
    template: int
    last_word: int
    dice: float


class _TemplateIndex:
    """An inverted index from bigrams to the templates that contain them."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        self.names = [template.license for template in templates]
        self.threshold = threshold
        words = _normalise_texts(
            pa.array([template.text for template in templates], pa.string())
        )
        vocabulary = sorted(
            {
                *words.lowered.to_pylist(),
                *CANONICAL_SPELLINGS,
                *CANONICAL_SPELLINGS.values(),
            }
        )
        word_to_id = {word: i for i, word in enumerate(vocabulary)}
        self.vocabulary = pa.array(vocabulary, pa.large_binary())
        self.meanings = np.array(
            [word_to_id[CANONICAL_SPELLINGS.get(word, word)] for word in vocabulary]
        )

        positions, codes = self._bigrams(words)
        entries, self.repeats = np.unique(
            [codes, words.owners()[positions]], axis=1, return_counts=True
        )
        self.codes, self.holders = entries
        self.sizes = np.maximum(words.counts() - 1, 0)
        self.least_shared = np.maximum(
            self.sizes * threshold / (2 - threshold) - _EPSILON, 1
        )
        self.longest = self.sizes * (2 - threshold) / threshold + _EPSILON

    def __call__(self, texts: pa.Array) -> list:
        words = _normalise_texts(texts)
        positions, codes = self._bigrams(words)
        # A bigram's ID is the position of its first entry in the index.
        bigram_ids = np.searchsorted(self.codes, codes)
        is_known = np.append(self.codes, -1)[bigram_ids] == codes
        positions = positions[is_known]
        bigram_ids = bigram_ids[is_known]
        bounds = np.searchsorted(positions, words.bounds)

        matches_by_text = [[] for _ in range(len(texts))]
        for text_id, template_id in self._candidates(np.diff(bounds), bigram_ids):
            text_slice = slice(bounds[text_id], bounds[text_id + 1])
            matches_by_text[text_id] += self._passages(
                template_id, positions[text_slice], self.codes[bigram_ids[text_slice]]
            )
        return [
            [
                matches and self._best(matches, words, text)
                for matches, text in zip(matches_by_text, texts)
            ]
        ]

    def _bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and codes of adjacent in-vocabulary word pairs within each text."""
        word_ids = pc.index_in(words.lowered, self.vocabulary).fill_null(-1).to_numpy()
        text_ids, is_known = words.owners(), word_ids >= 0
        positions = np.flatnonzero(
            is_known[:-1] & is_known[1:] & (text_ids[:-1] == text_ids[1:])
        )
        return (
            positions,
            self.meanings[word_ids[positions]] * len(self.meanings)
            + self.meanings[word_ids[positions + 1]],
        )

    def _candidates(
        self, bigram_counts: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (text, template) index pairs that meet the minimum bigram overlap."""
        text_ids = np.repeat(np.arange(len(bigram_counts)), bigram_counts)
        stride = len(self.codes) + 1
        text_bigram_keys, frequencies = np.unique(
            text_ids * stride + bigram_ids, return_counts=True
        )
        text_ids, first_entries = np.divmod(text_bigram_keys, stride)
        fanout = (
            np.searchsorted(self.codes, self.codes[first_entries], "right")
            - first_entries
        )
        entries = np.repeat(first_entries, fanout) + places(fanout)
        overlaps = np.minimum(np.repeat(frequencies, fanout), self.repeats[entries])
        pair_keys = (
            np.repeat(text_ids, fanout) * len(self.names) + self.holders[entries]
        )
        pair_keys, pair_indices = np.unique(pair_keys, return_inverse=True)
        text_ids, template_ids = np.divmod(pair_keys, max(len(self.names), 1))
        is_candidate = (
            np.bincount(pair_indices, overlaps) >= self.least_shared[template_ids]
        )
        return zip(text_ids[is_candidate].tolist(), template_ids[is_candidate].tolist())

    def _passages(
        self, template_id: int, positions: np.ndarray, codes: np.ndarray
    ) -> Iterator[_TemplateMatch]:
        """Yield the best match per start position. Matches start and end on shared bigrams."""
        in_template = self.holders == template_id
        template_counts = dict(
            zip(self.codes[in_template].tolist(), self.repeats[in_template].tolist())
        )
        hits = [
            (pos, code)
            for pos, code in zip(positions.tolist(), codes.tolist())
            if code in template_counts
        ]
        positions = np.array([pos for pos, _ in hits])
        ends = np.searchsorted(
            positions, positions + self.longest[template_id] - 1, "right"
        )
        template_size = int(self.sizes[template_id])
        for first_hit in np.flatnonzero(
            ends - np.arange(len(positions)) >= self.least_shared[template_id]
        ):
            remaining = dict(template_counts)
            overlap = 0
            start = hits[first_hit][0]
            matches = []
            for pos, code in hits[first_hit : ends[first_hit]]:
                if remaining[code]:
                    remaining[code] -= 1
                    overlap += 1
                    total_size = pos - start + 1 + template_size
                    if (dice := 2 * overlap / total_size) >= self.threshold:
                        matches.append(
                            _TemplateMatch(
                                total_size - 3 * overlap,
                                start,
                                template_id,
                                pos + 1,
                                dice,
                            )
                        )
            if matches:
                yield min(matches)

    def _best(
        self, matches: list[_TemplateMatch], words: Words, text: pa.Scalar
    ) -> list[tuple]:
        selected, covered_positions = [], set()
        for _, first_word, template_id, last_word, dice in sorted(matches):
            if covered_positions.isdisjoint(span := range(first_word, last_word + 1)):
                covered_positions.update(span)
                selected.append((self.names[template_id], dice, first_word, last_word))
        names, scores, first_words, last_words = map(list, zip(*selected))
        byte_offsets = np.stack(
            [
                words.starts[first_words],
                words.starts[last_words] + words.sizes[last_words],
            ]
        )
        return list(
            zip(names, scores, *character_offsets(text.as_py(), byte_offsets).tolist())
        )
