"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE never merges across the start of a word or from a letter into punctuation. Texts are
split into chunks at these boundaries, only chunks missing from the task's cache are tokenized, and
the chunks' token IDs are concatenated. Other tokenizer types receive whole texts. In both cases the
IDs match those from calling the tokenizer directly.
"""

from __future__ import annotations

import itertools
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickmill.llm.texts import as_bytes
from clickmill.sources.buffers import (
    to_buffer_and_offsets,
    binary_from_offsets,
    sizes_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 32
# The overhead of a tokenizer call is comparable to encoding a word, so uncached words are batched.
WORDS_PER_CALL = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """A tokenizer loaded from a JSON string, with a bounded cache of encoded chunks."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        self._word_starts = set()
        self._punctuation = set()
        if _preserves_word_boundaries(tokenizer):
            added_tokens = [
                token.content.encode()
                for token in tokenizer.get_added_tokens_decoder().values()
            ]
            unsafe_bytes = {
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token[0] for token in added_tokens),
            }
            self._word_starts = set(range(ord("!"), 256)) - unsafe_bytes
            self._punctuation = set(string.punctuation.encode()) - set(
                b"".join(added_tokens)
            )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts to flat token IDs and per-text offsets, adding no special tokens."""
        data, offsets = to_buffer_and_offsets(texts)
        bounds = self._cuts(data.tobytes(), offsets)
        chunks = binary_from_offsets(data, bounds).dictionary_encode()
        encoded_chunks = pa.array(
            self._ids(as_bytes(chunks.dictionary)), pa.large_binary()
        )
        ids, id_offsets = to_buffer_and_offsets(encoded_chunks.take(chunks.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(bounds, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        def match_bytes(byte_values) -> np.ndarray:
            lookup_table = bytes(byte in byte_values for byte in range(256))
            return np.frombuffer(data.translate(lookup_table), bool)

        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        # A text's first word must not cause a split in the previous text's trailing whitespace.
        before_word = match_bytes(self._word_starts)[1:] & ~is_split[1:-1]
        is_split[:-2] |= match_bytes(b" \n")[:-1] & before_word
        is_split[1:-1] |= match_bytes(b"\n")[:-1] & before_word
        is_split[1:-1] |= (
            match_bytes(string.ascii_letters.encode())[:-1]
            & match_bytes(self._punctuation)[1:]
        )
        return np.flatnonzero(is_split)

    def _ids(self, chunks: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._remembered.get, chunks))
        uncached = [chunk for chunk, ids in zip(chunks, cached_ids) if ids is None]
        word_prefixes = {bytes([ord(" "), byte]) for byte in self._word_starts}
        encoded = self._in_strings(
            [chunk for chunk in uncached if chunk[:2] in word_prefixes]
        )
        encoded |= {
            chunk: self._encoded([chunk]).tobytes()
            for chunk in uncached
            if chunk not in encoded
        }
        if len(self._remembered) < MAX_CACHED_CHUNKS:
            cacheable = (
                item
                for item in encoded.items()
                if len(item[0]) <= MAX_CACHED_CHUNK_BYTES
            )
            self._remembered.update(cacheable)
        return [
            encoded[chunk] if ids is None else ids
            for chunk, ids in zip(chunks, cached_ids)
        ]

    def _in_strings(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Batch-encode space-prefixed words and map each word to its token IDs.

        Returns an empty dict if the total byte length of the tokens differs from that of the words.
        """
        starts = range(0, len(words), WORDS_PER_CALL)
        ids = self._encoded(
            [b"".join(words[start : start + WORDS_PER_CALL]) for start in starts]
        )
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        word_offsets = sizes_to_offsets(list(map(len, words)))
        if token_offsets[-1] != word_offsets[-1]:
            return {}
        bounds = np.searchsorted(token_offsets, word_offsets) * TOKEN_ID_DTYPE.itemsize
        return dict(
            zip(words, as_bytes(binary_from_offsets(ids.view(np.uint8), bounds)))
        )

    def _encoded(self, texts: list[bytes]) -> np.ndarray:
        decoded = (text.decode(errors="replace") for text in texts)
        encode = self._tokenizer.encode_batch_fast
        ids = (encode([text], add_special_tokens=False)[0].ids for text in decoded)
        return np.fromiter(itertools.chain.from_iterable(ids), TOKEN_ID_DTYPE)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    spans_words = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(r"\s", token.content)
        for token in added_tokens
    )
    return is_byte_level and not (
        pre_tokenizer.add_prefix_space or tokenizer.normalizer or spans_words
    )
