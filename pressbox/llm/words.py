"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def build_byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for ``match_byte_class`` from a regex that matches a single byte."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE_BYTES = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_BYTES = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``. ``starts`` holds the byte
    offset of each word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. It must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def match_byte_class(data: bytes, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a lookup table from ``build_byte_class``."""
    return np.frombuffer(data.translate(byte_class), bool)


def split_words(
    data: bytes,
    offsets: np.ndarray,
    word_bytes: bytes,
    breaks: np.ndarray | None = None,
) -> TokenizedTexts:
    """Split each text into maximal runs of ``word_bytes``. ``breaks[i]`` forces a word boundary after byte ``i``."""
    is_word_byte = match_byte_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    if breaks is not None:
        continues_word[1:-1] &= ~breaks
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte > continues_word[1:])

    word_offsets = np.concatenate([[0], np.cumsum(inclusive_ends - starts + 1)])
    word_data = data.translate(
        None, bytes(value for value in range(256) if not word_bytes[value])
    )
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(word_offsets), pa.py_buffer(word_data)],
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )


def split_lowercase_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Split a string array into words, lowercasing ASCII letters only."""
    data, offsets = get_bytes_and_offsets(texts)
    return split_words(data.lower(), offsets, word_bytes)


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash per n-gram, doubling the window at each step up to ``ngram_size``."""
    window_size = 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        window_size += step
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values. The mapping is bijective, so it introduces no collisions."""
    values = values * np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
    values ^= values >> np.uint64(32)
    return values
