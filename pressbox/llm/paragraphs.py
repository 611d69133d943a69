"""Extract text spans and compute their MinHash signatures for substring deduplication."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from pressbox.llm.batches import concat_ranges
from pressbox.llm.words import (
    NON_WHITESPACE_BYTES,
    split_words,
    compute_ngram_hashes,
    get_bytes_and_offsets,
    mix_bits,
)


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection settings. Words are split on ASCII whitespace, and ASCII letters are lowercased.

    A paragraph is a line with at least ``min_words`` words. Two paragraphs are near-duplicates if the Jaccard
    similarity of their ``shingle_words``-word shingle sets is at least ``similarity``. A pair exactly at that
    threshold is detected with probability ``recall``, and more similar pairs with higher probability. An exact
    duplicate passage of at least ``passage_words`` words is always detected, wherever it starts and ends.
    """

    min_words: int = 32
    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    max_hashes: int = 48

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError(
                "shingle_words, min_words and passage_words must rise from 1"
            )
        if not (0 < self.similarity < 1 and 0 < self.recall < 1):
            raise ValueError("similarity and recall must lie between 0 and 1")

    def banding(self) -> tuple[int, int]:
        """Return the LSH band and row counts, using the most rows that meet the target recall to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            if (
                1 - (1 - self.similarity**rows) ** (self.max_hashes // rows)
                >= self.recall
            ):
                return ceil(log(1 - self.recall) / log(1 - self.similarity**rows)), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


class HashedTexts:
    """A batch of texts stored as one flat array of word hashes. Spans are given as offsets into that array."""

    def __init__(self, texts: pa.Array, rules: DedupConfig):
        data, offsets = get_bytes_and_offsets(texts)
        self.rules = rules
        self.words = split_words(data.lower(), offsets, NON_WHITESPACE_BYTES)
        self.hashes = self.words.vocabulary_hashes()[self.words.codes]
        self.shingles = compute_ngram_hashes(self.hashes, rules.shingle_words)
        self.line_breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of lines with at least ``min_words`` words."""
        line_bounds = np.union1d(
            self.words.bounds, np.searchsorted(self.words.starts, self.line_breaks)
        )
        is_paragraph = np.diff(line_bounds) >= self.rules.min_words
        return line_bounds[:-1][is_paragraph], line_bounds[1:][is_paragraph]

    def signatures(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an order-sensitive digest and a row of MinHash band keys for each paragraph."""
        shingle_counts = ends - starts - self.rules.shingle_words + 1
        shingles = self.shingles[concat_ranges(starts, shingle_counts)]
        offsets = np.cumsum(shingle_counts) - shingle_counts
        positions = concat_ranges(np.zeros_like(shingle_counts), shingle_counts).astype(
            np.uint64
        )
        digests = np.add.reduceat(mix_bits(shingles ^ mix_bits(positions)), offsets)

        bands, rows = self.rules.banding()
        band_keys = np.zeros((bands, len(starts)), np.uint64)
        # Each odd multiplier permutes the 64-bit hashes.
        multipliers = mix_bits(
            mix_bits(np.arange(1, bands * rows + 1, dtype=np.uint64))
        ) | np.uint64(1)
        for i, multiplier in enumerate(multipliers):
            band_keys[i // rows] = mix_bits(band_keys[i // rows]) + np.minimum.reduceat(
                shingles * multiplier, offsets
            )
        return digests.view(np.int64), band_keys.T.view(np.int64)

    def excerpts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and digests of excerpts, the ``min_words``-word n-grams that fingerprint passages.

        Each window of ``passage_words`` words is treated as a paragraph with a single-row MinHash: its minimum
        n-gram hash. Adjacent windows usually share a minimum (winnowing; Schleimer, Wilkerson and Aiken, 2003),
        so the defaults select about one excerpt per ten words, and identical windows select identical excerpts.
        """
        ngram_size = self.rules.min_words
        ngrams_per_window = self.rules.passage_words - self.rules.min_words + 1
        digests = compute_ngram_hashes(self.hashes, ngram_size)
        # Pack the position into the low 32 bits so the minimum also gives its location and ties go to the leftmost.
        window_mins = digests >> np.uint64(32) << np.uint64(32) | np.arange(
            len(digests), dtype=np.uint64
        )
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            window_mins = np.minimum(window_mins[:-step], window_mins[step:])
            width = width + step
        window_counts = np.maximum(
            np.diff(self.words.bounds) - self.rules.passage_words + 1, 0
        )
        is_selected = np.zeros(len(digests), bool)
        is_selected[
            window_mins[concat_ranges(self.words.bounds[:-1], window_counts)].astype(
                np.uint32
            )
        ] = True
        return np.flatnonzero(is_selected), digests[is_selected].view(np.int64)

    def shingle_set(self, text_index: int, start: int, end: int) -> np.ndarray:
        """Return the distinct shingles in the word range ``[start, end)``, relative to the given text."""
        return np.unique(
            self.shingles[self.words.bounds[text_index] :][
                start : end - self.rules.shingle_words + 1
            ]
        )

    def words_before(self, text_index: int, start: int, end: int) -> np.ndarray:
        """Return hashes of the words a passage may include before its first excerpt, nearest first."""
        return self._words_of(text_index)[:start][::-1][
            : self.rules.passage_words - self.rules.min_words
        ]

    def words_after(self, text_index: int, start: int, end: int) -> np.ndarray:
        """Return hashes of the words a passage may include after its last excerpt."""
        return self._words_of(text_index)[end:][
            : self.rules.passage_words - self.rules.min_words
        ]

    def _words_of(self, text_index: int) -> np.ndarray:
        return self.hashes[
            self.words.bounds[text_index] : self.words.bounds[text_index + 1]
        ]
