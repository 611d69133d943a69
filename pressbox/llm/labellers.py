"""Text statistics and the heuristic labeling functions that vote on text quality."""

from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressbox.llm.batches import find_run_boundaries
from pressbox.llm.words import (
    NON_WHITESPACE_BYTES,
    build_byte_class,
    split_words,
    compute_ngram_hashes,
    match_byte_class,
    get_bytes_and_offsets,
)

JUNK, ABSTAIN, CLEAN = -1, 0, 1

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this are from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los del se las por con no una su para es al
""".split()
CHARACTER_CLASSES = {
    "letters": build_byte_class(rb"[A-Za-z\x80-\xFF]"),
    "digits": build_byte_class(rb"[0-9]"),
    "capitals": build_byte_class(rb"[A-Z]"),
    "symbols": build_byte_class(rb"[#$%&*|~^=+<>{}\[\]\\!_]"),
}


@dataclass(frozen=True)
class LabelingFunction:
    """Votes clean if a signal is within ``clean``, junk if it is outside ``tolerable``, and abstains in between.

    It also abstains on texts shorter than ``min_words``, where the signal is unreliable. Each vote applies only
    to the defect named by ``flaw``: for example, a text with no symbols may still be repetitive.
    """

    flaw: str
    signal: str
    clean: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 0

    def vote(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        """Return ``CLEAN``, ``JUNK`` or ``ABSTAIN`` for each text."""
        values = signals[self.signal]
        is_clean, is_tolerable = (
            (low <= values) & (values <= high)
            for low, high in (self.clean, self.tolerable)
        )
        return np.select(
            [signals["n_words"] < self.min_words, is_clean, is_tolerable],
            [ABSTAIN, CLEAN, ABSTAIN],
            JUNK,
        )


# The overlap is intentional: several functions target each defect, and the label model learns from their agreement.
LABELING_FUNCTIONS = (
    LabelingFunction("noise", "letter_share", clean=(0.9, 1), tolerable=(0.75, 1)),
    LabelingFunction("noise", "symbols_per_word", clean=(0, 0.1), tolerable=(0, 0.3)),
    LabelingFunction("noise", "plain_word_share", clean=(0.85, 1), tolerable=(0.65, 1)),
    LabelingFunction(
        "no prose", "capital_share", clean=(0, 0.15), tolerable=(0, 0.5), min_words=3
    ),
    LabelingFunction(
        "no prose",
        "stop_word_share",
        clean=(0.1, 0.7),
        tolerable=(0.04, 0.85),
        min_words=25,
    ),
    LabelingFunction(
        "no prose", "stop_word_kinds", clean=(4, inf), tolerable=(2, inf), min_words=40
    ),
    LabelingFunction(
        "no prose",
        "sentences_per_word",
        clean=(0.02, 0.35),
        tolerable=(0.005, 0.6),
        min_words=25,
    ),
    LabelingFunction(
        "repetition",
        "top_word_share",
        clean=(0, 0.1),
        tolerable=(0, 0.25),
        min_words=25,
    ),
    LabelingFunction(
        "repetition", "word_variety", clean=(0.8, 1), tolerable=(0.7, 1), min_words=8
    ),
    LabelingFunction(
        "repetition",
        "doubled_word_share",
        clean=(0, 0.1),
        tolerable=(0, 0.3),
        min_words=8,
    ),
    LabelingFunction(
        "repetition",
        "repeated_trigram_share",
        clean=(0, 0.2),
        tolerable=(0, 0.5),
        min_words=25,
    ),
)


class TextStatistics:
    """Named quality ``signals`` and sparse bag-of-words counts for a batch of texts.

    The word with hash ``hashes[i]`` occurs ``counts[i]`` times in text ``owners[i]``. Words are split on whitespace.
    """

    def __init__(self, texts: pa.Array):
        self.size = len(texts)
        words = split_words(*get_bytes_and_offsets(texts), NON_WHITESPACE_BYTES)
        vocab_hashes = words.vocabulary_hashes()
        text_indices = words.owners()
        self.owners, vocab_indices, self.counts = _count_pairs(
            text_indices, words.codes
        )
        self.hashes = vocab_hashes[vocab_indices]

        features = {
            name: values[vocab_indices]
            for name, values in _compute_word_features(words.vocabulary).items()
        }
        totals = {
            name: self._per_text(values * self.counts)
            for name, values in features.items()
        }
        n_words = np.diff(words.bounds)
        inv_n_words = 1 / np.maximum(n_words, 1)
        top_word_count = np.zeros(self.size, np.int64)
        np.maximum.at(top_word_count, self.owners, self.counts)
        is_consecutive_repeat = (text_indices[:-1] == text_indices[1:]) & (
            words.codes[:-1] == words.codes[1:]
        )
        in_same_text = text_indices[:-2] == text_indices[2:]
        trigram_hashes = (
            compute_ngram_hashes(vocab_hashes[words.codes], 3) >> np.uint64(32)
        ).astype(np.int64)
        trigram_text_indices, _, trigram_counts = _count_pairs(
            text_indices[2:][in_same_text], trigram_hashes[in_same_text]
        )

        self.signals = {
            "n_words": n_words,
            "letter_share": totals["letters"] / np.maximum(totals["bytes"], 1),
            "capital_share": totals["capitals"] / np.maximum(totals["letters"], 1),
            "symbols_per_word": totals["symbols"] * inv_n_words,
            "plain_word_share": totals["plain"] * inv_n_words,
            "stop_word_share": totals["stop"] * inv_n_words,
            "stop_word_kinds": self._per_text(features["stop"]),
            "sentences_per_word": totals["ends_sentence"] * inv_n_words,
            "top_word_share": top_word_count * inv_n_words,
            # Herdan's C, which unlike the type-token ratio barely decreases with text length.
            "word_variety": np.log1p(self._per_text(np.ones(len(vocab_indices))))
            / np.log1p(np.maximum(n_words, 1)),
            "doubled_word_share": np.bincount(
                text_indices[1:][is_consecutive_repeat], minlength=self.size
            )
            * inv_n_words,
            "repeated_trigram_share": np.bincount(
                trigram_text_indices, trigram_counts - 1, self.size
            )
            * inv_n_words,
        }

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, self.size)


def _count_pairs(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, 32-bit value) pairs and their counts."""
    pairs = np.sort(text_indices << 32 | values)
    boundaries = find_run_boundaries(pairs)
    return (
        pairs[boundaries[:-1]] >> 32,
        pairs[boundaries[:-1]] & 0xFFFFFFFF,
        np.diff(boundaries),
    )


def _compute_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(vocabulary)
    class_counts = {
        name: np.add.reduceat(
            match_byte_class(data, byte_class), offsets[:-1], dtype=np.int64
        )
        for name, byte_class in CHARACTER_CLASSES.items()
    }
    stop_words = pa.array(
        [form.encode() for word in STOP_WORDS for form in (word, word.title())],
        pa.large_binary(),
    )
    last_bytes = np.frombuffer(data, np.uint8)[offsets[1:] - 1]
    return class_counts | {
        "bytes": np.diff(offsets),
        "plain": (class_counts["letters"] + class_counts["digits"] > 0)
        & (class_counts["symbols"] <= (last_bytes == ord("!"))),
        "stop": pc.is_in(vocabulary, stop_words).to_numpy(zero_copy_only=False),
        "ends_sentence": np.isin(last_bytes, list(b".?!")),
    }
