"""Wavelet matrix (Claude, Navarro and Ordonez, 2015) used to store a shard's token ids."""

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64


class BitPlane:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank and select queries."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self.ones_before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]
        )
        self.zeros = size - int(self.ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack bits into words, padded so that ``rank`` is valid one position past the end."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(bits) // WORD_BITS + 1) - len(packed))).view(
                "<u8"
            ),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        """Unpack the bit vector into a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions // WORD_BITS]
            >> (positions % WORD_BITS).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions % WORD_BITS).astype(np.uint64)) - np.uint64(
            1
        )
        return self.ones_before[positions // WORD_BITS] + np.bitwise_count(
            self.words[positions // WORD_BITS] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self.ones_before
            if bit
            else WORD_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        ranks = ranks - prefix_counts[word_indices]
        bit_offsets = np.zeros(len(ranks), np.uint64)
        for width in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            bit_offsets += width * (
                np.bitwise_count(words & ((1 << (bit_offsets + width)) - 1)) <= ranks
            )
        return WORD_BITS * word_indices + bit_offsets.astype(np.int64)

    def descend(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, which is stably partitioned by this plane's bits, zeros first."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


@dataclass
class WaveletMatrix:
    """A sequence of ids encoded as bit planes, most significant bit first. ``alphabet[code]`` maps a code to its id.

    Frequent ids are assigned low codes, so the upper planes are mostly zeros and compress well.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty array of ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype("<u4")
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(ids), []
        for level in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def ids(self) -> np.ndarray:
        """Decode the full sequence bottom-up, which is much faster than calling ``access`` on every position."""
        codes = np.zeros(self.planes[0].size, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            parent_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << level)
            codes = parent_codes
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token_id: int, end: int | None = None) -> int:
        """Count the occurrences of an id, optionally only those before position ``end``."""
        return len(self._last_range(self._bits_of(token_id), end))

    def places(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        bits = self._bits_of(token_id)
        leaf_range = self._last_range(bits, None)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in zip(reversed(self.planes), reversed(bits)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bits_of(self, token_id: int) -> list[bool]:
        """Return the id's code as one bit per plane, or an empty list if the id is not in the sequence."""
        codes = np.flatnonzero(self.alphabet == token_id)
        return [
            bool(code >> level & 1)
            for code in codes
            for level in reversed(range(len(self.planes)))
        ]

    def _last_range(self, bits: list[bool], end: int | None) -> range:
        bounds = np.array([0, self.planes[0].size if end is None else end])
        for plane, bit in zip(self.planes, bits):
            bounds = plane.descend(bit, bounds)
        return range(*bounds) if bits else range(0)
