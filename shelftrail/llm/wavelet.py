"""Wavelet matrix (Claude, Navarro and Ordonez, 2015): a self-indexed sequence of ids.

The matrix has one bit plane per id bit, most significant first. After each plane the ids are stably
partitioned by that bit, zeros before ones, so that equal ids end up contiguous.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelftrail.llm.workers import lengths_to_offsets


@dataclass(frozen=True)
class BitPlane:
    """A bit vector of `length` bits packed into 64-bit words, with at least one padding bit."""

    words: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        padding = 8 * cls.words_for(len(bits)) - len(packed)
        return cls(np.pad(packed, (0, padding)).view("<u8"), len(bits))

    @staticmethod
    def words_for(length: int) -> int:
        """Return the number of words needed for a plane of `length` bits."""
        return length // 64 + 1

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return _unpack_bits(self.words)[: self.length]

    def bit(self, indices: np.ndarray) -> np.ndarray:
        """Return the bits at the given indices."""
        return (
            self.words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index."""
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self.words[indices >> 6] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the index of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        matches = _unpack_bits(self.words[word_idx]).reshape(-1, 64) == bit
        is_before = (
            matches.cumsum(axis=1, dtype=np.uint8)
            <= (ranks - prefix_counts[word_idx])[:, None]
        )
        return 64 * word_idx + is_before.sum(axis=1)

    def follow(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map indices in this plane to indices in the next plane, given their bit values."""
        ranks = self.rank(indices)
        return np.where(bits, self.zeros + ranks, indices - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids encoded as bit planes."""

    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode the full sequence of ids."""
        ids = np.zeros(len(self), np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            reordered_ids = np.empty_like(ids)
            reordered_ids[np.flatnonzero(~bits)] = ids[: plane.zeros]
            reordered_ids[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = reordered_ids
        return ids

    def access(self, indices: np.ndarray) -> np.ndarray:
        """Return the ids at the given indices."""
        ids = np.zeros(len(indices), np.int64)
        for plane in self.planes:
            bits = plane.bit(indices)
            ids = 2 * ids + bits
            indices = plane.follow(indices, bits)
        return ids

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given id."""
        start, stop = self._final_ranges(ids)
        return stop - start

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the indices where `token_id` occurs, in ascending order."""
        (start,), (stop,) = self._final_ranges(np.array([token_id]))
        indices = np.arange(start, stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token_id >> shift & 1)
            indices = plane.select(bit, indices - plane.zeros * bit)
        return indices

    def _final_ranges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.zeros(len(ids), np.int64)
        stop = np.full(len(ids), len(self))
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = (ids >> shift & 1).astype(bool)
            start = plane.follow(start, bits)
            stop = plane.follow(stop, bits)
        return start, np.where(ids >> len(self.planes) == 0, stop, start)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
