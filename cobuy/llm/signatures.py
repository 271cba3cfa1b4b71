"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have a small symmetric difference. The shingle domain is hash-partitioned, and each
partition is split into three parts. A signature hashes a set's elements in two of the three parts,
so sets that differ in at most one element of a partition share one of its three signatures. The
partition count is large enough to guarantee that similar sets have matching signatures.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from cobuy.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    split_words,
)

_PARTS = 3
_BASE_SURPLUS = 2
_SURPLUS_PERCENT = 30
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Shingle sets for a batch of texts, each stored as 64-bit hashes in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def keys(self) -> np.ndarray:
        """The first half of each set's digest. The low bit is cleared for use as a band flag."""
        return row_sums(self.hashes, self.bounds).view(np.int64) & -2

    @property
    def checks(self) -> np.ndarray:
        """The second half of each set's digest."""
        return row_sums(mix64(self.hashes), self.bounds).view(np.int64)

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle containing all of them.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    ).take(codes)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = word_hashes[: len(word_hashes) - width + 1].copy()
    for shift in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[shift : shift + len(shingles)]
    shingles = mix64(shingles)

    counts = np.diff(offsets)
    counts = np.minimum(counts, np.maximum(counts - width + 1, 1))
    starts = offsets[:-1] + (width - 1) * np.arange(len(counts))
    sorted_shingles = np.concatenate(
        [np.sort(shingles[i : i + n]) for i, n in zip(starts, counts)]
    )
    offsets = lengths_to_offsets(counts)
    duplicates = np.setdiff1d(
        np.flatnonzero(sorted_shingles[1:] == sorted_shingles[:-1]) + 1, offsets, True
    )
    return ShingleSets(
        np.delete(sorted_shingles, duplicates),
        offsets - np.searchsorted(duplicates, offsets),
    )


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent``.

    Sets are bucketed into size bands wide enough that similar sets fall in the same or adjacent
    bands. Each set gets signatures for its own band and the next, so every similar pair shares one.
    """

    percent: int

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError(f"percent must be from 50 to 100, not {self.percent}")

    def min_shared(self, size_col: str) -> Column:
        """Return the minimum signature overlap: the surplus of the smallest possible match."""
        min_size = f"(({size_col} * {self.percent} + 99) div 100)"
        max_differences = f"({min_size} * {100 - self.percent} div {self.percent})"
        return expr(f"{_BASE_SURPLUS} + {max_differences} * {_SURPLUS_PERCENT} div 100")

    def sign(
        self, sets: ShingleSets, band_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened signatures of non-empty sets and the signature count per set.

        ``band_offset`` selects each set's own band (0) or the next (1). A set uses only as many of
        the band's partitions as its size requires.
        """
        sizes = sets.sizes
        bands = np.searchsorted(self._band_tops, sizes) + band_offset
        n_parts = _PARTS * self._partitions(self._band_tops[bands])
        n_used = _PARTS * self._partitions(sizes)
        if band_offset:
            n_used[sizes * 100 // self.percent <= self._band_tops[bands - 1]] = 0

        offsets = lengths_to_offsets(n_parts)
        part_ids = (sets.hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            n_parts, sizes
        ) >> 31
        part_sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(part_sums, part_ids + np.repeat(offsets[:-1], sizes), sets.hashes)
        part_sums = part_sums[concat_ranges(offsets[:-1], n_used)].reshape(-1, _PARTS)
        leave_one_out = (part_sums.sum(1, keepdims=True) - part_sums).ravel()
        return (
            mix64(
                leave_one_out
                + concat_ranges(bands << 40, n_used).view(np.uint64) * _HASH_MULTIPLIER
            ),
            n_used,
        )

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and any match."""
        return sizes * (100 - self.percent) // self.percent

    def _surplus(self, sizes: np.ndarray) -> np.ndarray:
        """Return the required signature overlap, which exceeds one to filter out chance matches."""
        return _BASE_SURPLUS + self._differences(sizes) * _SURPLUS_PERCENT // 100

    def _partitions(self, sizes: np.ndarray) -> np.ndarray:
        """Return the partition count that guarantees the required signature overlap.

        With ``d`` differences in ``p`` partitions, at least ``2p - d`` signatures match.
        """
        return (self._differences(sizes) + self._surplus(sizes) + 1) // 2

    @cached_property
    def _band_tops(self) -> np.ndarray:
        max_sizes = [1]
        while max_sizes[-1] < 1 << 32:
            max_sizes.append(
                max(max_sizes[-1] + 1, max_sizes[-1] * 100 // min(self.percent, 95))
            )
        return np.array(max_sizes)
