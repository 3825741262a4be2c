"""Vectorized hashing of words and word sequences, and a Bloom filter over the hashes.

The hashes are used only for partitioning and pruning, so collisions never affect results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rentlens.llm import ragged, texts

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BLOOM_NUM_HASHES = 4


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, bounds = texts.to_utf8_bytes(strings)
    return hash_runs(data.astype(np.uint64), bounds)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash like ``hash_strings``, but faster for low-cardinality input."""
    word_ids, vocabulary = texts.factorize(words)
    return hash_strings(vocabulary)[word_ids]


def hash_runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Combine each run of hashes into one order-sensitive hash."""
    offsets = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    terms = _mix_bits(hashes + offsets.view(np.uint64) * _GOLDEN_GAMMA)
    return ragged.sum_runs(terms.view(np.int64), bounds).view(np.uint64)


def of_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` like ``hash_runs``. Trailing windows are truncated."""
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset, increment in enumerate(
        np.arange(width, dtype=np.uint64) * _GOLDEN_GAMMA
    ):
        terms = _mix_bits(hashes[offset:] + increment)
        window_hashes[: len(terms)] += terms
    return window_hashes


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: each hash maps to one 64-bit block. False positives are possible."""

    blocks: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "BloomFilter":
        """Build a filter sized at 16 bits per hash."""
        blocks = np.zeros(len(hashes) // 4 + 1, np.int64)
        np.bitwise_or.at(blocks, *cls.marks(hashes, len(blocks)))
        return cls(blocks)

    @staticmethod
    def marks(hashes: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bitmask for each hash."""
        masks = np.zeros(len(hashes), np.uint64)
        for i in range(_BLOOM_NUM_HASHES):
            masks |= np.uint64(1) << (hashes >> 6 * i & 63)
        return ((hashes >> 32) * num_blocks >> 32).view(np.int64), masks.view(np.int64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        block_indices, masks = self.marks(hashes, len(self.blocks))
        return self.blocks[block_indices] & masks == masks


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
