"""Shingle sets and parity sketches, computed on executors during the Jaccard similarity join.

A parity sketch XORs each shingle of a set into one position, chosen by its hash. Shingles common to
two sets cancel out, and each remaining shingle changes at most one position. The Hamming distance
between two sketches is therefore a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import GOLDEN_GAMMA, Tokens, mix64

# The low bits of a block's key encode its size band.
BAND_MASK = 31
_BITS_PER_SHINGLE = 8


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes, ignoring ASCII case."""
    tokens = Tokens([text.lower() for text in texts])
    word_hashes = tokens.hashes()
    shingle_hashes = _window_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in itertools.pairwise(tokens.bounds.tolist()):
        if end - start >= shingle_size:
            ordered = np.sort(shingle_hashes[start : end - shingle_size + 1])
            sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        else:
            sets.append(_window_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def bit_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one equal-width row of 64-bit words per set, flipping one bit for each shingle."""
    shingles = np.concatenate(sets)
    n_words = 1 + _BITS_PER_SHINGLE * len(shingles) // (64 * len(sets))
    row_idx = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    word_idx = row_idx * n_words + ((shingles >> 6) % n_words).view(np.int64)
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sets), n_words)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, in percent, and the pigeonhole filter derived from it.

    Two sets are compared in the smaller set's size band, where band b covers sizes in
    ``[2 ** b, 2 ** (b + 1))``. In that band each set has a sketch of ``n_blocks(b)`` 64-bit blocks.
    Each shingle's full hash is XORed into one block, so blocks match only if their shingles do.
    """

    percent: int

    def max_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets with this combined size."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def n_blocks(self, band: int) -> int:
        """Return the band's block count: twice the number that can differ between matching sets."""
        return max(math.ceil(4 * 2**band * (100 - self.percent) / self.percent), 1)

    def min_shared(self, band: int) -> int:
        """Return the number of keys that two matching sets in the band are guaranteed to share."""
        return 1 + self.n_blocks(band) // 12

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's blocking keys for every band in which it could have a match.

        Uses prefix filtering: if at most d blocks differ and both sets order their blocks by the
        same rule, the first k equal blocks are among the first d + k of each. Blocks with more
        shingles sort first, because unrelated sets often match on empty and nearly empty ones.
        """
        size = len(shingles)
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        keys = [shingles[:0]]
        for band in range(max(min_size.bit_length() - 1, 0), size.bit_length()):
            n_blocks = self.n_blocks(band)
            band_end = 2 ** (band + 1)
            max_match_size = max_size if size < band_end else band_end - 1
            blocks = (shingles % n_blocks).view(np.int64)
            sketch = np.arange(n_blocks, dtype=np.uint64) * GOLDEN_GAMMA
            np.bitwise_xor.at(sketch, blocks, shingles)
            order = np.argsort(-np.bincount(blocks, minlength=n_blocks), kind="stable")
            prefix = sketch[
                order[
                    : self.max_difference(size + max_match_size) + self.min_shared(band)
                ]
            ]
            keys.append(prefix & ~np.uint64(BAND_MASK) | np.uint64(band))
        return np.concatenate(keys)

    def merge_linked(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, n_probes: int
    ) -> None:
        """Compare the first ``n_probes`` sets with all later sets, merging labels in place on a match.

        Pairs that already share a label are skipped. The rest are prefiltered by the Hamming
        distance of their bit sketches before the exact comparison.
        """
        sizes = np.array([len(s) for s in sets])
        sketches = bit_sketches(sets)
        for probe in np.flatnonzero(sizes[:n_probes]):
            candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
            max_diffs = self.max_difference(sizes[probe] + sizes[candidates])
            is_close = (
                np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(axis=1)
                <= max_diffs
            )
            for candidate, max_diff in zip(candidates[is_close], max_diffs[is_close]):
                if labels[candidate] == labels[probe]:
                    continue
                if (
                    len(np.setxor1d(sets[probe], sets[candidate], assume_unique=True))
                    <= max_diff
                ):
                    labels[labels == labels[candidate]] = labels[probe]
