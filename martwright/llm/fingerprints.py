"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Implements one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), keeping only the low bits of each minimum (Li and König, 2010). It is a
row-level column expression, so it needs no Python on executors and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import WORD, array_sum, let

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_DIRECT_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are comparable only if their configurations match."""

    n_bins: int = 128
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_bins < _WORD_BITS or self.n_bins.bit_count() != 1:
            raise ValueError(f"n_bins must be a power of two, and {_WORD_BITS} or more")
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    def fingerprint(self, text: Column) -> Column:
        """Return a fingerprint of ``n_bins * bits`` bits as a lowercase hex string.

        Case and whitespace differences are ignored. A text with fewer than ``shingle_words`` words,
        or none, forms a single shingle, so null, empty and blank texts share a fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0
        )
        min_hashes = let(
            F.sort_array(let(words, self._shingle_hashes)), self._first_of_each_bin
        )
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for random bin collisions, which have probability ``2 ** -bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatches(diff: Column) -> Column:
            folded = diff
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(diff, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        def hamming_distance(pair: Column) -> Column:
            def get_word(side: int, i: Column) -> Column:
                hex_digits = F.substring(pair[side], i * _WORD_DIGITS + 1, _WORD_DIGITS)
                return F.conv(hex_digits, 16, 10).cast("long")

            diffs = F.transform(
                self._words(), lambda i: get_word(0, i).bitwiseXOR(get_word(1, i))
            )
            return array_sum(F.transform(diffs, count_mismatches))

        corrected = 1 - let(F.array(left, right), hamming_distance) / (
            self.n_bins * (1 - 0.5**self.bits)
        )
        return let(corrected, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda i: F.xxhash64(
                F.lit(self.seed), F.slice(words, i, self.shingle_words)
            ),
        )

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.n_bins.bit_length()).cast(
            "int"
        )

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda h, i: ~self._bin(h).eqNullSafe(
                self._bin(F.get(sorted_hashes, i - 1))
            ),
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Return one hash per bin, filling each empty bin from the first non-empty bin it probes.

        The random probe sequence depends only on the bin index. After a few misses, a random
        permutation of the bins replaces the rest of that unbounded sequence. Copied values are
        rehashed with the target bin index; otherwise a chance low-bit collision between two short
        texts would repeat in every copy.
        """
        seed = F.lit(self.seed)

        def fill_bin(bins: Column, bin_id: Column) -> Column:
            probes = [
                bins[self._bin(F.xxhash64(seed, bin_id, F.lit(-attempt)))]
                for attempt in range(1, _DIRECT_PROBES + 1)
            ]
            fallbacks = F.transform(
                min_hashes,
                lambda h: F.struct(
                    F.xxhash64(seed, bin_id, self._bin(h)), h.alias("hash")
                ),
            )
            return F.xxhash64(
                bin_id, F.coalesce(*probes, F.array_min(fallbacks)["hash"])
            )

        bin_ids = F.sequence(F.lit(0), F.lit(self.n_bins - 1))
        hash_by_bin = F.map_from_arrays(F.transform(min_hashes, self._bin), min_hashes)
        sparse = let(
            hash_by_bin, lambda lookup: F.transform(bin_ids, lambda i: lookup[i])
        )
        return let(
            sparse,
            lambda bins: F.transform(
                bins, lambda h, i: F.coalesce(h, fill_bin(bins, i))
            ),
        )

    def _words(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.n_bins * self.bits // _WORD_BITS - 1))

    def _packed(self, bins: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def pack_word(i: Column) -> Column:
            packed = F.aggregate(
                F.slice(bins, i * bins_per_word + 1, bins_per_word),
                F.lit(0).cast("long"),
                lambda acc, h: F.shiftleft(acc, self.bits)
                + h.bitwiseAND(2**self.bits - 1),
            )
            return F.format_string(f"%0{_WORD_DIGITS}x", packed)

        return F.array_join(F.transform(self._words(), pack_word), "")


def add_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full text, treating null as empty.

    Only ``text`` is read, so identical texts and duplicate rows get the same fingerprint regardless
    of ID. Compare fingerprints with ``scheme.likeness``. An existing ``fingerprint`` column is
    replaced and other columns are preserved. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint(F.col("text")))
