"""Helpers for processing text batches as flat NumPy arrays inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
# The three constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_batches(
    texts: pa.Array, max_bytes: int = 2 * 2**20, max_texts: int = 2**16
) -> Iterator[list[bytes]]:
    """Yield the texts in order as batches of UTF-8 bytes, to limit a task's memory usage.

    Nulls become empty bytes. Texts are never split: one larger than ``max_bytes`` gets its own
    batch.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy())
    start = 0
    while start < len(encoded):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_texts)
        yield encoded[start:end].to_pylist()
        start = end


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom uint64 values using SplitMix64."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as 0-based integer codes in order of first occurrence, without sorting."""
    return pc.dictionary_encode(values).indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def is_repeated(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking duplicated codes from ``factorize``, including first occurrences."""
    return np.bincount(codes)[codes] > 1


class Tokens:
    """The tokens of a batch of texts, split on separator bytes and indexed across the batch.

    Text ``i`` has the token range ``bounds[i]:bounds[i + 1]``, and ``owners`` maps each token to
    its text index. ``starts`` and ``ends`` are byte offsets into ``data``, where each text is
    surrounded by line feeds, so ``separators`` must include the line feed.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> None:
        joined = b"\n".join([b"", *texts, b""])
        is_token_byte = bytes(byte not in separators for byte in range(256))
        in_token = np.frombuffer(joined.translate(is_token_byte), bool)
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.values = binary_array(
            self.data[in_token], lengths_to_offsets(self.ends - self.starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.diff(lengths_to_offsets(token_values)[self.bounds])
