"""Byte-level BPE encoding from a ``tokenizers`` file, with token ids cached per word."""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from martwright.llm.arrays import binary_array, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
_MEMORY_BYTES = 12 * 2**20
_WORDS_PER_CALL = 500
_OTHER, _MAYBE_SPACE, _SPACE, _ALPHANUMERIC, _PUNCTUATION = range(5)
# UTF-8 lead bytes of possible whitespace characters other than space and line feed.
_WHITESPACE_LEAD_BYTES = (*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3)


def shared_encoder(
    spark: SparkSession, path: str | os.PathLike | None = None
) -> Callable[[], Encoder]:
    """Return a function that lazily builds an encoder and caches it per worker across tasks.

    ``path`` defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. The file's contents are broadcast,
    so executors do not need access to it.
    """
    tokenizer_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _classify_byte(byte: int) -> int:
    if byte in b" \n":
        return _SPACE
    if byte in _WHITESPACE_LEAD_BYTES:
        return _MAYBE_SPACE
    if chr(byte) in string.punctuation:
        return _PUNCTUATION
    return _ALPHANUMERIC if bytes([byte]).isalnum() else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Encoder:
    """Tokenizer wrapper that caches token ids per word to produce identical output much faster.

    A byte-level tokenizer always starts a new token at the last space or line feed before a word
    and at punctuation after a word, so texts can safely be split there. The cache size is bounded.
    Special tokens that appear in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or self._tokenizer.normalizer
        ):
            raise ValueError(
                "expected a byte-level tokenizer with no normalizer or prefix space"
            )
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._bytes_of_id = np.zeros(self.n_ids, np.int64)
        self._bytes_of_id[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        joined = b"".join(texts)
        byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
        current_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[:-2] = (
            (current_class == _SPACE)
            & (next_class != _SPACE)
            & (next_class != _MAYBE_SPACE)
        )
        is_boundary[1:-1] |= (current_class == _ALPHANUMERIC) & (
            next_class == _PUNCTUATION
        )
        # Ignore the lookahead at each text's last byte, since it reads into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._look_up(binary_array(np.frombuffer(joined, np.uint8), word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes > _MEMORY_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        # Cached words that are absent from this batch map to an unused last slot (index -1).
        dictionary_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary) + 1, -1)
        cache_indices[dictionary_indices] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices[:-1]).take(encoded.indices)

    def _tokenize(self, words: pa.Array) -> pa.LargeListArray:
        def encode_batch(start: int) -> list[int]:
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.large_string())
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch.to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            return encoding.ids

        id_batches = map(encode_batch, range(0, len(words), _WORDS_PER_CALL))
        ids = np.fromiter(itertools.chain.from_iterable(id_batches), np.uint32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._bytes_of_id[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)
