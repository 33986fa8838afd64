"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram binds its letters by rotating their
vectors by position and multiplying them. A text's profile bundles (sums) its n-gram vectors. A
language's prototype is the sum of its training profiles, and each text is assigned to the prototype
with the highest cosine similarity. Letter vectors are derived by hashing the code point, so every
script is supported.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    factorize,
    mix64,
    iter_text_batches,
)
from martwright.llm.columns import with_struct_fields

UNDETERMINED = "und"
# Exceeds the number of assigned language codes. Caps the number of prototypes sent to each task.
MAX_LANGUAGES = 10_000
_SPACE, _END = ord(" "), 0
_TEXTS_PER_PRODUCT = 16
_NGRAMS_PER_PRODUCT = 64


@dataclass(frozen=True)
class ProfileSpace:
    """Encoder from texts to profile vectors. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 1 <= self.ngram <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and at least 64 times ngram"
            )

    def profiles(self, texts: Sequence[bytes], pooled: bool = False) -> np.ndarray:
        """Return one profile row per text, or a single combined row if ``pooled``.

        Case is ignored and separators between words collapse to one space. A text with no letters
        has a zero profile.
        """
        symbols, offsets = _to_code_points(texts, self.ngram)
        n_windows = len(symbols) - self.ngram + 1
        hashes = symbols[:n_windows].astype(np.uint64)
        for position in range(1, self.ngram):
            hashes *= GOLDEN_GAMMA
            hashes += symbols[position : position + n_windows]
        codes = factorize(hashes)
        ngram_starts = np.empty(codes.max(initial=-1) + 1, np.int64)
        ngram_starts[codes] = np.arange(n_windows)
        ngrams = symbols[ngram_starts[:, None] + np.arange(self.ngram)]
        codes_by_text = [codes] if pooled else np.split(codes, offsets[1:-1])
        counts = np.array(
            [np.bincount(c, minlength=len(ngrams)) for c in codes_by_text], "f4"
        )
        counts *= (ngrams != _END).all(axis=1) & np.strings.isalpha(
            ngrams.view("U1")
        ).any(axis=1)
        return self._bundle(counts, ngrams)

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as packed bits. A set bit means -1, so XOR multiplies."""
        letters, codes = np.unique(ngrams, return_inverse=True)
        word_seeds = mix64(np.arange(self.dimensions // 64) + (self.seed << 32))
        letter_vectors = mix64(letters.astype(np.uint64)[:, None] + word_seeds)
        ngram_vectors = np.zeros((len(ngrams), len(word_seeds)), np.uint64)
        for position, column in enumerate(codes.reshape(ngrams.shape).T):
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[column]
        return ngram_vectors.view(np.uint8)

    def _bundle(self, counts: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        packed = self.bind(ngrams)
        n_negative = np.zeros((len(counts), self.dimensions), np.float32)
        for start in range(0, len(ngrams), _NGRAMS_PER_PRODUCT):
            chunk = slice(start, start + _NGRAMS_PER_PRODUCT)
            n_negative += counts[:, chunk] @ np.unpackbits(
                packed[chunk], axis=1
            ).astype(np.float32)
        return counts.sum(axis=1, keepdims=True) - 2 * n_negative


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted language labels and a unit-norm prototype for each."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_languages(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageModel:
    """Train a prototype for each ``lang`` from all of its texts.

    Rows with a null language or no letters are ignored; duplicate rows count each time. Profiles
    are pre-aggregated within each task, so skew towards one language is not a bottleneck. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    if docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so they are not languages"
        )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for langs, all_texts in (batch.columns for batch in batches):
            for lang in langs.unique().to_pylist():
                for texts in iter_text_batches(all_texts.filter(pc.equal(langs, lang))):
                    [profile] = space.profiles(texts, pooled=True)
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.int64)
        for lang, total in sums.items():
            yield pa.record_batch({"lang": [lang], "profile": [total]})

    labelled_docs = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_sums = labelled_docs.mapInArrow(
        sum_profiles, "lang string, profile array<long>"
    )
    totals = (
        partial_sums.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    table = totals.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    sums = table["sum(col)"].to_numpy().reshape(-1, space.dimensions).astype(float)
    norms = np.linalg.norm(sums, axis=1)
    nonzero_idx = np.flatnonzero(norms)
    languages = table["lang"].take(nonzero_idx * space.dimensions).to_pylist()
    prototypes = (sums[nonzero_idx] / norms[nonzero_idx, None]).astype(np.float32)
    return LanguageModel(space, tuple(languages), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, floored at 0.

    Predictions depend only on the full text, so duplicate rows get the same result. Null texts and
    texts with no letters get ``und`` with score 0, as does every text if the model is empty. Ties
    go to the first language. Existing ``lang_pred`` and ``score`` columns are replaced and other
    columns are preserved. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("lang_pred string, score double")
    def nearest_prototype(texts: pa.Array) -> pa.Array:
        batches = iter_text_batches(
            texts, max_bytes=2**19, max_texts=_TEXTS_PER_PRODUCT
        )
        return pa.concat_arrays([_predict_languages(batch, model) for batch in batches])

    return with_struct_fields(docs, nearest_prototype("text"))


def _predict_languages(texts: Sequence[bytes], model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        profiles = model.space.profiles(texts).astype(float)
        norms = np.linalg.norm(profiles, axis=1)
        nonzero_idx = np.flatnonzero(norms)
        similarities = (
            profiles[nonzero_idx] @ model.prototypes.T / norms[nonzero_idx, None]
        )
        labels[nonzero_idx] = [model.languages[i] for i in similarities.argmax(axis=1)]
        # Round because floating-point error in the matrix product varies with the batch shape.
        scores[nonzero_idx] = similarities.max(axis=1).clip(0, 1).round(9)
    fields = {"lang_pred": pa.array(labels, pa.string()), "score": scores}
    return pa.record_batch(fields).to_struct_array()


def _to_code_points(
    texts: Sequence[bytes], ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of all texts as a flat array, plus per-text offsets.

    Each text is padded with enough spaces for a single letter to form an n-gram, and is separated
    from the next by ``_END``.
    """
    padded_texts = [f" {text.decode(errors='replace')}  " for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points).astype(np.uint32)
    alphabet = np.flatnonzero(char_map)
    char_map[alphabet] = [
        _normalize_char(chr(code_point)) for code_point in alphabet.tolist()
    ]
    symbols = char_map.take(code_points)
    symbols[offsets[1:] - 1] = _END
    is_space = symbols == _SPACE
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    offsets -= np.searchsorted(extra_spaces, offsets)
    pad_positions = np.repeat(offsets[1:] - 1, max(ngram - 3, 0))
    padded_symbols = np.insert(np.delete(symbols, extra_spaces), pad_positions, _SPACE)
    return padded_symbols, offsets + np.searchsorted(pad_positions, offsets)


def _normalize_char(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or ``_SPACE`` otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
