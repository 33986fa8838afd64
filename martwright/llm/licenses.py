"""Detect license notices using a positional inverted index of their rare words.

The first pass computes the document frequency of each template word. The second looks up the words
with the highest inverse document frequency (IDF) in each text; every hit gives a candidate start
position for a template. Postings for the template's other words are intersected at their offsets
from that start. Candidates with sufficient coverage must also contain the template's key phrases.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import Tokens, lengths_to_offsets, iter_text_batches
from martwright.llm.columns import with_struct_fields
from martwright.llm.license_templates import TEMPLATES, Template

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Positions are encoded as text index * stride + word index, so a match cannot span two texts.
_TEXT_STRIDE = 2**32
_RESULT = (
    "n_words long,"
    " licenses array<struct<label: string, template: int, start: long, coverage: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match has a ``label``, a ``template`` index, a zero-based ``start`` word offset and a
    ``coverage`` of at least ``min_coverage``. Coverage is the IDF-weighted fraction of template
    words near their expected positions, so long notices tolerate a few added or changed words.

    Null and empty texts have no words or matches. Texts are scanned in full regardless of length.
    Duplicate rows are each scanned and counted towards the IDF. Existing ``n_words`` and
    ``licenses`` columns are replaced and other columns are preserved. Empty input returns an empty
    DataFrame. Texts are not shuffled, and the data collected to the driver is bounded by the size
    of the template vocabulary.
    """
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError(
            "give at least one template, and a coverage above 0 and at most 1"
        )
    vocabulary = sorted(
        {word for template in templates for word in _words(template.wording)}
    )
    idf = _compute_idf(docs, vocabulary)
    index = [
        _IndexedTemplate.of(template, vocabulary, idf, min_coverage)
        for template in templates
    ]

    @F.arrow_udf(_RESULT)
    def find_notices(texts: pa.Array) -> pa.Array:
        batch_postings = (
            _Postings(batch, vocabulary) for batch in iter_text_batches(texts)
        )
        return pa.concat_arrays(
            [_match_templates(postings, index) for postings in batch_postings]
        )

    return with_struct_fields(docs, find_notices("text"))


def _words(text: str) -> list[bytes]:
    return Tokens([text.encode().lower()], _SEPARATORS).values.to_pylist()


class _Postings:
    """Inverted index from each vocabulary word to its sorted positions in a batch of texts."""

    def __init__(self, texts: Sequence[bytes], vocabulary: Sequence[bytes]) -> None:
        tokens = Tokens([text.lower() for text in texts], _SEPARATORS)
        codes = pc.index_in(tokens.values, pa.array(vocabulary, pa.large_binary()))
        codes = codes.fill_null(-1).to_numpy()
        token_idx = np.flatnonzero(codes >= 0)
        token_idx = token_idx[np.argsort(codes[token_idx], kind="stable")]
        text_idx = tokens.owners[token_idx]
        self.n_words = np.diff(tokens.bounds)
        self._places = text_idx * _TEXT_STRIDE + token_idx - tokens.bounds[text_idx]
        self._bounds = lengths_to_offsets(
            np.bincount(codes[token_idx], minlength=len(vocabulary))
        )

    def __getitem__(self, word: int) -> np.ndarray:
        return self._places[self._bounds[word] : self._bounds[word + 1]]

    def n_texts_with(self, word: int) -> int:
        return np.count_nonzero(np.diff(self[word] // _TEXT_STRIDE, prepend=-1))

    def phrase(self, words: np.ndarray) -> np.ndarray:
        """Return the start positions at which the words occur consecutively."""
        rarest, *others = sorted(range(len(words)), key=lambda i: len(self[words[i]]))
        starts = self[words[rarest]] - rarest
        for i in others:
            starts = starts[
                _nearest_positions(self[words[i]], starts + i) == starts + i
            ]
        return starts


def _nearest_positions(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the nearest of the sorted ``positions`` per target, or a distant sentinel if empty."""
    if not len(positions):
        return targets + _TEXT_STRIDE
    idx = np.searchsorted(positions, targets)
    before = positions.take(idx - 1, mode="clip")
    after = positions.take(idx, mode="clip")
    return np.where(targets - before < after - targets, before, after)


def _compute_idf(docs: DataFrame, vocabulary: Sequence[bytes]) -> np.ndarray:
    def count_docs_per_word(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch[0]):
                postings = _Postings(texts, vocabulary)
                counts += [
                    *map(postings.n_texts_with, range(len(vocabulary))),
                    len(texts),
                ]
        yield pa.record_batch({"word": np.arange(len(counts)), "n_texts": counts})

    # The extra final element holds the total document count.
    totals = np.zeros(len(vocabulary) + 1)
    partial_counts = docs.select("text").mapInArrow(
        count_docs_per_word, "word long, n_texts long"
    )
    for word, n_texts in partial_counts.groupBy("word").sum("n_texts").collect():
        totals[word] = n_texts
    return np.log1p((totals[-1] + 1) / (totals[:-1] + 1))


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template's word IDs and weights; ``anchors`` and ``key_phrases`` index into ``words``."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    key_phrases: tuple[slice, ...]
    min_coverage: float

    @classmethod
    def of(
        cls,
        template: Template,
        vocabulary: list[bytes],
        idf: np.ndarray,
        min_coverage: float,
    ) -> _IndexedTemplate:
        """Index a template by enough of its rarest words that every match contains at least one."""
        tokens, key_phrases = _words(template.wording), []
        for phrase in map(_words, template.key_phrases or [template.wording]):
            starts = [
                i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
            ]
            if not phrase or not starts:
                raise ValueError(
                    f"a key phrase of {template.label} is not in its wording"
                )
            key_phrases.append(slice(starts[0], starts[0] + len(phrase)))
        word_ids = np.array([vocabulary.index(word) for word in tokens])
        weights = idf[word_ids] / idf[word_ids].sum()
        rarest_first = np.argsort(-weights, kind="stable")
        max_missing = np.searchsorted(
            np.cumsum(weights[rarest_first]), 1 - min_coverage + 1e-6
        )
        anchors = rarest_first[: max_missing + 1]
        return cls(
            template.label, word_ids, weights, anchors, tuple(key_phrases), min_coverage
        )

    def find(self, postings: _Postings) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and coverage of each match of this template."""
        starts = np.unique(
            np.concatenate([postings[self.words[i]] - i for i in self.anchors])
        )
        slop = 2 + len(self.words) // 8
        coverage = np.ones(len(starts))
        for i in np.argsort(-self.weights, kind="stable"):
            if not len(starts):
                return starts, coverage
            is_missing = (
                abs(
                    _nearest_positions(postings[self.words[i]], starts + i) - starts - i
                )
                > slop
            )
            coverage -= self.weights[i] * is_missing
            meets_threshold = coverage >= self.min_coverage
            starts = starts[meets_threshold]
            coverage = coverage[meets_threshold]
        for phrase in self.key_phrases:
            hits = _nearest_positions(
                postings.phrase(self.words[phrase]), starts + phrase.start
            )
            has_phrase = abs(hits - starts - phrase.start) <= slop
            starts = starts[has_phrase]
            coverage = coverage[has_phrase]
            hits = hits[has_phrase]
        # Deduplicate candidates that share a hit for the last key phrase, keeping the best match.
        order = np.lexsort((abs(hits - starts - phrase.start), -coverage))
        hits, best_idx = np.unique(hits[order], return_index=True)
        text_starts = hits - hits % _TEXT_STRIDE
        return (
            np.maximum(starts[order[best_idx]], text_starts),
            coverage[order[best_idx]],
        )


def _match_templates(
    postings: _Postings, index: Sequence[_IndexedTemplate]
) -> pa.StructArray:
    starts, coverages = zip(*(template.find(postings) for template in index))
    template_ids = np.repeat(
        np.arange(len(index), dtype=np.int32), [len(s) for s in starts]
    )
    positions = np.concatenate(starts)
    matches = pa.record_batch(
        {
            "label": pa.array([template.label for template in index]).take(
                template_ids
            ),
            "template": template_ids,
            "start": positions % _TEXT_STRIDE,
            "coverage": np.concatenate(coverages),
        }
    ).take(np.argsort(positions, kind="stable"))
    offsets = lengths_to_offsets(
        np.bincount(positions // _TEXT_STRIDE, minlength=len(postings.n_words))
    )
    licenses = pa.ListArray.from_arrays(
        offsets.astype(np.int32), matches.to_struct_array()
    )
    return pa.record_batch(
        {"n_words": postings.n_words, "licenses": licenses}
    ).to_struct_array()
