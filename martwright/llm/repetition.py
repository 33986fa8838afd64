"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines.

The default thresholds come from Rae et al., "Scaling Language Models" (2021). Metrics are
computed per row, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    Tokens,
    lengths_to_offsets,
    factorize,
    is_first_occurrence,
    is_repeated,
    mix64,
    iter_text_batches,
)
from martwright.llm.columns import with_struct_fields

SYMBOLS = b"#*$%&|<>"
_SHORT_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, reason string, line_coverage double,"
    " ngram_coverage array<double>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. ``max_ngram_coverage`` holds (n-gram length, limit) pairs.

    Coverage limits apply only above ``free_chars`` duplicate characters (about one sentence), so a
    short text is not rejected just for repeating its heading.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    free_chars: int = 100
    max_line_coverage: float = 0.20
    max_ngram_coverage: tuple[tuple[int, float], ...] = (
        (5, 0.15),
        (6, 0.14),
        (7, 0.13),
        (8, 0.12),
        (9, 0.11),
        (10, 0.10),
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the filter result to each document.

    Words are delimited by ASCII whitespace. Character counts are code points within words.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, characters and ``SYMBOLS``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in repeated trigrams, including the first occurrence;
    * ``line_coverage`` and ``ngram_coverage`` (one value per n-gram length): the fraction of
      characters in a line or n-gram that occurred earlier in the text;
    * ``base_failed``: whether there are too few words, or too many in repeated trigrams;
    * ``kept`` and ``reason``: whether all rules passed and, if not, the first that failed.

    Null or empty texts get all-zero metrics and fail as too short. Long texts are not truncated.
    Results depend only on the text, so duplicate rows and null ids are evaluated too. Existing
    output columns are overwritten and other columns are preserved. Empty input gives empty output.
    """
    return with_struct_fields(docs, _metrics_column(rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as ``kept``, without adding columns."""
    return docs.filter(_metrics_column(rules)["kept"])


def _metrics_column(rules: RepetitionRules) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(batch, rules) for batch in iter_text_batches(texts)]
        )

    return repetition("text")


def _compute_metrics(texts: Sequence[bytes], rules: RepetitionRules) -> pa.StructArray:
    words = Tokens(texts)
    word_lengths = _count_code_points(words)
    n_words = np.diff(words.bounds)
    word_chars = words.sum_by_text(word_lengths)
    denominator = np.maximum(word_chars, 1)

    limits = dict(rules.max_ngram_coverage)
    dup_chars = {}
    for n, starts, is_duplicate in _find_repeated_ngrams(
        words, max([_SHORT_WINDOW, *limits])
    ):
        if n == _SHORT_WINDOW:
            n_repeat_words = words.sum_by_text(_coverage_mask(starts, n, len(words)))
        if n in limits:
            covered = _coverage_mask(starts[is_duplicate], n, len(words))
            dup_chars[n] = words.sum_by_text(word_lengths * covered)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts, words, word_lengths)

    def exceeds_limit(n_dup_chars: np.ndarray, limit: float) -> np.ndarray:
        return n_dup_chars > np.maximum(limit * word_chars, rules.free_chars)

    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_word_percent * n_words,
        "duplicate_lines": exceeds_limit(dup_line_chars, rules.max_line_coverage),
        **{
            f"duplicate_{n}grams": exceeds_limit(dup_chars[n], limit)
            for n, limit in limits.items()
        },
    }
    passed = ~np.any(list(failures.values()), axis=0)
    dup_ngram_chars = np.array([dup_chars[n] for n in limits]).reshape(
        len(limits), len(texts)
    )
    fields = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": passed,
        "reason": pa.array(
            np.select(list(failures.values()), list(failures), ""), mask=passed
        ),
        "line_coverage": dup_line_chars / denominator,
        "ngram_coverage": pa.array(
            (dup_ngram_chars / denominator).T.tolist(), pa.list_(pa.float64())
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _count_code_points(words: Tokens) -> np.ndarray:
    """Count the code points in each word as its byte length minus UTF-8 continuation bytes."""
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)
    word_indices = np.searchsorted(words.ends, continuation_offsets, "right")
    return words.ends - words.starts - np.bincount(word_indices, minlength=len(words))


def _find_repeated_ngrams(
    words: Tokens, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the starts of n-grams repeated within a text, and a mask of later occurrences.

    The rolling hash is seeded with the text index and extended by one word per iteration. An
    n-gram can repeat only if its prefix does, so the candidate positions shrink as n grows.
    """
    word_hashes = mix64(factorize(words.values))
    text_ends = words.bounds[1:][words.owners]
    starts = np.arange(len(words))
    hashes = mix64(~words.owners)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        codes = factorize(hashes)
        repeat_mask = is_repeated(codes)
        starts = starts[repeat_mask]
        hashes = hashes[repeat_mask]
        yield n, starts, ~is_first_occurrence(codes)[repeat_mask]


def _coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered


def _count_duplicate_lines(
    texts: Sequence[bytes], words: Tokens, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text line and character counts for lines that duplicate an earlier line."""
    lines = Tokens(texts, b"\n")
    char_offsets = lengths_to_offsets(word_lengths)[
        np.searchsorted(words.starts, [lines.starts, lines.ends])
    ]
    line_chars = char_offsets[1] - char_offsets[0]
    line_codes = factorize(lines.owners << 32 | factorize(lines.values))
    is_duplicate = (line_chars > 0) & ~is_first_occurrence(line_codes)
    return lines.sum_by_text(is_duplicate), lines.sum_by_text(line_chars * is_duplicate)
