"""Detect and redact credentials using regex patterns and randomness tests.

All logic uses row-level column expressions, so no Python UDFs or shuffles are required.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import let, running_totals
from martwright.llm.randomness import select_random_tokens, is_encoded

# Span kinds, in tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
REDACTION_MARKER = "[REDACTED]"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
_LONG_TOKEN = r"[\w+/-]{20,}"

_LengthFn = Callable[[Column], Column]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans sorted by start and kind.

    Offsets are zero-based, in code points, and end-exclusive. Spans of the same kind never overlap:

    * ``assign``: a key such as ``password`` and its assigned value of 8 or more characters;
    * ``access``: an access key id, ``AKIA`` followed by at least 12 uppercase letters or digits;
    * ``hex``: 32 or more lowercase hex digits;
    * ``random``: a token of 20 or more characters that passes the tests in ``randomness``, with
      the false discovery rate controlled per document.

    Null or empty texts have no spans, and long texts are not truncated. Results depend only on the
    text, so duplicate rows and null ids are scanned too. An existing ``secrets`` column is
    overwritten and other columns are preserved. Empty input gives empty output.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(F.col("text"), false_discovery_rate, F.length)
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``marker``.

    Overlapping or adjacent spans are merged. No rows are dropped, and texts that are null or
    contain no secrets are unchanged.
    """
    text = F.col("text")

    def redact_spans(spans: Column, text_bytes: Column) -> Column:
        clean_segments = F.zip_with(
            F.concat(F.array(F.lit(0)), spans["end"]),
            F.concat(spans["start"], F.array(F.length(text_bytes))),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(clean_segments, marker)

    # Use byte offsets: slicing by code point would rescan the text from the start for each slice.
    spans = _merge_spans(_find_secret_spans(text, false_discovery_rate, F.octet_length))
    redacted = let(
        spans,
        lambda merged: let(text.cast("binary"), lambda b: redact_spans(merged, b)),
    )
    return docs.withColumn("text", F.when(text.isNotNull(), redacted))


def _find_secret_spans(
    text: Column, false_discovery_rate: float, length_fn: _LengthFn
) -> Column:
    text = F.coalesce(text, F.lit(""))
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT, length_fn),
        lambda match: F.length(F.regexp_extract(match["token"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    candidates = F.filter(
        _find_matches(text, _LONG_TOKEN, length_fn),
        lambda match: is_encoded(match["token"]),
    )
    matches_by_kind = (
        assignments,
        _find_matches(text, _ACCESS_KEY, length_fn),
        _find_matches(text, _HEX, length_fn),
        select_random_tokens(candidates, false_discovery_rate),
    )

    def to_sortable_spans(matches: Column, kind_index: Column) -> Column:
        def to_span(match: Column) -> Column:
            start = match["start"].alias("start")
            end = match["end"].alias("end")
            return F.struct(start, kind_index.alias("kind"), end)

        return F.transform(matches, to_span)

    def label_span(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(
        F.sort_array(
            F.flatten(F.transform(F.array(*matches_by_kind), to_sortable_spans))
        ),
        label_span,
    )


def _find_matches(text: Column, pattern: str, length_fn: _LengthFn) -> Column:
    """Return the ``start``, ``end`` and ``token`` of each regex match.

    Offsets are cumulative sums of the lengths of the matches and the gaps before them.
    """

    def build_match(token: Column, end: Column) -> Column:
        start = end - length_fn(token)
        return F.struct(start.alias("start"), end.alias("end"), token.alias("token"))

    def with_offsets(tokens: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
        ends = running_totals(
            F.zip_with(gaps, tokens, lambda gap, t: length_fn(gap) + length_fn(t))
        )
        return F.when(
            F.size(tokens) > 0, F.zip_with(tokens, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a struct of ``start`` and ``end`` arrays.

    The input must be sorted by start. Ends are sorted separately, and a merged interval closes
    wherever the i-th end is less than the next start.
    """

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.struct(merged_starts.alias("start"), merged_ends.alias("end"))

    def get_sorted_bounds(intervals: Column) -> Column:
        return F.array(intervals["start"], F.sort_array(intervals["end"]))

    return let(
        let(spans, get_sorted_bounds),
        lambda bounds: merge_intervals(bounds[0], bounds[1]),
    )
