"""Tokenizers and other expressions over free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s matches only space and U+0009 to U+000D, so other Unicode spaces do not split tokens.
_WORD = r"\S+"
_START_OF_INDENTED_LINE = r"(?<![^\n\r])(?=[ \t\x0B\f]++\S)"


def tokenize_whitespace(text: Column, keep_empty: bool = False) -> Column:
    """Tokenize text on whitespace, preserving case and punctuation.

    With ``keep_empty``, each indented line also produces one empty token, matching the behavior
    of splitting untrimmed lines on whitespace.
    """
    pattern = f"{_WORD}|{_START_OF_INDENTED_LINE}" if keep_empty else _WORD
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokenize_alnum(text: Column, min_length: int = 1) -> Column:
    """Extract Unicode alphanumeric tokens of at least ``min_length`` code points."""
    return F.regexp_extract_all(
        text, F.lit(rf"[\p{{L}}\p{{N}}]{{{max(min_length, 1)},}}"), 0
    )


def lowercase(text: Column) -> Column:
    """Lowercase text using the Unicode root locale, regardless of the executors' locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def count_lines(text: Column) -> Column:
    """Count lines, including blank ones. LF, CR and CRLF end a line; null text returns 0."""
    has_unterminated_line = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    n_line_breaks = F.regexp_count(text, F.lit(r"\r\n?|\n"))
    return F.coalesce(n_line_breaks + has_unterminated_line.cast("int"), F.lit(0))
