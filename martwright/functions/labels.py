"""Expressions for formatting typed columns as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_LABEL = r"\N"
_WHITESPACE_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def to_display_string(value: Column) -> Column:
    """Format a value as a TSV field, escaping tabs and line breaks and rendering null as \\N."""
    text = F.coalesce(value.cast("string"), F.lit(NULL_LABEL))
    for character, escape in _WHITESPACE_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def composite_label(*columns: str, separator: str = " - ") -> Column:
    """Concatenate key columns into a label. Group by the original columns, never by the label."""
    return F.concat_ws(separator, *(to_display_string(F.col(name)) for name in columns))


def format_report(template: str, *columns: str) -> Column:
    """Replace each ``%s`` in the template with the corresponding column's display string."""
    return F.format_string(
        template, *(to_display_string(F.col(name)) for name in columns)
    )
