"""Expressions for splitting delimited lines and cleaning their fields.

The patterns use possessive quantifiers: they never backtrack, so a very long line is matched in
linear time and cannot overflow the stack of Java's regex engine.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_COMMA_THEN_FIELD = r',([^,"]*+(?:"[^"]*+"?[^,"]*+)*+)'
_NO_QUOTED_COMMA = r'\A[^"]*+(?:"[^",]*+"[^"]*+)*+\z'
_WELL_FORMED_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def remove_quotes(text: Column) -> Column:
    """Remove all double quotes."""
    return F.replace(text, F.lit('"'))


def clean_field(text: Column) -> Column:
    """Remove all double quotes, then trim spaces and control characters."""
    return F.btrim(remove_quotes(text), F.lit(_TRIM_CHARS))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a CSV field and unescape the doubled quotes inside."""
    is_quoted = field.startswith('"') & field.endswith('"')
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split on every separator, treating quotes as literal text and keeping empty fields."""
    return F.split(line, re.escape(separator), -1)


def split_and_clean(line: Column) -> Column:
    """Split on every comma, even inside quotes, and clean each field."""
    return F.transform(split_fields(line, ","), clean_field)


def split_terminated(line: Column, separator: str) -> Column:
    """Split a line, ignoring one optional trailing separator."""
    fields = split_fields(line, separator)
    return F.slice(fields, 1, F.size(fields) - line.endswith(separator).cast("int"))


def split_outside_quotes(line: Column) -> Column:
    """Split on commas outside double quotes. An unclosed quote extends to the end of the line.

    Most lines have no quoted commas and use a plain split, which is three times as fast.
    """
    use_fast_path = ~line.contains('"') | line.rlike(_NO_QUOTED_COMMA)
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_THEN_FIELD), 1
    )
    return F.when(use_fast_path, split_fields(line, ",")).otherwise(regex_fields)


def is_csv_record(line: Column, n_fields: int) -> Column:
    """Check whether the line consists of exactly ``n_fields`` well-formed CSV fields."""
    return line.rlike(
        rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD}){{{n_fields - 1}}}\z"
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line contains an odd number of double quotes."""
    return (F.octet_length(line) - F.octet_length(remove_quotes(line))) % 2 == 1


def field_at(fields: Column, position: int) -> Column:
    """Return the field at a 1-based position (-1 is the last), or null if out of range."""
    return F.try_element_at(fields, F.lit(position))
