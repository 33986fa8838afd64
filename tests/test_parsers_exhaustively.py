"""Test parsers and their fast paths against pure Python on all short strings of tricky tokens."""

import datetime
import itertools
import math
import re

from martwright.functions.dates import parse_day, parse_us_day
from martwright.functions.fields import is_csv_record, split_outside_quotes
from martwright.functions.numbers import parse_measure
from martwright.functions.text import count_lines
from martwright.sources.lines import line_kind
from tests.support import evaluate


def generate_all_strings(tokens, max_tokens):
    lengths = range(max_tokens + 1)
    return [
        "".join(parts) for n in lengths for parts in itertools.product(tokens, repeat=n)
    ]


def assert_matches_reference(spark, expression, reference_fn, texts):
    results = zip(texts, evaluate(spark, expression, texts), strict=True)
    assert [
        (text, result) for text, result in results if result != reference_fn(text)
    ] == []


def split_by_hand(line):
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return fields


def test_split_outside_quotes_matches_reference(spark):
    assert_matches_reference(
        spark, split_outside_quotes, split_by_hand, generate_all_strings('é,"', 8)
    )


def test_is_csv_record_matches_reference_for_two_fields(spark):
    def is_well_formed(field):
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        return '"' not in (field[1:-1].replace('""', "") if is_quoted else field)

    def is_valid_record(line):
        fields = split_by_hand(line)
        return len(fields) == 2 and all(map(is_well_formed, fields))

    assert_matches_reference(
        spark,
        lambda line: is_csv_record(line, 2),
        is_valid_record,
        generate_all_strings('é,"', 8),
    )


def test_parse_measure_matches_reference(spark):
    def parse_number(text):
        try:
            number = float(text.replace('"', "").strip().replace(",", ".") or 0)
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    assert_matches_reference(
        spark, parse_measure, parse_number, generate_all_strings('9.,-ed"\t', 5)
    )


def test_line_kind_matches_reference(spark):
    def classify_line(line):
        is_footer = re.fullmatch(r"\d+ lignes selectionnees\.", line)
        if not line.strip(" ") or line.startswith("SQL>") or is_footer:
            return "noise"
        return (
            "header" if line.replace('"', "").startswith(("ID_", "Row ID,")) else "data"
        )

    tokens = [" ", '"', "I", "D_", "Row ", "D,", "SQL>", "7", " lignes selectionnees."]
    assert_matches_reference(
        spark, line_kind, classify_line, generate_all_strings(tokens, 4)
    )


def test_count_lines_matches_reference(spark):
    assert_matches_reference(
        spark,
        count_lines,
        lambda text: len(text.splitlines()),
        generate_all_strings("a\r\n", 6),
    )


def test_date_parsers_match_reference(spark):
    years = ["0000", "0001", "1900", "2024", "24", "+024"]
    months = days = ["", "0", "00", "2", "02", " 2", "12", "13", "29", "31", "1T"]
    expected_iso, expected_us = {}, {}
    for year, month, day in itertools.product(years, months, days):
        try:
            date = datetime.date.fromisoformat(f"{year}-{month:0>2}-{day:0>2}")
        except ValueError:
            date = None
        expected_us[f"{month}/{day}/{year}"] = date
        is_padded = len(month) == len(day) == 2
        expected_iso[f"{year}-{month}-{day}"] = expected_iso[f"{year}{month}{day}"] = (
            date if is_padded else None
        )
    assert_matches_reference(spark, parse_day, expected_iso.get, list(expected_iso))
    assert_matches_reference(spark, parse_us_day, expected_us.get, list(expected_us))
