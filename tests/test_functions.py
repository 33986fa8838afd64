"""Test column expressions against hand-written inputs and expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.functions import dates, fields, labels, numbers, text
from tests.support import evaluate, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_cases(expression, cases):
        assert dict(zip(cases, evaluate(spark, expression, cases))) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_whitespace_tokens(check):
    check(
        text.tokenize_whitespace,
        {
            "  a,\tB\x0bc\r\n": ["a,", "B", "c"],
            "a\u00a0b": ["a\u00a0b"],
            " ": [],
            None: None,
        },
    )


def test_only_indented_lines_produce_empty_token(check):
    check(
        lambda column: text.tokenize_whitespace(column, keep_empty=True),
        {"  a": ["", "a"], "a  \n \n\tb": ["a", "", "b"], "": []},
    )


def test_alphanumeric_token_length_is_measured_in_code_points(check):
    non_bmp_letter = "\U00010400"
    check(
        lambda column: text.tokenize_alnum(column, 4),
        {
            "L'ÉCOLE open-source": ["ÉCOLE", "open", "source"],
            "snake_case 2024 abc": ["snake", "case", "2024"],
            "cafe\u0301s": ["cafe"],
            non_bmp_letter * 3: [],
            non_bmp_letter * 4: [non_bmp_letter * 4],
        },
    )


def test_lowercase_uses_root_locale(check):
    check(
        text.lowercase,
        {word: word.lower() for word in ("ÉCOLE", "TITLE", "İZMİR", "ΟΔΟΣ")},
    )


def test_line_counts(check):
    check(
        text.count_lines,
        {None: 0, "": 0, "a": 1, "a\n": 1, "\n\n": 2, "a\r\nb\rc\n\rd": 5},
    )


def test_cleaning_removes_quotes_before_trimming(check):
    check(
        fields.clean_field,
        {'" a"b "\t': "ab", "\x00a b\x1f": "a b", "\xa0": "\xa0", '""': ""},
    )


def test_splitting_outside_quotes(check):
    check(
        lambda line: F.transform(fields.split_outside_quotes(line), fields.unquote),
        {
            'a,"b,c",,"3"" x"': ["a", "b,c", "", '3" x'],
            "": [""],
            "a,": ["a", ""],
            'a,"cut, off': ["a", '"cut, off'],
        },
    )


def test_splitting_terminated_lines(check):
    check(
        lambda line: fields.split_terminated(line, "|"),
        {"a|b|": ["a", "b"], "a|b": ["a", "b"], "a||": ["a", ""], "|": [""], "": [""]},
    )


def test_csv_records_of_any_length(check):
    long_record = '"' + 'x,""' * 200_000 + '",b'
    check(
        lambda line: fields.is_csv_record(line, 2),
        {
            long_record: True,
            ",": True,
            'a"b,c': False,
            '"a"x,b': False,
            "a": False,
            "a,b,": False,
        },
    )
    check(lambda line: F.size(fields.split_outside_quotes(line)), {long_record: 2})


def test_measure_parsing(check):
    valid_cases = {
        None: 0,
        ' "" ': 0,
        '"0,5"': 0.5,
        ".012": 0.012,
        "-4.0E-4": -0.0004,
        "\0+5.\t": 5,
    }
    invalid_inputs = [
        "abc",
        "NaN",
        "-1e999",
        "1e999",
        "1d",
        "0x1p3",
        "1,2,3",
        "1 2",
        ".",
        "٣",
    ]
    check(
        numbers.parse_measure,
        valid_cases | dict.fromkeys([*invalid_inputs, "Infinity", "1e"]),
    )


def test_plain_decimal_and_key_parsing(check):
    check(numbers.parse_plain_decimal, {"-0.05": -0.05, "7": 7})
    check(numbers.parse_plain_decimal, dict.fromkeys([".5", "5.", "7\n"]))
    check(
        numbers.parse_key,
        {"007": 7, "9" * 18: int("9" * 18), "9" * 19: None, "-1": None},
    )


def test_truncation_rounds_toward_zero(check):
    check(numbers.truncate_to_long, {"1.9": 1, "-1.9": -1, "1e30": None})


def test_date_parsing(check):
    leap_day = date(2024, 2, 29)
    invalid_dates = [
        "20230229",
        "2024-2-29",
        "2024-0229",
        "20240229 ",
        "00000101",
        "2024",
        "",
        None,
    ]
    check(
        dates.parse_day,
        {"20240229": leap_day, "2024-02-29": leap_day} | dict.fromkeys(invalid_dates),
    )
    invalid_dates = [
        "2/29/2023",
        "29/2/2024",
        "2/29/24",
        "002/29/2024",
        "pending",
        "0/0/2024",
    ]
    check(dates.parse_us_day, {"2/29/2024": leap_day, "02/29/2024": leap_day})
    check(dates.parse_us_day, dict.fromkeys(invalid_dates))


def test_labels_distinguish_null_from_empty_and_escape_tabs_and_newlines(spark):
    records = [(None, "", 5.0), ("a\tb", "c\n", 1e-4)]
    df = spark.createDataFrame(records, "a string, b string, x double")
    formatted_df = df.select(
        labels.composite_label("a", "b"), labels.format_report("x = %s", "x")
    )
    assert formatted_df.collect() == [
        ("\\N - ", "x = 5.0"),
        ("a\\tb - c\\n", "x = 1.0E-4"),
    ]
