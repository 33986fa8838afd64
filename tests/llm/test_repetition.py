"""Tests for repetition filter rules, with metrics checked against a pure Python reference."""

import random
from collections import Counter

import pytest

from martwright.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from martwright.llm.reports import repetition_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    write_warehouse,
    split_words,
)


def ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def duplicate_indices(items):
    seen = {}
    return [i for i, item in enumerate(items) if seen.setdefault(item, i) != i]


def covered_positions(starts, n):
    return {start + offset for start in starts for offset in range(n)}


def brute_force_metrics(text):
    words = split_words(text)
    n_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_lines = [lines[i] for i in duplicate_indices(lines)]
    counts = Counter(ngrams(words, 3))
    repeats = covered_positions(
        [i for i, trigram in enumerate(ngrams(words, 3)) if counts[trigram] > 1], 3
    )
    covered = [
        covered_positions(duplicate_indices(ngrams(words, n)), n) for n in range(5, 11)
    ]
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(repeats),
        "base_failed": len(words) < 50 or 100 * len(repeats) > 50 * len(words),
        "line_coverage": len("".join(split_words(" ".join(dup_lines))))
        / max(n_chars, 1),
        "ngram_coverage": [
            sum(len(words[i]) for i in positions) / max(n_chars, 1)
            for positions in covered
        ],
    }


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    parts = ["a ", "é ", "b\n", "#<\t", "\U0001f600 ", "a b c d e f g ", "\n"]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        generate_text(1, 200_000) + " " + generate_text(1, 500),
        generate_text(2, 50),
    ]
    result = collect_by_doc_id(
        repetition_report(spark, write_warehouse(make_corpus(spark, texts), tmp_path))
    )
    for doc_id, text in enumerate(texts):
        expected = brute_force_metrics(text)
        assert {name: result[doc_id][name] for name in expected} == expected
        assert not (result[doc_id].kept and expected["base_failed"])


def test_each_rule_reports_its_rejection_reason(spark):
    heading = generate_text(5, 9)
    paragraph = generate_text(6, 40)
    cases = {
        generate_text(1, 50): None,
        generate_text(1, 49): "too_short",
        generate_text(2, 10) + " " + "spam " * 60: "repeated_words",
        "\n".join([generate_text(3, 60), *["x" * 90] * 4]): "duplicate_lines",
        f"{paragraph} {generate_text(7, 120)} {paragraph}": "duplicate_5grams",
        f"{paragraph} {generate_text(7, 300)} {paragraph}": "duplicate_10grams",
        f"{paragraph} {generate_text(7, 900)} {paragraph}": None,
        f"{heading}\n{generate_text(8, 40)}\n{heading}": None,
    }
    result = collect_by_doc_id(measure_repetition(make_corpus(spark, list(cases))))
    assert [result[i].reason for i in range(len(cases))] == list(cases.values())
    assert all(row.kept == (row.reason is None) for row in result.values())


@pytest.mark.parametrize("limits, is_kept", [((), True), (((2, 0.1),), False)])
def test_ngram_sizes_and_thresholds_are_configurable(spark, limits, is_kept):
    rules = RepetitionRules(min_words=1, free_chars=0, max_ngram_coverage=limits)
    assert drop_repetitive(make_corpus(spark, ["a b c a b"]), rules).count() == is_kept


def test_edge_case_rows_and_empty_tables(odd_docs):
    metrics_df = measure_repetition(odd_docs)
    assert_adds_columns(
        odd_docs, metrics_df, *brute_force_metrics(""), "kept", "reason"
    )
    filtered_df = drop_repetitive(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        len(EDGE_CASE_TEXTS): 1,
        70: 2,
        None: 1,
    }
    assert measure_repetition(odd_docs.filter("doc_id < 0")).collect() == []
