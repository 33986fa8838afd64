"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import base64
import hashlib
import random
import re
import string

import numpy as np
import pytest

from martwright.llm.randomness import ALPHABETS, battery, text_p_value
from martwright.llm.reports import secret_report
from martwright.llm.secret_scan import (
    SECRET_KINDS,
    REDACTION_MARKER,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    assert_no_python_udfs,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    write_warehouse,
)
from tests.support import evaluate

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = {
    "assign": (
        rf"""(?ia)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
NON_SECRET_TEXTS = [
    "AbstractSingletonProxyFactoryBean",
    "getUserAccountBalanceForMonth2",
    "org/apache/spark/sql/catalyst/v2",
    "how-to-bake-bread-in-10-easy-steps",
    "Donaudampfschifffahrtsgesellschaft",
    "MAXIMUM_NUMBER_OF_RETRIES_PER_CALL",
    "test_that_version_2_reads_old_files",
    "123456789012345678901234567890",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    string.ascii_uppercase + string.ascii_lowercase + string.digits,
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def generate_fuzz_texts():
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "paſswd",
        "=",
        " : ",
        '"',
        "AKIA",
        "B" * 6,
        "c0ffee00" * 2,
    ]
    parts += ["é", "\U0001f600", " ", "\n", "x.y"]
    return ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]


def detect_random_secrets(spark, texts):
    findings = collect_by_doc_id(find_secrets(make_corpus(spark, texts)))
    return [
        any(span.kind == "random" for span in findings[i].secrets)
        for i in range(len(texts))
    ]


def test_pattern_spans_match_regex_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(),
        "é token=abcdefgh " * 20_000,
        "token=token = abcdefgh",
    ]
    report = secret_report(spark, write_warehouse(make_corpus(spark, texts), tmp_path))
    assert_no_python_udfs(report)
    result = collect_by_doc_id(report)
    for doc_id, text in enumerate(texts):
        row, spans = result[doc_id], find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(span for span in row.spans.split(",") if "random" not in span)
            == serialized
        )
        for kind in SECRET_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_random_token_z_scores_are_standard_normal(spark):
    rng = random.Random(2)
    tokens = ["".join(rng.choices(alphabet, k=200)) for alphabet in ALPHABETS * 60]
    stats = evaluate(spark, battery, tokens)
    size_matches = [
        row.alphabet_size == len(alphabet)
        for row, alphabet in zip(stats, ALPHABETS * 60)
    ]
    assert np.mean(size_matches) > 0.99
    for name in ("symbol_z", "runs_z", "serial_z"):
        scores = [row[name] for row in stats]
        assert (np.mean(scores), np.std(scores)) == pytest.approx((0, 1), abs=0.15)


def test_detects_random_keys_and_ignores_ordinary_tokens(spark):
    rng = random.Random(3)
    encodings = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [encode(rng.randbytes(24)).decode() for encode in encodings * 50]
    detected = detect_random_secrets(
        spark, [f"é use {token} here" for token in keys + NON_SECRET_TEXTS]
    )
    assert np.mean(detected[: len(keys)]) >= 0.95
    assert [
        token
        for token, is_detected in zip(NON_SECRET_TEXTS, detected[len(keys) :])
        if is_detected
    ] == []


def test_borderline_token_is_detected_alone_but_not_among_many_identifiers(spark):
    rng = random.Random(4)
    tokens = ["".join(rng.choices(ALPHABETS[-2], k=20)) for _ in range(100)]
    p_values = evaluate(spark, text_p_value, tokens)
    borderline = next(token for token, p in zip(tokens, p_values) if 0.01 < p < 0.04)
    assert detect_random_secrets(
        spark, [borderline, " ".join([borderline, *NON_SECRET_TEXTS * 5])]
    ) == [True, False]


def test_redaction_replaces_exactly_the_detected_spans(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(),
        generate_text(1, 500),
        "é token=abcdefgh " * 20_000,
    ]
    docs = make_corpus(spark, texts)
    findings = collect_by_doc_id(find_secrets(docs))
    redacted = collect_by_doc_id(redact_secrets(docs))
    for doc_id, text in enumerate(texts):
        masked = list(text or "")
        for span in findings[doc_id].secrets:
            masked[span.start : span.end] = "\x01" * (span.end - span.start)
        assert redacted[doc_id].text == (
            text and re.sub("\x01+", REDACTION_MARKER, "".join(masked))
        )


def test_edge_case_rows_and_empty_tables(odd_docs):
    name_collision_df = odd_docs.withColumnRenamed("rate", "secrets")
    assert_adds_columns(name_collision_df, find_secrets(name_collision_df), "secrets")
    assert redact_secrets(odd_docs).collect() == odd_docs.collect()
    assert_no_python_udfs(redact_secrets(odd_docs))
    assert find_secrets(odd_docs.filter("doc_id < 0")).collect() == []
