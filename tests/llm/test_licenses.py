"""Test core license phrases against brute force, and detection of deliberately edited notices."""

import random
import re

import pytest

from martwright.llm.license_templates import NOTICES, TEMPLATES, Template
from martwright.llm.licenses import scan_licenses
from martwright.llm.reports import license_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_corpus,
    lower_ascii,
    generate_text,
    write_warehouse,
)

CORE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def collect_licenses(spark, texts, **options):
    result = collect_by_doc_id(scan_licenses(make_corpus(spark, texts), **options))
    return [result[i].licenses for i in range(len(texts))]


def test_core_phrase_detection_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Under the ",
        "MIT\n",
        "license, ",
        "Apache License ",
        "version_2.",
        "CC ",
        "BY-NC ",
    ]
    fragments += ["é", "\u00a0", "2"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "cc by",
        "nc",
        generate_text(1, 100_000) + " cc by nc" * 5_000,
    ]
    result = collect_by_doc_id(
        license_report(spark, write_warehouse(make_corpus(spark, texts), tmp_path))
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = {
            i: label
            for phrase, label in CORE_LICENSE_PHRASES.items()
            for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        first_offset = min(matches, default=None)
        last_offset = max(matches, default=None)
        expected = (
            doc_id,
            len(words),
            len(matches),
            first_offset,
            last_offset,
            labels,
            labels,
            bool(matches),
        )
        assert result[doc_id] == expected


def test_detects_every_template_with_correct_offset_and_label(spark):
    texts = [
        f"{generate_text(1, 30)} {template.wording} {generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    for template_index, (template, matches) in enumerate(
        zip(TEMPLATES, collect_licenses(spark, texts))
    ):
        assert {match.label for match in matches} == {template.label}
        assert [
            (match.start, match.coverage)
            for match in matches
            if match.template == template_index
        ] == [(30, 1)]


def test_notice_matching_tolerates_edits_but_requires_order_and_key_phrases(spark):
    notice = next(template.wording for template in NOTICES if template.label == "mit")
    edited = notice.replace("this software", "the Tamori 3 toolkit").replace(
        "merge, ", ""
    )
    key_phrases_only = (
        f"is hereby granted, free of charge {generate_text(1, 19)} without restriction"
    )
    reordered = ",".join(reversed(notice.replace("granted,", "granted").split(",")))
    missing_key_phrase = notice.replace("free of charge", "for a fee")
    [[match], *misses] = collect_licenses(
        spark, [edited, key_phrases_only, reordered, missing_key_phrase]
    )
    assert match.label == "mit" and 0.7 < match.coverage < 1
    assert misses == [[], [], []]


def test_supports_and_validates_custom_templates(spark):
    custom_templates = [Template("house", "For house use only")]
    assert collect_licenses(
        spark, ["x: for HOUSE use only"], templates=custom_templates
    ) == [[("house", 0, 1, 1.0)]]
    with pytest.raises(ValueError, match="not in its wording"):
        collect_licenses(
            spark, ["x"], templates=[Template("bad", "some words", ("other",))]
        )


def test_handles_edge_cases_and_empty_input(odd_docs):
    conflicting_df = odd_docs.withColumnRenamed("rate", "licenses")
    assert_adds_columns(
        conflicting_df, scan_licenses(conflicting_df), "n_words", "licenses"
    )
    assert scan_licenses(odd_docs.filter("doc_id < 0")).collect() == []
