"""Test language profiles against naive vector binding, and accuracy on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pytest

from martwright.llm import language_id
from martwright.llm.language_id import ProfileSpace, identify_languages, learn_languages
from martwright.llm.reports import language_report
from tests.llm.support import (
    assert_adds_columns,
    collect_by_doc_id,
    make_corpus,
    generate_text,
)
from tests.support import collect_sorted_rows

# Synthetic sentences in three scripts.
TRAINING_TEXTS = {
    "en": "the weather is fine and the children are playing with their mother",
    "ru": "сегодня хорошая погода и дети играют в саду",
    "zh": "今天天气很好，孩子们在花园里玩",
}


@pytest.mark.parametrize("ngram", [1, 3, 4])
def test_profile_is_sum_of_products_of_rotated_letter_vectors(ngram):
    def encode_letter(letter):
        bits = np.unpackbits(ProfileSpace(256, 1).bind(np.array([[ord(letter)]])))
        return 1 - 2 * bits.astype(int)

    texts = ["", "Éa, b\x00 12 éAb!", "7", "x", "語語語語", generate_text(1, 300)]
    profiles = ProfileSpace(256, ngram).profiles([text.encode() for text in texts])
    for text, profile in zip(texts, profiles, strict=True):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        padded_text = f" {' '.join(words)} " + " " * (ngram - 3)
        windows = [
            padded_text[i : i + ngram] for i in range(len(padded_text) - ngram + 1)
        ]
        ngram_vectors = [
            np.prod(
                [
                    np.roll(encode_letter(letter), 64 * i)
                    for i, letter in enumerate(window)
                ],
                axis=0,
            )
            for window in windows
            if window.strip()
        ]
        assert np.all(profile == sum(ngram_vectors))


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_pdf = pd.read_parquet(data_dir / "sf0.01" / "documents.parquet")
    report_df = language_report(spark, data_dir / "sf0.01")
    result_pdf = docs_pdf.merge(report_df.toPandas(), on="doc_id")
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in docs_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() >= 0.98
    assert result_pdf.score.between(0, 1).all()
    mislabeled_pdf = docs_pdf.assign(
        lang=docs_pdf.lang.mask(result_pdf.held_out, "xx"), source="other"
    )
    mislabeled_pdf.to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted_rows(language_report(spark, tmp_path)) == collect_sorted_rows(
        report_df
    )


def test_learns_multiple_scripts_and_scores_full_text(spark):
    texts = [*TRAINING_TEXTS.values(), "123", None, "unlabelled"]
    langs = [*TRAINING_TEXTS, "digits", "no", None]
    model = learn_languages(make_corpus(spark, texts, lang=langs))
    assert model.languages == tuple(TRAINING_TEXTS)
    cases = {
        "Their WEATHER": "en",
        "Хорошие дети": "ru",
        "天气很好": "zh",
        f"{TRAINING_TEXTS['en']} " * 3_000 + f"{TRAINING_TEXTS['ru']} " * 20_000: "ru",
        "1 + 2 \u0301": "und",
        "": "und",
        None: "und",
    }
    result = collect_by_doc_id(
        identify_languages(make_corpus(spark, list(cases)), model)
    )
    assert [result[i].lang_pred for i in range(len(cases))] == list(cases.values())
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result.values())


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark, monkeypatch):
    docs_df = make_corpus(spark, ["same"] * 2, lang=["b", "a"])
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, learn_languages(docs_df)), "lang_pred"
        )
        == [("a",)] * 2
    )
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="not languages"):
        learn_languages(docs_df)


def test_handles_edge_cases_and_empty_input(odd_docs):
    model = learn_languages(odd_docs.fillna({"lang": "xx"}))
    assert_adds_columns(
        odd_docs, identify_languages(odd_docs, model), "lang_pred", "score"
    )
    empty_df = odd_docs.where("doc_id < 0")
    assert identify_languages(empty_df, model).collect() == []
    untrained_result_df = identify_languages(odd_docs, learn_languages(empty_df))
    assert set(collect_sorted_rows(untrained_result_df, "lang_pred", "score")) == {
        ("und", 0)
    }
