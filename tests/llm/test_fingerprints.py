"""Test that fingerprints give unbiased estimates of shingle Jaccard similarity at any length."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.fingerprints import MinHash, add_fingerprints
from tests.llm.support import assert_adds_columns, assert_no_python_udfs, generate_text
from tests.support import evaluate


def jaccard(*texts):
    left, right = ({*zip(*(text.split()[i:] for i in range(5)))} for text in texts)
    return len(left & right) / len(left | right)


def estimate_similarities(spark, scheme, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(scheme.fingerprint(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    return np.array(
        fingerprints_df.select(scheme.likeness(F.col("one"), F.col("other"))).collect()
    ).ravel()


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(n_bins=256, bits=1), MinHash(64, 16)]
)
def test_estimates_are_unbiased_with_few_or_many_filled_bins(spark, scheme):
    word_counts = [(8, 2), (40, 20), (300, 30), (1000, 1000)]
    pairs = [
        tuple(
            f"{generate_text(seed, n_shared)} {generate_text(f'{seed}{side}', n_unique)}"
            for side in "ab"
        )
        for n_shared, n_unique in word_counts
        for seed in range(100)
    ]
    errors = estimate_similarities(spark, scheme, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    errors_by_case = errors.reshape(len(word_counts), -1)
    assert (
        abs(errors_by_case.mean(axis=1)).max() < 0.025
        and errors_by_case.std(axis=1).max() < 0.09
    )


def test_similarity_is_near_zero_for_unrelated_and_one_for_equivalent_texts(spark):
    pairs = [
        (generate_text(seed, 1 + seed), generate_text(-seed - 1000, 1 + seed))
        for seed in range(100)
    ]
    *unrelated, equivalent, blank = estimate_similarities(
        spark, MinHash(), [*pairs, ("A  b", "a\nB"), (None, " ")]
    )
    assert 0 <= min(unrelated) and np.mean(unrelated) < 0.04
    assert equivalent == blank == 1


def test_filled_bins_store_low_bits_of_minimum_hash(spark):
    words = generate_text(1, 90).split()
    shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
    hashes = evaluate(
        spark, lambda text: F.xxhash64(F.lit(0), F.split(text, " ")), shingles
    )
    min_hash_by_bin = {
        value % 2**64 >> 57: value for value in sorted(hashes, reverse=True)
    }
    [fingerprint] = evaluate(spark, MinHash().fingerprint, [" ".join(words)])
    assert all(
        int(fingerprint[bin_index], 16) == value % 16
        for bin_index, value in min_hash_by_bin.items()
    )


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 100_000)
    [estimate] = estimate_similarities(
        spark, MinHash(), [(prefix, f"{prefix} {generate_text(2, 100_000)}")]
    )
    assert estimate == pytest.approx(0.5, abs=0.15)


@pytest.mark.parametrize("options", [{"n_bins": 100}, {"n_bins": 16}, {"bits": 3}])
def test_rejects_formats_that_cannot_be_packed(options):
    with pytest.raises(ValueError):
        MinHash(**options)


def test_handles_edge_cases_and_empty_input(odd_docs):
    conflicting_df = odd_docs.withColumnRenamed("rate", "fingerprint")
    result_df = add_fingerprints(conflicting_df)
    assert_adds_columns(conflicting_df, result_df, "fingerprint")
    assert_no_python_udfs(result_df)
    pairs = {(row.text or "", row.fingerprint) for row in result_df.collect()}
    assert len(pairs) == len(dict(pairs))
    assert all(re.fullmatch("[0-9a-f]{128}", fingerprint) for _, fingerprint in pairs)
    assert add_fingerprints(odd_docs.filter("doc_id < 0")).collect() == []
