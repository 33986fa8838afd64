"""Test connected components against brute force, and the bounds that make the join exact."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.jaccard_join import (
    _partition_keys,
    _find_shared_keys,
    drop_near_duplicates,
    jaccard_components,
)
from martwright.llm.parity_sketch import BAND_MASK, JaccardThreshold, bit_sketches
from martwright.llm.reports import near_duplicate_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    lower_ascii,
    generate_text,
    write_warehouse,
    split_words,
)
from tests.support import collect_sorted_rows, settings


def brute_force_clusters(texts, percent=80, width=5):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(lower_ascii(text)) for text in texts)
    ]
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= percent * (len(left) + len(right) - n_shared):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles), label)
        for i, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def make_borderline_texts():
    """Generate near-duplicates, overlapping chains and texts dominated by one shared passage."""
    rng = random.Random(1)

    def mutate_text(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        return " ".join(words)

    passage = generate_text("passage", 60)
    chain_words = generate_text("chain", 600).split()
    texts = [
        mutate_text(generate_text("flood", 150), rng.randrange(1, 5))
        for _ in range(150)
    ]
    texts += [
        mutate_text(generate_text(n, n), rng.randrange(2 + n // 40))
        for n in range(1, 200, 3)
    ] * 2
    texts += [
        mutate_text(generate_text(n, n), rng.randrange(2 + n // 40))
        for n in range(1, 200, 3)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(4, 30))}"
        for seed in range(1000, 1120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 9)]
    texts += [generate_text("edge", 4 + n) for n in (4, 5, 120, 150, 188, 256, 320)]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts]


def test_components_match_brute_force(spark, tmp_path):
    texts = [
        *make_borderline_texts(),
        generate_text("long", 90_000),
        generate_text("long", 100_000),
    ]
    report_df = near_duplicate_report(
        spark, write_warehouse(make_corpus(spark, texts), tmp_path)
    )
    assert collect_sorted_rows(report_df) == brute_force_clusters(texts)


@pytest.mark.parametrize("percent, width", [(80, 5), (55, 2)])
def test_components_are_exact_when_candidate_groups_span_many_tiles(
    spark, percent, width
):
    texts = make_borderline_texts()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_sorted_rows(
            jaccard_components(
                make_corpus(spark, texts), percent, width, docs_per_tile=8
            )
        )
    assert result == brute_force_clusters(texts, percent, width)


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_sets_at_threshold_share_enough_keys_and_pass_sketch_filter(percent):
    threshold = JaccardThreshold(percent)
    rng = np.random.default_rng(percent)
    for n_shared in [*range(1, 140), 255, 256, 1000] * 3:
        n_different = n_shared * (100 - percent) // percent
        shingles = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
        for n_left_only in {0, n_different // 2}:
            left = shingles[: n_shared + n_left_only]
            right = shingles[n_left_only:]
            band = len(left).bit_length() - 1
            shared_keys = np.intersect1d(threshold.keys(left), threshold.keys(right))
            assert np.sum(shared_keys & BAND_MASK == band) >= threshold.min_shared(band)
            distance = np.bitwise_count(
                np.bitwise_xor(*bit_sketches([left, right]))
            ).sum()
            assert (
                distance
                <= n_different
                <= threshold.max_difference(len(left) + len(right))
            )


def test_hot_key_is_distributed_across_cells():
    docs_per_cell = Counter()
    for doc_ids in np.arange(100_000).reshape(100, -1):
        cells = _partition_keys(np.full(len(doc_ids), 7, np.uint64), doc_ids, 64)
        docs_per_cell.update(
            dict(zip(cells["cell"].tolist(), cells["holders"].value_lengths().tolist()))
        )
    assert docs_per_cell.total() >= 100_000 and max(docs_per_cell.values()) < 10_000


def test_finds_shared_keys_across_distant_batches():
    keys = [7, *range(100, 400), 7]
    batches = (
        pa.record_batch({"keys": [[key]], "holders": [[i]]})
        for i, key in enumerate(keys)
    )
    shared_keys = pa.Table.from_batches(_find_shared_keys(batches))
    assert shared_keys.to_pydict() == {"key": [7, 7], "doc_id": [0, 301]}


def test_duplicate_ids_share_a_component_and_null_ids_have_none(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(2, 52),
        generate_text(2, 50),
        None,
    ]
    docs_df = make_corpus(spark, texts, doc_id=[-(2**63), 5, 5, 2**63 - 1, None, 5])
    assert set(
        collect_sorted_rows(jaccard_components(docs_df), "doc_id", "component_id")
    ) == {
        (-(2**63), -(2**63)),
        (5, -(2**63)),
        (2**63 - 1, -(2**63)),
        (None, None),
    }


def test_deduplicates_rows_regardless_of_input_order(spark):
    expected = [
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (3, None),
    ]
    doc_ids, texts = zip(*[*expected, (2, generate_text(1, 50))] * 3)
    docs_df = make_corpus(spark, texts, doc_id=doc_ids, source=["a", "b", None] * 5)
    result_df = drop_near_duplicates(docs_df)
    assert Counter((row.doc_id, row.text) for row in result_df.collect()) == Counter(
        expected
    )
    assert set(result_df.collect()) <= set(docs_df.collect())
    reversed_df = spark.createDataFrame(docs_df.collect()[::-1], docs_df.schema)
    assert collect_sorted_rows(
        drop_near_duplicates(reversed_df)
    ) == collect_sorted_rows(result_df)


def test_handles_edge_cases_and_empty_input(odd_docs):
    expected = {row for row in odd_docs.collect() if row.text != "ONE"}
    assert Counter(drop_near_duplicates(odd_docs).collect()) == Counter(expected)
    assert jaccard_components(odd_docs.filter("doc_id < 0")).collect() == []
