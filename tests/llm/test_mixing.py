"""Test per-source targets against exact arithmetic, and the guarantees of dependent rounding."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from martwright.llm import mixing
from martwright.llm.mixing import apply_mix, plan_mix
from martwright.llm.reports import mix_report, standard_mix
from tests.llm.support import (
    assert_no_python_udfs,
    make_corpus,
    write_warehouse,
    split_words,
)
from tests.support import collect_sorted_rows, settings


def exact_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def make_weights(spark, *pairs):
    return spark.createDataFrame(pairs, "source string, weight double")


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(1)
    source_names = ["hot"] * 8 + [
        "",
        "B",
        "a",
        "src10",
        "src9",
        "\uff5e",
        "\U0001f600",
        None,
    ]
    sources = [*rng.choices(source_names, k=9000), "wordless", "single"]
    texts = ["w\x0b" * rng.randrange(60) for _ in sources[2:]] + [None, "a\u00a0b c"]
    report_df = mix_report(
        spark, write_warehouse(make_corpus(spark, texts, source=sources), tmp_path)
    )
    assert_no_python_udfs(report_df)
    plan_rows = sorted(report_df.collect())
    assert [row.size for row in plan_rows] == [len(split_words(text)) for text in texts]
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = exact_targets(source_sizes)
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        assert row.taken == row.copies * row.size <= 2 * row.size


def test_sampling_is_unbiased_by_document_length_in_deep_tree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_FAN_IN", 8)
    docs_df = make_corpus(
        spark, ["w " * (1, 7, 90)[i % 3] for i in range(4000)], source=["a"] * 4000
    )
    plan_pdf = plan_mix(docs_df, make_weights(spark, ("a", 1.0)), budget=0.3).toPandas()
    assert plan_pdf.groupby("size").copies.mean().tolist() == pytest.approx(
        [0.3] * 3, abs=0.04
    )
    assert abs(plan_pdf.taken.sum() - 0.3 * plan_pdf["size"].sum()) <= 45


def test_plan_is_deterministic_for_a_given_seed(spark):
    docs_df = make_corpus(
        spark, ["w " * (1 + i % 9) for i in range(60)], source=["a"] * 60
    )
    weights_df = make_weights(spark, ("a", 1.0))
    baseline = collect_sorted_rows(plan_mix(docs_df, weights_df, 0.5))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(plan_mix(docs_df.repartition(3), weights_df, 0.5))
            == baseline
        )
    assert collect_sorted_rows(plan_mix(docs_df, weights_df, 0.5, seed=1)) != baseline


def test_skips_unweighted_sources_and_respects_max_epochs(spark):
    docs_df = make_corpus(spark, ["w w"] * 3, source=["a", "b", "c"])
    weights_df = make_weights(
        spark, ("a", 1.0), ("a", 1.0), ("b", None), ("absent", 5.0)
    )
    plan_df = plan_mix(docs_df, weights_df, budget=10, max_epochs=3)
    assert collect_sorted_rows(plan_df, "source", "target", "copies") == [
        ("a", 6, 3),
        ("b", 0, 0),
        ("c", 0, 0),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs):
    plan_df = standard_mix(odd_docs)
    assert plan_df.count() == odd_docs.count()
    copy_counts = dict(collect_sorted_rows(plan_df, "doc_id", "copies"))
    expected = [
        row for row in odd_docs.collect() for _ in range(copy_counts[row.doc_id])
    ]
    assert Counter(apply_mix(odd_docs, plan_df).collect()) == Counter(expected)
    empty_df = odd_docs.where("doc_id < 0")
    assert apply_mix(empty_df, standard_mix(empty_df)).collect() == []
