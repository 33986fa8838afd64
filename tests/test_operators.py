"""Test the generic operators against brute-force implementations on random data with hot keys."""

import itertools
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.operators.baskets import frequent_pairs
from martwright.operators.joins import balanced_join, find_new_rows
from martwright.operators.medians import count_values, exact_median
from martwright.operators.ranking import (
    top_k,
    with_row_number,
    with_row_number_in_group,
)
from martwright.operators.skew import find_hot_keys, join_facts
from martwright.operators.temporal import join_as_of, sessionize
from tests.support import collect_sorted_rows, settings

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(spark, how):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, l string"
    )
    right = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "k int, r string"
    )
    assert collect_sorted_rows(
        balanced_join(left, right, "k", how)
    ) == collect_sorted_rows(left.join(right, "k", how))


def test_hot_key_salt_buckets_are_proportional_to_row_count(spark):
    key_expr = "CASE WHEN id < 500 THEN -1 WHEN id < 600 THEN -2 WHEN id >= 800 THEN id END AS k"
    hot_keys = find_hot_keys(
        spark.range(1000).selectExpr(key_expr, "id"), ["k", "id"], min_rows=10
    )
    assert (
        collect_sorted_rows(hot_keys["k"]),
        collect_sorted_rows(hot_keys["id"]),
    ) == ([(-2, 2), (-1, 8)], [])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_facts_matches_chained_plain_joins(spark, how):
    """Spark has no size statistics for rows created in Python, so these dimensions are salted."""
    facts = spark.range(40_000, numPartitions=8).selectExpr("nullif(id % 5, 4) AS k")
    names = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "k long, n string"
    )
    sizes = spark.createDataFrame([(0, 7), (2, 8), (9, 9)], "k long, size int")
    joined = join_facts(facts, {"k": [names, sizes]}, keep_unmatched=how == "left")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(names, "k", how).join(sizes, "k", how)
    )


def test_find_new_rows_returns_set_difference(spark):
    existing = spark.createDataFrame(
        [("x", None), (None, None), ("old", "")], "a string, b string"
    )
    duplicated_rows = [("x", None), (None, "x"), (None, None), ("", "")] * 2
    incoming = spark.createDataFrame(duplicated_rows, existing.schema)
    assert collect_sorted_rows(find_new_rows(incoming, existing)) == [
        ("", ""),
        (None, "x"),
    ]


def test_find_new_rows_handles_hash_collisions(spark):
    # Spark's hash functions skip nulls, so these three rows collide.
    first = ("x", None, None)
    second = (None, "x", None)
    third = (None, None, "x")
    incoming = spark.createDataFrame([first, second, second, third], ["a", "b", "c"])
    existing = spark.createDataFrame([third, third], incoming.schema)
    assert collect_sorted_rows(find_new_rows(incoming, existing)) == [first, second]


def test_row_numbers_are_contiguous_across_partitions(spark, chance):
    values = [chance.choice([500, chance.randrange(1000)]) for _ in range(3000)]
    df = spark.createDataFrame([(value,) for value in values], "value int")
    with settings(spark, NO_COALESCE):
        numbered = with_row_number(df, [F.desc("value")]).collect()
    assert numbered == [
        (value, n) for n, value in enumerate(sorted(values, reverse=True), 1)
    ]


def test_row_numbers_restart_in_each_group(spark, chance):
    pairs = sorted(
        {(chance.choice("aaabc"), chance.randrange(500)) for _ in range(600)}
    )
    df = spark.createDataFrame(pairs, "group string, value int")
    with settings(spark, NO_COALESCE):
        numbered = collect_sorted_rows(
            with_row_number_in_group(df, "group", ["value"], "n")
        )
    groups = itertools.groupby(pairs, key=lambda pair: pair[0])
    assert numbered == [
        (*pair, n) for _, members in groups for n, pair in enumerate(members, 1)
    ]


def test_top_k_warns_on_k_below_one_and_rejects_non_integer_k(spark, caplog):
    assert collect_sorted_rows(top_k(spark.range(5), ["id"], 0)) == [(1, 0)]
    assert "k must be at least 1" in caplog.text
    with pytest.raises(TypeError):
        top_k(spark.range(5), ["id"], 2.5)


@pytest.mark.parametrize("band_width", [1, 256])
def test_exact_median(spark, chance, band_width):
    def random_amount():
        return Decimal(chance.choice([700, chance.randint(-90000, 90000)])) / 100

    groups = {
        size: [random_amount() for _ in range(size)]
        for size in [*range(1, 12), 500, 501]
    }
    records = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*records, (0, None)], "size int, value decimal(9,2)")
    expected = [
        (size, float(statistics.median(values))) for size, values in groups.items()
    ]
    counts = count_values(df, ["size"], "value")
    assert (
        collect_sorted_rows(exact_median(counts, ["size"], "median", band_width))
        == expected
    )


def test_as_of_join_includes_version_effective_on_same_day(spark):
    fact_rows = [(1, 1), (1, 2), (1, 5), (1, 9), (2, 5), (None, 5)]
    facts = spark.createDataFrame(fact_rows, "k int, day int")
    versions = spark.createDataFrame(
        [(1, 2, "a"), (1, 9, "b")], "k int, since int, plan string"
    )
    joined = collect_sorted_rows(
        join_as_of(facts, versions, "k", "day", "since", "plan")
    )
    assert [plan for *_, plan in joined] == [None, "a", "a", "b", None, None]


@pytest.mark.parametrize("min_hot_events", [40, 10_000])
def test_sessionize_matches_reference_for_hot_and_regular_keys(
    spark, chance, min_hot_events
):
    events = [
        (chance.choice([0, chance.randrange(30)]), chance.randint(-4000, 4000), item)
        for item in chance.choices([None, *range(25)], k=900)
    ]
    events += events[:50] + [(99, 0, 1), (99, 30, 1), (99, 61, 1)]
    sessions = []
    for user, time, item in sorted(events, key=lambda event: event[:2]):
        if (
            not sessions
            or sessions[-1][-1][0] != user
            or time - sessions[-1][-1][1] > 30
        ):
            sessions.append([])
        sessions[-1].append((user, time, item))
    expected = [
        (
            *session[0][:2],
            session[-1][1],
            len(session),
            len({e[2] for e in session} - {None}),
        )
        for session in sessions
    ]
    df = spark.createDataFrame(events, "user int, time bigint, item int")
    assert (
        collect_sorted_rows(sessionize(df, "user", "time", "item", 30, min_hot_events))
        == expected
    )


@pytest.mark.parametrize("min_support, block_size", [(3, 256), (3, 4), (2, 2), (1, 4)])
def test_frequent_pairs_counts_support_across_basket_sizes(
    spark, chance, min_support, block_size
):
    sizes = [60, 55, 40, 30, 9, 9] + [chance.randint(1, 6) for _ in range(150)]
    baskets = [sorted(chance.sample(range(70), size)) for size in sizes]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(rows, "basket int, item int")
    expected = sorted((*pair, n) for pair, n in counts.items() if n >= min_support)
    assert collect_sorted_rows(frequent_pairs(df, min_support, block_size)) == expected


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    """The large basket's five billion pairs are too many to list; each small basket repeats one."""
    items = spark.range(100_000).toDF("item")
    pair_id = F.floor(F.col("item") / 2)
    basket_id = F.explode(F.array(F.lit(-1), 2 * pair_id, 2 * pair_id + 1))
    result = frequent_pairs(items.select(basket_id.alias("basket"), "item"), 3)
    assert collect_sorted_rows(
        result.groupBy(F.col("item_b") - F.col("item_a"), "support").count()
    ) == [(1, 3, 50_000)]
