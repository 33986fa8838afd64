"""Word counts over the ``documents`` table or a directory of text files.

Counts are partially aggregated before the shuffle, so a very common word shuffles one row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_or_zero
from martwright.functions.text import (
    count_lines,
    lowercase,
    tokenize_alnum,
    tokenize_whitespace,
)
from martwright.operators.ranking import top_k
from martwright.sources.tables import Source, read_table, repartition_small_scan

_SKETCH_MERGE_GROUPS = 512


def count_tokens(texts: DataFrame, tokens: Column) -> DataFrame:
    """Explode a token array and return each ``word`` with its count, ``n``. Supports streaming."""
    words = texts.select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def filter_by_min_count(counts: DataFrame, min_count: int) -> DataFrame:
    """Keep the words that occur at least ``min_count`` times."""
    return counts.filter(F.col("n") >= min_count)


def word_count(
    spark: SparkSession, source: Source, *, min_count: int = 1, keep_empty: bool = False
) -> DataFrame:
    """Count the whitespace-separated words, keeping their case and punctuation.

    This gives the raw vocabulary, before any normalization. With ``keep_empty``, each indented
    line also contributes one empty token.

    Returns each ``word`` with its count, ``n``. The CLI writes them as a report:

        word<TAB>n
    """
    counts = count_tokens(
        _read_texts(spark, source), tokenize_whitespace(F.col("text"), keep_empty)
    )
    return filter_by_min_count(counts, min_count)


def word_count_clean(
    spark: SparkSession, source: Source, *, min_length: int = 4, min_count: int = 4
) -> DataFrame:
    """Count words that meet a minimum length and frequency, ignoring case and punctuation.

    Short and rare words say little about a text's topic, so both are filtered out. A word is a
    sequence of alphanumeric characters. Its length is measured before lowercasing.

    Returns each ``word`` with its count, ``n``. The CLI writes them as a report:

        word<TAB>n
    """
    raw_counts = count_tokens(
        _read_texts(spark, source), tokenize_alnum(F.col("text"), min_length)
    )
    by_word = raw_counts.groupBy(lowercase(F.col("word")).alias("word"))
    return filter_by_min_count(by_word.agg(F.sum("n").alias("n")), min_count)


def topk_words(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Rank the k most frequent whitespace-separated words, breaking ties lexicographically.

    Avoids sorting or writing the full vocabulary. A k below 1 is clamped to 1, with a warning.

    Returns ``rank``, ``word`` and its count, ``n``. The CLI writes them as a report:

        word<TAB>n
    """
    return top_k(word_count(spark, source), [F.desc("n"), "word"], k)


def most_frequent_word(
    spark: SparkSession, source: Source, *, min_length: int = 5, min_count: int = 10
) -> DataFrame:
    """Find the most frequent word that meets a minimum length and count.

    Uses ``word_count_clean``, so case and punctuation are ignored and most articles and
    prepositions are filtered out.

    Returns at most one row of ``word`` and ``n``. Ties are broken lexicographically.
    """
    counts = word_count_clean(spark, source, min_length=min_length, min_count=min_count)
    return counts.orderBy(F.desc("n"), "word").limit(1)


def text_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines, tokens and distinct words in a corpus in a single scan.

    Useful for sizing a word count job and validating its totals afterwards.

    Returns one row: ``n_lines`` (including blank lines), ``n_tokens`` and ``n_distinct``.
    """
    texts = _read_texts(spark, source).withColumn("n_lines", count_lines(F.col("text")))
    words = texts.select(
        "n_lines",
        F.posexplode_outer(tokenize_whitespace(F.col("text"))).alias("place", "word"),
    )
    # Count each document's lines once: on its first token, or on the null row if it has no tokens.
    is_first_token = F.coalesce("place", F.lit(0)) == 0
    per_word = words.groupBy("word").agg(
        F.sum(F.when(is_first_token, F.col("n_lines"))).alias("n_lines"),
        F.count("word").alias("n"),
    )
    return per_word.agg(
        sum_or_zero("n_lines").alias("n_lines"),
        sum_or_zero("n").alias("n_tokens"),
        F.count("word").alias("n_distinct"),
    )


def approx_frequent_words(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Find the words that make up at least a given share of all tokens, with approximate counts.

    Every word that reaches ``min_share`` is reported, and none below ``min_share / 2``. The
    estimation error is less than ``min_share / 4`` of all tokens. Each task keeps a fixed-size
    frequent-items sketch, and the sketches are merged in two levels, so the vocabulary itself is
    never shuffled.

    Returns each ``word`` with ``n_estimate``, and the exact ``total_tokens`` of the corpus.
    """
    if not 2e-5 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.00002 and 1")
    # A sketch that tracks m items has an error of at most 3.5 / m of the total count.
    max_tracked = math.ceil(16 / min_share)
    max_reported = math.ceil(2 / min_share)
    words = _read_texts(spark, source).select(
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group"),
        F.explode(tokenize_whitespace(F.col("text"))).alias("word"),
    )
    sketches = words.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        F.count("*").alias("n_tokens"),
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n_tokens").alias("total_tokens"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_reported}))", "total_tokens"
        )
        .toDF("word", "n_estimate", "total_tokens")
        .filter(F.col("n_estimate") >= 0.75 * min_share * F.col("total_tokens"))
    )


def _read_texts(spark: SparkSession, source: Source) -> DataFrame:
    return repartition_small_scan(read_table(spark, source, "documents").select("text"))
