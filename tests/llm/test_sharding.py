"""Tests that shards are complete, contiguous and balanced regardless of data skew."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from martwright.llm.reports import shard_report
from martwright.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    make_corpus,
    generate_text,
    write_warehouse,
)
from tests.support import collect_sorted_rows, settings


def assert_even_and_gapless(sharded, n_shards):
    totals = (
        sharded.groupby("shard")["size"].sum().reindex(range(n_shards), fill_value=0)
    )
    assert totals.sum() == sharded["size"].sum()
    assert (totals - totals.mean()).abs().max() <= max(
        0.02 * totals.mean(), sharded["size"].max()
    )
    for _, shard in sharded.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_colocates_small_groups_and_splits_oversized_group(spark, tmp_path):
    rng = random.Random(1)
    random_texts = [
        generate_text(seed, int(rng.lognormvariate(3, 0.7))) for seed in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *random_texts,
        *[generate_text("hot", 30)] * 3000,
    ]
    report = shard_report(
        spark, write_warehouse(make_corpus(spark, texts), tmp_path)
    ).toPandas()
    report = report.sort_values("doc_id").assign(text=[text or "" for text in texts])
    assert_even_and_gapless(report, 8)
    assert report["size"].tolist() == [len(text.encode()) + 1 for text in report.text]
    assert report.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in report.text
    ]
    assert set(report.law) == {"bytes"} and report.grown_shard.isna().all()
    n_shards = report.groupby("text").shard.nunique()
    assert list(n_shards[n_shards > 1].index) == [texts[-1]]


def test_empty_text_hot_key_is_spread_across_tasks_but_stays_in_one_shard(spark):
    text = F.when(F.col("id") % 3 > 0, F.repeat(F.md5(F.col("id").cast("string")), 30))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    # Keep AQE coalescing enabled, with the minimum partition size scaled down to this corpus.
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        sharded = (
            assign_shards(docs, 8).withColumn("task", F.spark_partition_id()).toPandas()
        )
    assert_even_and_gapless(sharded, 8)
    empty_docs = sharded[sharded["size"] == 1]
    assert empty_docs.task.value_counts().max() < len(empty_docs) / 2
    assert (
        empty_docs.shard.nunique() == 1
        and empty_docs.slot.max() - empty_docs.slot.min() + 1 == len(empty_docs)
    )


@pytest.mark.parametrize(
    "doc_id, text", [(0, "copy " * 200), (None, None)], ids=["long", "null"]
)
def test_duplicate_rows_are_spread_across_tasks_and_shards_stay_balanced(
    spark, doc_id, text
):
    is_duplicate = F.col("id") % 3 == 0
    unique_text = F.repeat(F.md5(F.col("id").cast("string")), 30)
    docs = spark.range(6000).select(
        F.when(is_duplicate, doc_id).otherwise(F.col("id")).alias("doc_id"),
        F.when(is_duplicate, text).otherwise(unique_text).alias("text"),
        is_duplicate.alias("is_copy"),
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        sharded = (
            assign_shards(docs, 8).withColumn("task", F.spark_partition_id()).toPandas()
        )
    assert_even_and_gapless(sharded, 8)
    duplicates = sharded[sharded.is_copy]
    assert (len(sharded), len(duplicates)) == (6000, 2000)
    assert duplicates.task.value_counts().max() < len(duplicates) / 2
    assert (duplicates.shard.nunique() == 1) == (text is None)


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, [generate_text(seed % 150, 9) for seed in range(200)])
    baseline = collect_sorted_rows(assign_shards(docs, 3))
    assert collect_sorted_rows(assign_shards(docs.repartition(5), 3)) == baseline
    assert collect_sorted_rows(assign_shards(docs, 3, seed=1)) != baseline


def test_write_partitions_by_shard_and_fails_if_path_exists(spark, tmp_path):
    docs = make_corpus(
        spark,
        [generate_text(seed, 9) for seed in range(90)],
        source=["a", "b", None] * 30,
    )
    sharded = assign_shards(docs, 2, group_by="source")
    write_shards(sharded, tmp_path / "shards")
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
    }
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded.columns
    ) == collect_sorted_rows(sharded)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shards(sharded, tmp_path / "shards")


def test_edge_case_rows_and_empty_tables(odd_docs):
    sharded = assign_shards(odd_docs, 50)
    assert_adds_columns(odd_docs, sharded, "size", "shard", "slot")
    assert_even_and_gapless(sharded.select("size", "shard", "slot").toPandas(), 50)
    assert assign_shards(odd_docs.where("doc_id < 0"), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(odd_docs, 0)
