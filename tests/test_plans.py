"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from martwright.jobs import JOBS
from martwright.operators.joins import balanced_join, find_new_rows
from martwright.operators.ranking import sort_rows
from martwright.operators.skew import join_all_pairs, join_facts, standing_side
from martwright.sources.tables import read_table, repartition_small_scan
from tests.support import SQL_FILES, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_TASKS = {"spark.sql.shuffle.partitions": "32"}
AGGRESSIVE_SKEW_JOIN = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}
LAZY_JOBS = [
    path.stem for path in SQL_FILES if "output" not in JOBS[path.stem].parameters
]


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Provide a function that returns the physical plan for a DataFrame or job name."""

    def explain(df_or_job):
        if isinstance(df_or_job, str):
            df_or_job = JOBS[df_or_job].function(spark, data_dir / "sf0.001")
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df_or_job.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, plan_of, job):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(job)
    assert not re.search("Python|InPandas|Cartesian|NestedLoop", plan)
    # Only range partition offsets and hot keys are broadcast regardless of size, since both
    # are bounded by the number of shuffle partitions.
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n(?:.*Filter.*\n)?(.*)", plan)
    assert len(broadcast_inputs) == plan.count("BroadcastHashJoin")
    assert all(re.search("_shift|_pieces", plan_line) for plan_line in broadcast_inputs)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_balanced_join_triggers_aqe_skew_split_unlike_plain_join(spark, plan_of, how):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000).alias("key")
    facts = spark.range(300_000, numPartitions=16).select(
        key, F.xxhash64("id").alias("payload")
    )
    dimension = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
    skew_flags = []
    with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_JOIN):
        plain_join = facts.join(dimension, "key", how)
        for joined in (balanced_join(facts, dimension, "key", how), plain_join):
            result = joined.groupBy("key").agg(F.max(F.struct(*joined.columns)))
            result.collect()
            skew_flags.append("skew=true" in plan_of(result))
    assert skew_flags == [True, False]


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_join_facts_distributes_duplicate_rows_across_partitions(spark, hot_key):
    facts = spark.range(300_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    dimension = spark.range(300_000).selectExpr("id AS k", "-id AS value")
    with settings(spark, NO_BROADCAST | MANY_TASKS):
        joined = join_facts(facts, {"k": [dimension]}, keep_unmatched=True).where(
            "value <=> -k"
        )
        partition_sizes = (
            joined.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    assert partition_sizes.sum() == 300_000 and partition_sizes.max() <= 30_000


@pytest.mark.parametrize("n_facts", [100_000, 300_000])
def test_join_facts_scales_partition_count_with_input_size(spark, n_facts):
    facts = spark.range(n_facts, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 7, id) AS k"
    )
    dimension = spark.range(n_facts).selectExpr("id AS k", "-id AS value")
    with settings(spark, NO_BROADCAST):
        joined = join_facts(
            facts, {"k": [dimension]}, keep_unmatched=True, rows_per_task=10_000
        )
        matched = joined.where("value <=> -k")
        partition_sizes = (
            matched.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    assert (
        partition_sizes.sum() == n_facts
        and len(partition_sizes) == n_facts // 10_000
        and partition_sizes.max() <= 25_000
    )


def test_salting_preserves_column_pruning_and_predicate_pushdown(spark, plan_of):
    with settings(spark, NO_BROADCAST):
        plan = plan_of("avg_duration_by_country_age_genre")
    assert "struct<user_id:bigint,content_id:bigint,duration_sec:string>" in plan
    assert "IsNotNull(duration_sec)" in plan and "_salt" in plan
    assert "_salt" not in plan_of("avg_duration_by_country_age_genre")


def test_sort_rows_distributes_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(80_000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    partition_ids = (
        sort_rows(duplicates, ["key"]).select(F.spark_partition_id()).toPandas()
    )
    assert partition_ids.value_counts().max() <= 20_000


def test_find_new_rows_avoids_shuffling_unique_rows(spark):
    incoming = spark.range(100_000, numPartitions=10).selectExpr(
        "id", "id div 10000 AS task"
    )
    existing = spark.range(-50_000, 10_000).selectExpr("id", "id div 10000 AS task")
    with settings(spark, NO_BROADCAST):
        new_rows = (
            find_new_rows(incoming, existing)
            .withColumn("ends_in", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(new_rows["id"]) == list(range(10_000, 100_000))
    assert (new_rows["ends_in"] != new_rows["task"]).mean() < 0.01


def max_task_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("n_left, n_right", [(50, 1000), (1000, 50), (1, 50_000)])
def test_join_all_pairs_distributes_hot_key_across_partitions(spark, n_left, n_right):
    left, right = (
        spark.range(-n_hot, 100_000).selectExpr(
            "greatest(id, -1) AS k", f"id AS {name}"
        )
        for n_hot, name in ((n_left, "one"), (n_right, "other"))
    )
    with settings(spark, MANY_TASKS):
        pairs = join_all_pairs(left, right, "k")
        assert pairs.count() == pairs.distinct().count() == 150_000
        assert max_task_share(pairs) < 0.2


def test_customer_orders_report_distributes_hot_key_across_partitions(spark):
    customer = spark.range(1000).selectExpr("id AS c_custkey", "'Ada' AS c_name")
    orders = spark.range(300_000).selectExpr(
        "id AS o_orderkey",
        "if(id % 3 = 0, 7, id % 1000) AS o_custkey",
        "'low' AS o_orderpriority",
    )
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"
    }
    with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_JOIN | small_partition_conf):
        source = {"customer": customer, "orders": orders}
        report = JOBS["sql_reports"].function(spark, source, report="customer_orders")
        assert report.count() == 300_000 and max_task_share(report) < 0.2


def test_standing_side_join_is_balanced_without_reshuffling(spark, plan_of):
    members = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS member"
    )
    with settings(spark, NO_BROADCAST | MANY_TASKS), standing_side(
        members, "k"
    ) as join:
        joined = join(spark.range(90_000).toDF("k"))
        assert joined.count() == 90_000 and max_task_share(joined) < 0.2
        plan_above_cache, _, _ = plan_of(joined).partition("InMemoryTableScan")
        assert "Exchange" not in plan_above_cache


@pytest.mark.parametrize("job", ["split_export_folder", "join_customer_orders"])
def test_order_lines_are_read_once(spark, data_dir, job):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines = read_table(spark, data_dir / "sf0.001", "export_lines")
    is_order = F.col("file_name") == "orders.tbl"
    orders = lines.where(is_order).mapInArrow(count_rows, lines.schema)
    orders = orders.withColumn("file_name", F.lit("orders.tbl"))
    with settings(spark, NO_BROADCAST):
        JOBS[job].function(
            spark, {"export_lines": orders.union(lines.where(~is_order))}
        ).collect()
    assert rows_read.value == lines.where(is_order).count()


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "EqualTo(file_name,orders.tbl)" in plan_of("join_customer_orders")
    assert "EqualTo(station,OCCITANIE)" in plan_of("station_line_hourly")
    assert "struct<user_id:bigint,revenue_usd:string>" in plan_of(
        "avg_revenue_by_country_age"
    )


def test_each_line_is_split_once(plan_of):
    assert plan_of("project_fields_from_ends").count("split(") == 1


def test_top_k_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("topk_words")
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_content_by_country"))


def test_only_small_scans_are_repartitioned(spark, data_dir, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    documents = read_table(spark, data_dir / "sf0.01", "documents")
    assert repartition_small_scan(documents).rdd.getNumPartitions() == parallelism
    documents.repartition(parallelism).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    multi_file_scan = read_table(spark, tmp_path, "documents")
    assert repartition_small_scan(multi_file_scan) is multi_file_scan
