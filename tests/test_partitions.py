"""Partitions follow the number of rows, and joins and groups reuse them."""

from __future__ import annotations

from pyspark.sql import functions as F

from merchlake import jobs
from merchlake.operators import partitions
from merchlake.operators.versions import latest_by


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_tables_are_cut_by_rows_and_small_ones_stay(spark):
    rows = spark.range(10_000).withColumnRenamed("id", "order_id")
    assert partitions.spread(rows, "order_id") is rows
    cut = partitions.spread(rows, "order_id", rows=250)
    sizes = [row["count"] for row in cut.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 41 and sum(sizes) == 10_000 and max(sizes) < 400
    assert plan_of(cut.groupBy("order_id").count()).count("Exchange") == 1


def test_sales_facts_group_lines_in_partitions_of_bounded_size(spark, small_folder, monkeypatch):
    expected = sorted(map(str, jobs.daily_sales_of(spark, small_folder).collect()))
    monkeypatch.setattr(partitions.spread, "__kwdefaults__", {"rows": 100, "like": None})
    facts = jobs.daily_sales_of(spark, small_folder)
    assert "REPARTITION_BY_NUM" in plan_of(facts)
    assert sorted(map(str, facts.collect())) == expected


def test_current_versions_of_large_tables_do_not_move_their_marks_again(spark):
    rows = spark.createDataFrame([(i % 700, i % 3, f"v{i % 3}") for i in range(4200)], "id int, loaded_at int, value string")
    latest = latest_by(partitions.spread(rows, "id", rows=100), ["id"])
    assert sorted(map(tuple, latest.collect())) == [(i, 2, "v2") for i in range(700)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(latest_by(partitions.spread(rows, "id", rows=100), ["id"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2
