"""Removing superseded data of stored tables, and refusing what must stay."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from merchlake import jobs
from merchlake.operators import merge
from merchlake.plans import build
from merchlake.sources import catalog

SCHEMA = "order_id long, status string, loaded_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def data_files(folder: str) -> set[str]:
    return {str(path) for path in Path(folder).rglob("part-*")}


def test_only_superseded_buckets_go_and_later_merges_work(spark, scratch):
    rows = spark.createDataFrame([(i, "new", day(0)) for i in range(40)] + [(3, "paid", day(1)), (4, "paid", day(2)), (3, "sent", day(2))], SCHEMA)
    path = f"{scratch}/orders"
    ends = [day(0), day(1), day(2)]
    before = sorted(map(tuple, build.maintain_current(spark, rows, "order_id", path, ends, buckets=4).collect()))
    assert len(before) == 40 and dict((row[0], row[1]) for row in before)[3] == "sent"
    stored = data_files(path)
    removed = merge.remove_superseded(spark, path)
    assert removed == len(stored) - len(data_files(path)) > 0
    assert sorted(map(tuple, merge.read_current(spark, path).select("order_id", "status", "loaded_at").collect())) == before
    assert merge.remove_superseded(spark, path) == 0

    more = rows.unionByName(spark.createDataFrame([(5, "paid", day(3)), (99, "new", day(3))], SCHEMA))
    after = build.maintain_current(spark, more, "order_id", path, [*ends, day(3)], buckets=4).collect()
    assert len(after) == 41 and {row["status"] for row in after if row["order_id"] == 5} == {"paid"}


def test_an_identical_rerun_writes_nothing(spark, scratch):
    rows = spark.createDataFrame([(i, "new", day(i % 3)) for i in range(9)], SCHEMA)
    path = f"{scratch}/orders"
    once = build.maintain_current(spark, rows, "order_id", path, [day(2)]).count()
    stored = data_files(path)
    assert build.maintain_current(spark, rows, "order_id", path, [day(2)]).count() == once and data_files(path) == stored


def test_a_missing_bucket_is_an_error(spark, scratch):
    rows = spark.createDataFrame([(i, "new", day(0)) for i in range(40)] + [(3, "paid", day(1))], SCHEMA)
    path = f"{scratch}/orders"
    build.maintain_current(spark, rows, "order_id", path, [day(0), day(1)], buckets=4)
    os.rename(f"{path}/version-000000001", f"{scratch}/elsewhere")
    with pytest.raises(FileNotFoundError, match="current data is missing"):
        merge.read_current(spark, path)


def test_versions_of_other_runs_stay(spark, scratch, monkeypatch):
    for n in (3, 4):
        merge.write_version(spark.range(n), f"{scratch}/table")
    monkeypatch.setattr(merge, "_written", set())
    assert merge.remove_superseded(spark, f"{scratch}/table") == 0 and len(merge.complete_versions(spark, f"{scratch}/table")) == 2


def test_all_stored_tables_read_the_same_after_the_clean_up(spark, odd_folder):
    rows = jobs.clean_up_stored_data(spark, odd_folder).collect()
    assert [row["table_name"] for row in rows] == [
        "current_order_headers", "current_order_items", "current_customers", "customer_tier_history", "incremental_daily_sales", "daily_sales"]
    assert all(row["row_count_before"] == row["row_count_after"] > 0 < row["files_removed"] for row in rows)


def test_only_disposable_databases_of_this_run_are_dropped(spark, scratch):
    for name in ("pr_12_sales", "pr_main", "retail_dev"):
        catalog.ensure_database(spark, name, f"{scratch}/{name}")
    catalog.publish_table(spark.range(3), "t", "pr_12_sales", f"{scratch}/pr_12_sales")
    for name, prefix in (("retail_dev", "pr_"), (" PR_MAIN", "pr_"), ("default", "pr_"), ("pr_other", "pr_"), ("retail_dev", " ")):
        with pytest.raises(ValueError):
            catalog.drop_disposable_database(spark, name, prefix, ["retail_dev", "Pr_Main"])
    assert spark.catalog.databaseExists("retail_dev") and spark.catalog.databaseExists("pr_main")
    catalog.drop_disposable_database(spark, " PR_12_sales ", "Pr_", ["retail_dev"])
    assert not spark.catalog.databaseExists("pr_12_sales")
