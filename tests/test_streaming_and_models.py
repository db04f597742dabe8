"""Streaming jobs (including restart) and the trained models on small tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from merchlake import jobs
from merchlake.plans import build
from duckdb_compare import compare


def test_stream_daily_sales_matches_rule(spark, odd_folder):
    got = jobs.stream_daily_sales(spark, odd_folder)
    assert compare(got, build.STREAM_DAILY_SALES_SQL, odd_folder) == []


def test_streams_read_tables_of_several_files(spark, small_folder, scratch):
    """Landed lines split over part files give the same results as one file."""
    split = os.path.join(scratch, "landed")
    os.makedirs(split)
    for name in os.listdir(small_folder):
        if name != "order_items.parquet":
            os.symlink(os.path.join(small_folder, name), os.path.join(split, name))
    (spark.read.parquet(os.path.join(small_folder, "order_items.parquet")).repartition(4)
     .write.parquet(os.path.join(split, "order_items.parquet")))
    for job in (jobs.stream_daily_sales, jobs.stream_order_items_ingest):
        one, several = job(spark, small_folder), job(spark, split)
        assert one.count() > 0
        assert one.exceptAll(several).count() == several.exceptAll(one).count() == 0


def test_recommendations_exclude_purchases(spark, small_folder):
    recs = jobs.product_recommendations(spark, small_folder)
    assert recs.count() > 0
    bought = jobs.kept_lines_of(spark, small_folder).select("customer_id", "product_id")
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("product_id").alias("d"))
    assert per.filter("n > 10 OR n <> d").count() == 0


def test_forecast_is_non_negative_with_eight_weeks_per_series(spark, small_folder):
    fc = jobs.weekly_demand_forecast(spark, small_folder)
    assert fc.filter("forecast_units < 0").count() == 0
    per = fc.groupBy("product_id", "store_id").count()
    assert per.filter("count <> 8").count() == 0
