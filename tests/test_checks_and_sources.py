"""The fused check report against the generic checks one by one, and the CSV reader."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from merchlake import jobs
from merchlake.plans import checks
from merchlake.sources.raw import load_seed


def _generic_failures(models, ck) -> int:
    df = models[ck.table]
    if ck.kind == "not_null":
        return checks.check_not_null(df, ck.column).count()
    if ck.kind == "unique":
        return checks.check_unique(df, ck.column).count()
    if ck.kind == "relationships":
        return checks.check_relationships(df, ck.column, models[ck.parent],
                                          ck.parent_column).count()
    if ck.kind == "accepted_values":
        return checks.check_accepted_values(df, ck.column, ck.values).count()
    return checks.check_non_negative(df, ck.column).count()


def test_fused_report_equals_each_generic_check(spark, odd_folder):
    models = jobs.model_tables(spark, odd_folder)
    report = checks.check_report(models).collect()
    assert len(report) == len(checks.DECLARED_CHECKS) == 126
    for row, ck in zip(report, checks.DECLARED_CHECKS):
        assert (row["layer"], row["table_name"], row["column_name"], row["check_name"]) == \
            (ck.layer, ck.table, ck.column, ck.kind)
        assert row["failures"] == _generic_failures(models, ck), ck
        assert row["status"] == ("pass" if row["failures"] == 0 else "fail")
    assert any(r["status"] == "fail" for r in report)


def test_declarations_by_layer_and_kind():
    count = {}
    for ck in checks.DECLARED_CHECKS:
        count[(ck.layer, ck.kind)] = count.get((ck.layer, ck.kind), 0) + 1
    assert count == {
        ("raw", "not_null"): 32, ("raw", "unique"): 10, ("raw", "relationships"): 12,
        ("raw", "accepted_values"): 6,
        ("staging", "not_null"): 13, ("staging", "unique"): 9,
        ("staging", "relationships"): 10, ("staging", "accepted_values"): 4,
        ("staging", "non_negative"): 5,
        ("marts", "not_null"): 7, ("marts", "unique"): 4, ("marts", "relationships"): 4,
        ("marts", "accepted_values"): 1, ("marts", "non_negative"): 9,
    }


def test_load_seed_reads_text_and_types_ids(spark, scratch):
    path = os.path.join(scratch, "stores.csv")
    with open(path, "w") as f:
        # Made-up store rows for the test, one with an empty brand and a bad date.
        f.write("store_id,store_name,brand_id,store_type,city,province,country,opened_date\n")
        f.write("10,North Mall,1,physical,Halifax,NS,CA,2019-04-01\n")
        f.write("11,North Web,,online,Halifax,NS,CA,2019-02-30\n")
    df = load_seed(spark, "stores", path)
    assert dict(df.dtypes)["store_id"] == "bigint"
    rows = {r["store_id"]: r for r in df.collect()}
    assert rows[11]["brand_id"] is None and rows[11]["opened_date"] == "2019-02-30"
    staged = jobs.stage("stores", df)
    assert staged.filter(F.col("opened_date").isNull()).count() == 1


def test_load_seed_rejects_a_malformed_id(spark, scratch):
    path = os.path.join(scratch, "brands.csv")
    with open(path, "w") as f:
        f.write("brand_id,brand_code,brand_name\n1,NOR,Northline\nx1,SOL,Solstice\n")
    with pytest.raises((PySparkException, Exception)):
        load_seed(spark, "brands", path).collect()
