"""Partition replacement on warehouse tables: idempotent, scoped, audited."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from loanpanel.plans.publish import audit_and_publish
from loanpanel.sources.snapshot import read_table
from loanpanel.sources.tables import Warehouse


def counts(wh, name):
    return {(r["year"], r["quarter"]): r["rows"] for r in wh.quarter_counts(name).collect()}


@pytest.fixture()
def perf_wh(spark, small_dir):
    wh = Warehouse(spark)
    wh.load_snapshot("performance", "performance", read_table(spark, small_dir, "performance"))
    return wh


def test_snapshot_round_trip(spark, small_dir, perf_wh):
    raw = read_table(spark, small_dir, "performance")
    back = perf_wh.read("performance", "performance")
    assert back.columns == raw.columns
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_snapshot_gives_each_quarter_one_file(spark, small_dir):
    wh = Warehouse(spark)
    rows = read_table(spark, small_dir, "performance").repartition(12)
    wh.load_snapshot("performance", "performance", rows)
    files = wh.spark.table(wh.qualified("performance")).inputFiles()
    assert len(files) == rows.select("year", "quarter").distinct().count()


def test_reload_quarter_is_idempotent_and_scoped(spark, small_dir, perf_wh):
    before = counts(perf_wh, "performance")
    reload = read_table(spark, small_dir, "performance_reload")
    want = reload.where("year = 2024 AND quarter = 1").count()
    for _ in range(2):
        perf_wh.replace_quarter("performance", reload, 2024, 1)
        after = counts(perf_wh, "performance")
        assert after.get((2024, 1), 0) == want
        assert {k: v for k, v in after.items() if k != (2024, 1)} == \
            {k: v for k, v in before.items() if k != (2024, 1)}


def test_clear_years_twice(perf_wh):
    before = counts(perf_wh, "performance")
    for _ in range(2):
        perf_wh.clear_years("performance", [2015, 2016, 1990])
        after = counts(perf_wh, "performance")
        assert after == {k: v for k, v in before.items() if k[0] not in (2015, 2016)}


def test_replace_years_drops_stale_quarters(spark, perf_wh):
    rows = perf_wh.read("performance", "performance").where("year = 2023 AND quarter = 1")
    snapshot = perf_wh.materialize("only_2023q1", rows)
    perf_wh.replace_years("performance", snapshot, [2023])
    after = counts(perf_wh, "performance")
    assert [k for k in after if k[0] == 2023] == [(2023, 1)]


def test_replace_respects_static_mode_under_dynamic_session(spark, perf_wh):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        perf_wh.clear_years("performance", [2017])
        assert all(k[0] != 2017 for k in counts(perf_wh, "performance"))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_clean_audit_publishes_years(spark, small_dir):
    wh = Warehouse(spark)
    orig = read_table(spark, small_dir, "origination")
    perf = read_table(spark, small_dir, "performance")
    for name, df, kind in (("origination", orig, "origination"), ("performance", perf, "performance")):
        wh.load_snapshot(name, kind, df)
    # The reload is the published 2023 rows plus one made-up extra loan-month.
    extra = perf.where("year = 2023").limit(1).withColumn("month_reporting", F.lit("209912"))
    wh.load_snapshot("audit_origination", "origination", orig.where("year = 2023"))
    wh.load_snapshot("audit_performance", "performance",
                     perf.where("year = 2023").unionByName(extra))
    before = counts(wh, "performance")
    assert audit_and_publish(wh, "origination", "performance", "audit_origination",
                             "audit_performance") == []
    after = counts(wh, "performance")
    assert sum(v for k, v in after.items() if k[0] == 2023) == \
        sum(v for k, v in before.items() if k[0] == 2023) + 1
    assert {k: v for k, v in after.items() if k[0] != 2023} == \
        {k: v for k, v in before.items() if k[0] != 2023}
