"""Export to a serving store keeps names and order; a rerun overwrites in full."""

from __future__ import annotations

import tempfile

from loanpanel.sources.export import export_metrics
from loanpanel.sources.tables import Warehouse


def test_csv_export_round_trip_and_overwrite(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = spark.createDataFrame([(1, 2.5, "x"), (2, None, "y")], "month int, value double, note string")
    b = spark.createDataFrame([(3, "z")], "k int, label string")
    got = {r["table_name"]: (r["rows"], r["column_names"])
           for r in export_metrics(spark, {"m_a": a, "m_b": b}, target, fmt="csv").collect()}
    assert got == {"m_a": (2, "month,value,note"), "m_b": (1, "k,label")}
    again = export_metrics(spark, {"m_a": a.limit(1)}, target, fmt="csv").collect()
    assert [(r["table_name"], r["rows"]) for r in again] == [("m_a", 1)]


def test_parquet_export_and_view_materialize(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = spark.createDataFrame([(1, 2.5)], "month int, value double")
    got = export_metrics(spark, {"m_a": a}, target).collect()
    assert [(r["table_name"], r["rows"], r["column_names"]) for r in got] == [("m_a", 1, "month,value")]
    wh = Warehouse(spark)
    view = wh.materialize("loanpanel_test_view", a, as_view=True)
    assert view.collect() == a.collect()
    table = wh.materialize("written", a)
    assert table.collect() == a.collect()
