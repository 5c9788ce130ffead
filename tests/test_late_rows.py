"""Figures of past load dates and alerts of a stream, where rows come late and correct earlier ones."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanpanel.operators.as_known import figures_as_known
from loanpanel.operators.labels import actual_defaults
from loanpanel.operators.metrics import monthly_loan_count, monthly_loss, monthly_principal
from loanpanel.operators.staging import stage_performance
from loanpanel.operators.versions import latest_loan_months
from loanpanel.sources.snapshot import read_table
from loanpanel.streaming.archive_ingest import stream_table
from loanpanel.streaming.default_alerts import current_alerts, follow_batch, start_default_alerts
from tests.helpers import assert_same_rows


def test_figures_equal_replaying_the_loads(spark, odd_dir):
    # A few vintages, whose load dates are moved so that reloads and late rows mix.
    def table(name):
        raw = read_table(spark, odd_dir, name).where("year in (2019, 2023) and month_reporting > '202303'")
        day = F.pmod(F.xxhash64(*raw.columns), F.lit(3)).cast("int") + (2 if name.endswith("reload") else 0)
        return raw.withColumn("date", F.date_add(F.lit("2024-01-01"), day))

    old, new = table("performance"), table("performance_reload").where("year = 2023")
    expected = []
    for day in sorted(r[0] for r in old.select("date").union(new.select("date")).distinct().collect()):
        now = new.where(F.col("date") <= day)
        kept = old.where(F.col("date") <= day).join(now.select("year").distinct(), "year", "left_anti").select(*old.columns)
        staged = stage_performance(kept.union(now))
        both = monthly_loan_count(staged).join(monthly_principal(staged), "month_reporting").join(
            monthly_loss(staged), "month_reporting", "left")
        expected += [(day, *r) for r in both.collect()]
    found = figures_as_known(old, new)
    assert found.columns == ["known_on", "month_reporting", "total_loans", "total_current_upb", "total_monthly_loss"]
    assert len({r[0] for r in expected}) == 5
    assert_same_rows(found.collect(), expected)


def test_alerts_of_a_stream_equal_those_of_the_table(spark, odd_dir):
    perf = read_table(spark, odd_dir, "performance").where("year >= 2020")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Dealt by chance over three deliveries, some rows twice; the stream is stopped in between.
    parts = perf.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in [parts[2], parts[0], parts[1].union(parts[2])]:
        part.repartition(1).write.mode("append").parquet(f"{base}/many.parquet")
        start_default_alerts(stream_table(spark, base, "many"), f"{base}/alerts", f"{base}/checkpoint").awaitTermination()

    staged = stage_performance(perf)
    before = F.coalesce(F.lag("curr_default").over(Window.partitionBy("loan_num").orderBy("month_reporting")), F.lit(0))
    flags = actual_defaults(staged).withColumn("before", before).where("curr_default != before")
    kept = latest_loan_months(staged, ["current_delinquency_status"])
    expected = flags.join(kept, ["loan_num", "month_reporting"]).select(
        "loan_num", "month_reporting", F.when(F.col("curr_default") == 1, "default").otherwise("cured"),
        "current_delinquency_status", "current_actual_upb").collect()
    assert len(expected) > 20
    assert_same_rows(current_alerts(spark, f"{base}/alerts").collect(), expected)


def test_a_repeated_batch_sends_the_same_alerts_and_an_unchanged_loan_none(spark, small_dir):
    staged = stage_performance(read_table(spark, small_dir, "performance"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def follow(batch, number):
        follow_batch(spark, batch, number, f"{base}/alerts", f"{base}/histories")
        return current_alerts(spark, f"{base}/alerts").collect()

    follow(staged.where("month_reporting < '2021-01-01'"), 0)
    rest = staged.where("month_reporting >= '2021-01-01'")
    found = follow(rest, 1)
    assert found
    assert_same_rows(follow(rest, 1), found)
    assert_same_rows(follow(staged, 2), found)
    assert spark.read.parquet(f"{base}/alerts").where("revision = 2").count() == 0


def test_a_batch_of_the_stream_takes_many_small_files(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(10).repartition(5).write.parquet(f"{base}/many.parquet")
    sizes = []
    (stream_table(spark, base, "many", batch_bytes=1 << 30).writeStream.trigger(availableNow=True)
     .foreachBatch(lambda batch, _: sizes.append(batch.count())).start().awaitTermination())
    assert sizes == [10]
