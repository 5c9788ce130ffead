"""Made-up broken deliveries and values: each has a defined result and stops no job."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from loanpanel.functions.codes import delinquency_bucket
from loanpanel.operators.labels import label_defaults
from loanpanel.operators.metrics import monthly_principal
from loanpanel.streaming.archive_ingest import stream_table


def test_delinquency_buckets_of_long_and_odd_statuses(spark):
    statuses = ["9" * 39, "1\n", "001", "00", "RA", " 1"]
    got = spark.createDataFrame([(s,) for s in statuses], "s string").select(delinquency_bucket("s"))
    assert [r[0] for r in got.collect()] == ["90+", "unknown", "30", "current", "reo", "unknown"]


def test_label_cut_off_is_the_same_day_a_year_before(spark):
    months = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    df = spark.createDataFrame([("A", m, "0", None) for m in months],
                               "loan_num string, month_reporting date, current_delinquency_status string, "
                               "zero_balance_code string")
    got = label_defaults(df, F.lit(dt.date(2025, 2, 28))).orderBy("month_reporting").collect()
    assert [r["ever_bad_one_year_default"] for r in got] == [0, None, None]


def test_stream_reads_a_table_of_several_files(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(10).repartition(3).write.parquet(f"{base}/many.parquet")
    query = (stream_table(spark, base, "many").writeStream.format("memory").queryName("many_files")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("many_files").count() == 10


def test_principal_does_not_depend_on_the_split(spark):
    df = spark.range(5000).select(
        F.col("id").cast("string").alias("loan_num"), F.lit(dt.date(2024, 1, 31)).alias("month_reporting"),
        (F.col("id") * 0.1 + 1e6 / 3).alias("current_actual_upb"))
    whole = {monthly_principal(df.repartition(n)).first()["total_current_upb"] for n in (1, 3, 8)}
    assert len(whole) == 1
