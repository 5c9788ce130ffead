"""Alerts when a loan falls into default or comes out of it, while loan-months arrive.

Loan-months come late, repeated and in any order.  Each micro-batch adds the versions that it
brought to the loans' histories, kept as a table beside the stream's checkpoint, and compares the
months of the loans it touched anew.  When that changes a loan's alerts, the whole list is sent
again under a higher revision, so corrected and withdrawn alerts replace those given before.

Both tables only grow, and repeats in them change nothing: a batch that is repeated after a stop
adds the same versions and sends the same revision again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanpanel.operators.labels import LABEL_INPUTS, loan_window, with_current_default
from loanpanel.operators.staging import stage_performance
from loanpanel.operators.versions import latest_loan_months

ALERT_SCHEMA = ("loan_num string, revision bigint, month_reporting date, alert string, "
                "current_delinquency_status string, current_actual_upb double")
_ALERT = ["month_reporting", "alert", "current_delinquency_status", "current_actual_upb"]


def alert_lists(loan_months: DataFrame) -> DataFrame:
    """Each loan's alerts in month order, as ``alerts``; an empty list if it was never in default."""
    before = F.coalesce(F.lag("curr_default").over(loan_window()), F.lit(0))
    flags = with_current_default(loan_months).withColumns({
        "__turned": before != F.col("curr_default"),
        "alert": F.when(F.col("curr_default") == 1, "default").otherwise("cured")})
    return flags.groupBy("loan_num").agg(
        F.array_sort(F.collect_list(F.when(F.col("__turned"), F.struct(*_ALERT)))).alias("alerts"))


def _last_sent(sent: DataFrame) -> DataFrame:
    """The rows of each loan's last revision."""
    last = sent.groupBy("loan_num").agg(F.max("revision").alias("revision"))
    return sent.distinct().join(last, ["loan_num", "revision"], "left_semi")


def follow_batch(spark: SparkSession, batch: DataFrame, revision: int, target: str, histories: str) -> None:
    """Add a batch of staged loan-months to ``histories`` and the alerts that it changed to ``target``."""
    brought = latest_loan_months(batch, [*LABEL_INPUTS, "current_actual_upb"]).withColumn("revision", F.lit(revision))
    brought.write.mode("append").parquet(histories)
    known = spark.read.schema(brought.schema).parquet(histories)
    if revision:
        touched = known.where(F.col("revision") == revision).select("loan_num").distinct()
        known = known.join(touched, "loan_num", "left_semi")
    found = alert_lists(latest_loan_months(known.drop("revision")))
    if revision:
        sent = _last_sent(spark.read.schema(ALERT_SCHEMA).parquet(target).where(F.col("revision") < revision))
        given = sent.groupBy("loan_num").agg(F.array_sort(F.collect_list(
            F.when(F.col("month_reporting").isNotNull(), F.struct(*_ALERT)))).alias("given"))
        found = found.join(given, "loan_num", "left")
    else:
        found = found.withColumn("given", F.lit(None))
    changed = found.where(F.col("alerts") != F.coalesce("given", F.array().cast(found.schema["alerts"].dataType)))
    # A list without alerts is one row without a month, which replaces earlier ones.
    (changed.select("loan_num", F.lit(revision).cast("bigint").alias("revision"), F.explode_outer("alerts").alias("a"))
     .select("loan_num", "revision", "a.*").write.mode("append").parquet(target))


def start_default_alerts(performance: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Follow a stream of raw loan-months and add every change of a loan's alerts to ``target``."""
    spark = performance.sparkSession
    staged = stage_performance(performance).where("month_reporting is not null")
    writer = staged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: follow_batch(spark, batch, number, target, f"{checkpoint}/histories"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that stand now: each loan's last revision."""
    sent = _last_sent(spark.read.schema(ALERT_SCHEMA).parquet(target))
    return sent.where("month_reporting is not null").drop("revision")
