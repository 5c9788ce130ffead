"""Episodes in the life of a loan: spells of missed payments, and the time until default.

Both reduce each loan's months to a few rows with one window or grouping by loan, whose size is
bounded by the months that a loan reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.codes import delinquency_bucket, is_default, is_whole_number
from loanpanel.operators.forecast import closing_outcome
from loanpanel.operators.labels import LABEL_INPUTS, loan_window
from loanpanel.operators.versions import latest_loan_months

MONTH = "month_reporting"
#: Buckets of a delinquent loan-month, mildest first.
SEVERITY = ["30", "60", "90+", "reo"]


def delinquency_spells(staged_performance: DataFrame) -> DataFrame:
    """One row per spell: consecutive reports of a loan with payments missed.

    An unreadable status counts as the last readable one, or as current.  ``outcome`` is how the
    loan closed right after or within the spell, else 'cured' or, if it goes on, 'open'.
    """
    w = loan_window()
    status = F.col("current_delinquency_status")
    readable = F.when((status == "RA") | is_whole_number(status), status)
    known = F.coalesce(F.last(readable, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit("0"))
    depth = F.array_position(F.array(*map(F.lit, SEVERITY)), F.col("bucket"))  # 0: not delinquent
    rows = (latest_loan_months(staged_performance, LABEL_INPUTS)
            .select("loan_num", MONTH, "zero_balance_code", delinquency_bucket(known).alias("bucket"),
                    F.lead(F.struct("zero_balance_code")).over(w).alias("next"))
            .withColumn("depth", depth)
            # Reports without missed payments part the spells, so their running count names each.
            .withColumn("spell", F.count_if(F.col("depth") == 0).over(w)))
    code = F.when(F.col("end.next").isNotNull(), F.col("end.next.zero_balance_code")).otherwise(F.col("end.code"))
    going_on = F.when(F.col("end.next").isNotNull(), F.lit("cured")).otherwise(F.lit("open"))
    return (rows.where("depth > 0").groupBy("loan_num", "spell")
            .agg(F.min(MONTH).alias("start_month"), F.max(MONTH).alias("end_month"), F.count("*").alias("months"),
                 F.max("depth").alias("worst"),
                 F.max_by(F.struct(F.col("zero_balance_code").alias("code"), "next"), MONTH).alias("end"))
            .select("loan_num", "start_month", "end_month", "months",
                    F.element_at(F.array(*map(F.lit, SEVERITY)), F.col("worst").cast("int")).alias("worst"),
                    F.coalesce(closing_outcome(code), going_on).alias("outcome")))


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def time_to_default(staged_performance: DataFrame) -> DataFrame:
    """Per vintage quarter and age in months: the share of loans that have defaulted by then.

    Loans that are paid off or closed otherwise compete with default, and loans still running are
    followed only as long as they report: the Aalen-Johansen estimate, from counts at risk.
    """
    lm = latest_loan_months(staged_performance, [*LABEL_INPUTS, "year", "quarter"])
    bad = is_default("current_delinquency_status", "zero_balance_code") == 1
    ends = F.when(bad | F.col("zero_balance_code").isNotNull(), F.struct(MONTH, bad.alias("bad")))
    loans = lm.groupBy("loan_num").agg(
        F.min_by(F.struct("year", "quarter"), MONTH).alias("vintage"), F.min(MONTH).alias("first"),
        F.max(MONTH).alias("last"), F.min(ends).alias("end"))
    age = _months(F.coalesce(F.col("end")[MONTH], F.col("last"))) - _months(F.col("first"))
    followed = (loans.groupBy("vintage.year", "vintage.quarter", age.alias("age"))
                .agg(F.count("*").alias("loans"), F.count_if(F.col("end.bad")).alias("defaults"),
                     F.count_if(~F.col("end.bad")).alias("exits")))
    # From here on a vintage has one row per month of its age.
    vintage = ["year", "quarter"]
    ages = (followed.groupBy(*vintage).agg(F.max("age").alias("oldest"))
            .select(*vintage, F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("age")))
    w = Window.partitionBy(*vintage).orderBy("age")
    filled = ages.join(followed, [*vintage, "age"], "left").na.fill(0, ["loans", "defaults", "exits"])
    at_risk = filled.withColumn("at_risk", F.sum("loans").over(w.rowsBetween(0, Window.unboundedFollowing)))
    stayed = 1 - (F.col("defaults") + F.col("exits")) / F.col("at_risk")
    before = F.coalesce(F.product(stayed).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    return (at_risk.withColumn("defaulted", F.col("defaults") / F.col("at_risk") * before)
            .select(*vintage, "age", "at_risk", "defaults", "exits",
                    F.sum("defaulted").over(w.rowsBetween(Window.unboundedPreceding, 0))
                    .alias("cumulative_default_rate")))
