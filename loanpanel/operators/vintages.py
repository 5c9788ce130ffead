"""Losses by vintage: those that have come, month by month, and those to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.operators.analytics import loss_severity_by_vintage
from loanpanel.operators.labels import latest_month
from loanpanel.operators.scoring import LOAN_ATTRIBUTES, LOAN_MONTH_INPUTS, score_from_loan_months
from loanpanel.operators.versions import latest_loan_months, latest_loans

MONTH = "month_reporting"


def exact_total(value: str) -> Column:
    """The sum of an amount, NULL counting as 0, the same however the rows are split."""
    return F.sum(F.coalesce(F.col(value).cast("decimal(28,8)"), F.lit(0)))


def vintage_loss_curves(staged_performance: DataFrame, staged_origination: DataFrame) -> DataFrame:
    """Per vintage quarter and month: the balance outstanding and the losses so far.

    The vintage is that of the loan's origination row.  The panel is summed to
    one row per vintage and month before the running total.
    """
    loans = latest_loans(staged_origination, ["upb", "year", "quarter"]).select(
        "loan_num", "upb", "year", "quarter")
    original = loans.groupBy("year", "quarter").agg(
        F.sum(F.coalesce("upb", F.lit(0))).cast("bigint").alias("original_upb"))
    lm = latest_loan_months(staged_performance, ["current_actual_upb", "actual_loss"]).select(
        "loan_num", MONTH, "current_actual_upb", "actual_loss")
    monthly = (lm.join(loans.drop("upb"), "loan_num").groupBy("year", "quarter", MONTH)
               .agg(exact_total("current_actual_upb").cast("double").alias("current_upb"),
                    exact_total("actual_loss").alias("loss")))
    so_far = Window.partitionBy("year", "quarter").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    curves = monthly.withColumn("cumulative_loss", F.sum("loss").over(so_far).cast("double"))
    base = F.when(F.col("original_upb") != 0, F.col("original_upb"))
    return curves.join(original, ["year", "quarter"]).select(
        "year", "quarter", MONTH, "original_upb", "current_upb", "cumulative_loss",
        (F.col("current_upb") / base).alias("pool_factor"),
        ((F.lit(0.0) - F.col("cumulative_loss")) / base).alias("loss_rate"))


def expected_credit_loss(staged_performance: DataFrame, staged_origination: DataFrame) -> DataFrame:
    """Per vintage year: the loss to expect within a year on loans performing in the latest month.

    Each loan's default probability times its balance times the severity seen
    so far, which is one figure for the whole portfolio.
    """
    removed = F.sum("removal_upb")
    severity = (loss_severity_by_vintage(staged_performance)
                .agg(F.when(removed != 0, -F.sum("total_loss") / removed).alias("severity")).scalar())
    latest = latest_month(staged_performance)
    lm = latest_loan_months(staged_performance, [*LOAN_MONTH_INPUTS, "year"])
    scored = score_from_loan_months(lm, latest, latest_loans(staged_origination, LOAN_ATTRIBUTES))
    balance = F.coalesce("current_actual_upb", F.lit(0.0))
    return (scored.where(F.col("scored") & (F.col(MONTH) == latest)).groupBy("year")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum(balance).alias("exposure"),
                 F.sum(F.col("prediction") * balance).alias("at_risk"))
            .withColumn("severity", severity)
            .select("year", "loans", "exposure", "severity",
                    (F.col("severity") * F.col("at_risk")).alias("expected_loss")))
