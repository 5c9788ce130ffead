"""Portfolio analytics beyond the five metrics.

Roll rates, loan outcomes, loss severity, servicer delinquency, scorecard
calibration, unpaid interest, scheduled payments and load diagnostics.  All
of them are grouped aggregations or per-loan windows over the staged
tables; grouping keys that can be hot (a month, a catch-all servicer name,
a vintage) are summed with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.codes import (
    DEFAULT_ZERO_BALANCE_CODES,
    PAID_OFF_CODE,
    delinquency_bucket,
    is_default,
    is_whole_number,
)
from loanpanel.functions.finance import monthly_payment
from loanpanel.operators.interest import MONEY, MONEY_TOTAL
from loanpanel.operators.labels import loan_window
from loanpanel.operators.versions import latest_loan_months, latest_loans

MONTH = "month_reporting"

# Lower bounds of the predicted-probability bands; the last band is [0.2, 1].
CALIBRATION_BOUNDS = [0.0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2]


def interest_shortfall(paid: DataFrame) -> DataFrame:
    """Per loan: interest due, interest collected and the difference, 0 if all was paid."""
    totals = paid.groupBy("loan_num").agg(*[
        F.sum(F.col(c).try_cast(MONEY)).cast(MONEY_TOTAL).alias(name)
        for c, name in (("interest_due", "due"), ("paid_interest", "paid"))])
    return totals.select("loan_num", F.col("due").cast("double").alias("total_due"),
                         F.col("paid").cast("double").alias("total_paid"),
                         (F.col("due") - F.col("paid")).cast("double").alias("shortfall"))


def scorecard_calibration(scored: DataFrame, bounds: list[float] = CALIBRATION_BOUNDS) -> DataFrame:
    """Predicted against observed one-year default rate per probability band.

    ``scored`` is the output of ``score_loan_months``: rows that were scored
    and have an uncensored label are banded by prediction.
    """
    rows = scored.where(F.col("scored") & F.col("ever_bad_one_year_default").isNotNull())
    p = F.col("prediction")
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for i, b in enumerate(bounds):
        nxt = bounds[i + 1] if i + 1 < len(bounds) else 1.0
        lower = F.when(p >= b, F.lit(float(b))).otherwise(lower)
        upper = F.when(p >= b, F.lit(float(nxt))).otherwise(upper)
    return (rows.withColumns({"band_lower": lower, "band_upper": upper})
            .where(F.col("band_lower").isNotNull() & (p <= 1.0))
            .groupBy("band_lower", "band_upper")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("prediction").alias("mean_prediction"),
                 F.avg("ever_bad_one_year_default").cast("double").alias("observed_rate")))


def delinquency_transitions(staged_performance: DataFrame) -> DataFrame:
    """Monthly roll-rate counts between consecutive reports of each loan."""
    lm = latest_loan_months(staged_performance, ["current_delinquency_status"])
    bucket = delinquency_bucket("current_delinquency_status")
    w = loan_window()
    pairs = (lm.withColumn("to_bucket", bucket)
             .withColumn("from_bucket", F.lag("to_bucket").over(w))
             .where(F.col("from_bucket").isNotNull()))
    return pairs.groupBy(MONTH, "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))


def loan_outcomes(staged_performance: DataFrame) -> DataFrame:
    """Per loan: last reported month and state (active, paid off, defaulted, other)."""
    lm = latest_loan_months(staged_performance, ["current_delinquency_status", "zero_balance_code"])
    last = (lm.groupBy("loan_num")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(F.struct(MONTH, "current_delinquency_status", "zero_balance_code"))
                 .alias("last")))
    code = F.col("last.zero_balance_code")
    outcome = (F.when(code.isNull(), F.lit("active"))
               .when(code.isin(DEFAULT_ZERO_BALANCE_CODES), F.lit("defaulted"))
               .when(code == PAID_OFF_CODE, F.lit("paid_off"))
               .otherwise(F.lit("other")))
    return last.select("loan_num", F.col(f"last.{MONTH}").alias("last_month"), "rows",
                       F.col("last.current_delinquency_status").alias("last_status"),
                       code.alias("zero_balance_code"), outcome.alias("outcome"))


def loss_severity_by_vintage(staged_performance: DataFrame) -> DataFrame:
    """Per vintage year: realized losses against principal removed on disposal."""
    lm = latest_loan_months(staged_performance, ["actual_loss", "zero_bal_removal_upb", "year"])
    out = (lm.where(F.col("actual_loss").isNotNull())
           .groupBy("year")
           .agg(F.count(F.lit(1)).alias("loss_rows"),
                F.sum("actual_loss").alias("total_loss"),
                F.sum("zero_bal_removal_upb").alias("removal_upb")))
    return out.withColumn(
        "severity", F.when(F.col("removal_upb") != 0, -F.col("total_loss") / F.col("removal_upb")))


def vintage_default_summary(staged_performance: DataFrame) -> DataFrame:
    """Per vintage quarter: loans reported, loans ever in default and their share.

    A loan counts once per vintage quarter it was delivered in; it is "ever
    in default" when any of its kept loan-months is in default.
    """
    lm = latest_loan_months(staged_performance, ["current_delinquency_status",
                                                 "zero_balance_code", "year", "quarter"])
    per_loan = (lm.groupBy("year", "quarter", "loan_num")
                .agg(F.max(is_default("current_delinquency_status", "zero_balance_code"))
                     .alias("ever_default")))
    return (per_loan.groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("ever_default").cast("bigint").alias("defaulted_loans"))
            .withColumn("default_rate", F.col("defaulted_loans") / F.col("loans")))


def normalized_name(c: str) -> Column:
    """Lower-cased by Unicode rules, trimmed, inner white-space runs as one space."""
    lowered = F.lower(F.col(c))
    trimmed = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def servicer_delinquency(staged_performance: DataFrame, staged_origination: DataFrame) -> DataFrame:
    """Monthly share of each servicer's loans 60+ days past due or in REO.

    One row per loan-month after the version pick and one servicer per loan,
    so counting rows counts distinct loans.  The catch-all servicer that holds
    a large share of loans is summed map-side before the shuffle.
    """
    lm = latest_loan_months(staged_performance, ["current_delinquency_status"])
    loans = latest_loans(staged_origination, ["servicer_name"])
    status = F.col("current_delinquency_status")
    bad = (is_whole_number(status) & ~status.rlike(r"\A0*[01]?\z")) | (status == "RA")
    joined = lm.join(loans.select("loan_num", normalized_name("servicer_name").alias("servicer")),
                     "loan_num")
    return (joined.groupBy("servicer", MONTH)
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count(F.when(bad, F.lit(1))).alias("delinquent_loans"))
            .withColumn("rate", F.col("delinquent_loans") / F.col("loans")))


def monthly_prepayment_rate(staged_performance: DataFrame) -> DataFrame:
    """Voluntary prepayment speed per reporting month.

    For each loan-month with a previous report, the previous balance is the
    loan's outstanding principal going into the month.  A loan paid off in
    full (zero-balance code '01') prepays that whole balance.  The single
    monthly mortality is prepaid principal over the previous balances of all
    loans reported in the month; CPR annualizes it as ``1 - (1 - SMM)^12``.
    One per-loan window and one partially aggregated grouping by month.
    """
    lm = latest_loan_months(staged_performance, ["current_actual_upb", "zero_balance_code"])
    prior = F.lag("current_actual_upb").over(loan_window())
    rows = lm.withColumn("prior_upb", prior).where(F.col("prior_upb").isNotNull())
    paid_off = F.col("zero_balance_code") == PAID_OFF_CODE
    out = rows.groupBy(MONTH).agg(
        F.sum(F.when(paid_off, F.col("prior_upb")).otherwise(F.lit(0.0))).alias("prepaid_upb"),
        F.sum("prior_upb").alias("prior_upb"))
    smm = F.when(F.col("prior_upb") > 0, F.col("prepaid_upb") / F.col("prior_upb"))
    return out.withColumn("smm", smm).withColumn(
        "cpr", F.lit(1.0) - F.pow(F.lit(1.0) - F.col("smm"), F.lit(12.0)))


def vintage_status_mix(staged_performance: DataFrame) -> DataFrame:
    """Per vintage quarter and loan age: loans in each state and their share.

    A loan-month's state is 'paid_off' for zero-balance code '01',
    'defaulted' for a default code, else its delinquency bucket (current, 30,
    60, 90+, reo, unknown).  ``loan_age`` is the reported age in months.
    The share is of the loans that vintage reports at that age.  The
    grouping is small (vintage by age by state) and summed map-side; the
    share takes a window over it, partitioned by vintage and age.
    """
    lm = latest_loan_months(staged_performance, ["current_delinquency_status", "loan_age",
                                                 "zero_balance_code", "year", "quarter"])
    code = F.col("zero_balance_code")
    state = (F.when(code == PAID_OFF_CODE, F.lit("paid_off"))
             .when(code.isin(DEFAULT_ZERO_BALANCE_CODES), F.lit("defaulted"))
             .otherwise(delinquency_bucket("current_delinquency_status")))
    counts = (lm.select("year", "quarter", F.col("loan_age").cast("int").alias("loan_age"),
                        state.alias("state"))
              .groupBy("year", "quarter", "loan_age", "state")
              .agg(F.count(F.lit(1)).alias("loans")))
    cohort = Window.partitionBy("year", "quarter", "loan_age")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(cohort))


def scheduled_payments(staged_origination: DataFrame) -> DataFrame:
    """Each loan's level monthly principal-and-interest payment."""
    loans = latest_loans(staged_origination, ["upb", "int_rate", "loan_term"])
    return loans.select("loan_num",
                        monthly_payment("upb", "int_rate", "loan_term").alias("monthly_payment"))


def orphan_performance_loans(raw_performance: DataFrame, raw_origination: DataFrame) -> DataFrame:
    """Loans with performance rows but no origination row.

    Performance is first reduced to one row per loan and origination to its
    distinct loan numbers, both with partial aggregation, so the anti-join
    shuffles one row per loan on each side, not the panel or its copies.
    """
    per_loan = (raw_performance.groupBy("loan_num")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.min(MONTH).alias("first_month"),
                     F.max(MONTH).alias("last_month")))
    return per_loan.join(raw_origination.select("loan_num").distinct(), "loan_num", "left_anti")


def loan_month_duplicates(raw_performance: DataFrame) -> DataFrame:
    """Loan-month keys occurring more than once, with the number of distinct versions.

    Versions ignore the load ``date`` and compare NULLs as equal.  A count over
    the two key columns finds the repeated keys; only their rows are compared in
    full, copies collapsing on the map side.
    """
    keys = ["loan_num", MONTH]
    repeated = (raw_performance.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(F.col(keys[0]).alias("k0"), F.col(keys[1]).alias("k1")))
    same_key = F.col(keys[0]).eqNullSafe(F.col("k0")) & F.col(keys[1]).eqNullSafe(F.col("k1"))
    rest = [c for c in raw_performance.columns if c not in keys and c != "date"]
    per_version = (raw_performance.join(repeated, same_key, "left_semi")
                   .groupBy(*keys, *rest).agg(F.count(F.lit(1)).alias("n")))
    return per_version.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))

