"""The five monthly portfolio metrics and views built on them.

Each metric is one row per reporting month.  Aggregations run with partial
(map-side) aggregation, so a month that holds a large share of the panel is
summed on the map side before any shuffle, and the shuffled data is one row
per month and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.operators.interest import (
    interest_from_loan_months,
    paid_interest,
)
from loanpanel.operators.labels import LABEL_INPUTS, label_defaults, latest_month
from loanpanel.operators.scoring import (
    LOAN_ATTRIBUTES,
    score_from_loan_months,
    score_loan_months,
)
from loanpanel.operators.versions import latest_loan_months, latest_loans

MONTH = "month_reporting"

# Loan attributes that the dashboard breaks the portfolio down by.
SEGMENT_DIMENSIONS = ["property_state", "property_type", "occupancy_status", "loan_purpose", "channel",
                      "first_time_home_buyer_flag"]

# Metric tables: name, value columns.
METRIC_TABLES = {
    "m_principal": ["total_current_upb"],
    "m_loans_number": ["total_loans"],
    "m_loss": ["total_monthly_loss"],
    "m_interest": ["total_monthly_interest"],
    "m_portfolio_risk": ["current_default_rate", "ever_bad_one_year_default_rate",
                         "predicted_ever_bad_one_year_default_rate"],
}


def total_principal() -> Column:
    """The sum of balances, exact and so the same however the rows are split over tasks."""
    return F.sum(F.col("current_actual_upb").cast("decimal(28,8)")).cast("double")


def monthly_principal(staged_performance: DataFrame) -> DataFrame:
    """Outstanding principal per month, defaulted and closing rows included."""
    lm = latest_loan_months(staged_performance, ["current_actual_upb"])
    return lm.groupBy(MONTH).agg(total_principal().alias("total_current_upb"))


def monthly_loan_count(staged_performance: DataFrame) -> DataFrame:
    """Exact number of distinct loans reported per month.

    Repeated loan-months do not matter to a distinct count, so no version
    pick is needed; Spark plans this as a distinct on (month, loan) followed
    by a count, both with partial aggregation.
    """
    return (staged_performance.groupBy(MONTH)
            .agg(F.count_distinct("loan_num").alias("total_loans")))


def approx_monthly_loan_count(staged_performance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loans per month.

    A fixed-size sketch per month and map task, so the cost does not grow
    with the number of loans; repeated rows never inflate it.
    """
    return (staged_performance.groupBy(MONTH)
            .agg(F.approx_count_distinct("loan_num", rsd).cast("double").alias("approx_loans")))


def realized_losses(loan_months: DataFrame) -> DataFrame:
    """Loan-months that carry a recorded loss."""
    return loan_months.where(F.col("actual_loss").isNotNull())


def monthly_loss(staged_performance: DataFrame) -> DataFrame:
    """Realized loss per month; months without any recorded loss are absent."""
    lm = latest_loan_months(staged_performance, ["actual_loss"])
    return (realized_losses(lm)
            .groupBy(MONTH).agg(F.sum("actual_loss").alias("total_monthly_loss")))


def monthly_interest_paid(staged_performance: DataFrame) -> DataFrame:
    """Interest collected per month, in month order."""
    pi = paid_interest(staged_performance)
    return (pi.groupBy(MONTH).agg(F.sum("paid_interest").alias("total_monthly_interest"))
            .orderBy(MONTH))


def portfolio_risk(staged_performance: DataFrame, staged_origination: DataFrame,
                   population: str = "scored") -> DataFrame:
    """Monthly mean current default, one-year default and predicted default.

    ``population="scored"`` averages over scored loan-months only, so the
    current default rate is 0 by construction and months before scoring
    starts are absent.  ``population="all"`` averages the current rate over
    every loan-month and keeps the other two rates on scored rows (NULL in
    months without any).
    """
    scored = score_loan_months(staged_performance, staged_origination)
    return risk_rates(scored.where("scored") if population == "scored" else scored, population)


def risk_rates(s: DataFrame, population: str = "scored") -> DataFrame:
    """The three monthly rates from scored loan-months (see :func:`portfolio_risk`).

    Scored rows are picked while averaging.  A filter would reach down to the
    version pick, which could then not be shared with the other metrics.
    """
    if population not in ("scored", "all"):
        raise ValueError("population must be 'scored' or 'all'")

    def rate(value: str) -> Column:
        return F.avg(F.when(F.col("scored"), F.col(value)))

    rates = s.groupBy(MONTH).agg(
        (rate("curr_default") if population == "scored" else F.avg("curr_default"))
        .alias("current_default_rate"),
        rate("ever_bad_one_year_default").alias("ever_bad_one_year_default_rate"),
        rate("prediction").alias("predicted_ever_bad_one_year_default_rate"),
        F.count_if("scored").alias("n_scored"))
    return (rates.where("n_scored > 0") if population == "scored" else rates).drop("n_scored")


def monthly_segment_metrics(staged_performance: DataFrame, staged_origination: DataFrame) -> DataFrame:
    """Loans, principal and default rates per month, dimension and segment.

    Loans without an origination row, or without a value, form the segment NULL
    of each dimension.  A loan-month becomes one entry per dimension, and the
    entries are summed before the shuffle.
    """
    lm = latest_loan_months(staged_performance, [*LABEL_INPUTS, "current_actual_upb"])
    loans = latest_loans(staged_origination, SEGMENT_DIMENSIONS).select("loan_num", *SEGMENT_DIMENSIONS)
    entries = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment"))
                                  for d in SEGMENT_DIMENSIONS]))
    return (label_defaults(lm, latest_month(staged_performance)).join(loans, "loan_num", "left")
            .select(MONTH, "current_actual_upb", "curr_default", "ever_bad_one_year_default",
                    entries.alias("e"))
            .groupBy(MONTH, "e.dimension", "e.segment")
            .agg(F.count(F.lit(1)).alias("loans"), total_principal().alias("total_current_upb"),
                 F.avg("curr_default").alias("current_default_rate"),
                 F.avg("ever_bad_one_year_default").alias("ever_bad_one_year_default_rate")))


def metrics_of(loan_months: DataFrame, scored: DataFrame) -> dict[str, DataFrame]:
    """The five metric tables by name, from one row per loan-month and its scores."""
    paid = interest_from_loan_months(loan_months)
    return {
        "m_principal": loan_months.groupBy(MONTH).agg(total_principal().alias("total_current_upb")),
        "m_loans_number": loan_months.groupBy(MONTH).agg(F.count("loan_num").alias("total_loans")),
        "m_loss": realized_losses(loan_months).groupBy(MONTH).agg(
            F.sum("actual_loss").alias("total_monthly_loss")),
        "m_interest": paid.groupBy(MONTH).agg(F.sum("paid_interest").alias("total_monthly_interest")),
        "m_portfolio_risk": risk_rates(scored),
    }


def metric_tables(staged_performance: DataFrame, staged_origination: DataFrame) -> dict[str, DataFrame]:
    """The five metric tables straight from the staged tables.

    All five read one version pick of the panel (every column kept), so a
    plan that computes several of them shuffles the panel once for it and
    reuses that exchange.
    """
    lm = latest_loan_months(staged_performance)
    return metrics_of(lm, score_from_loan_months(lm, latest_month(staged_performance),
                                                 latest_loans(staged_origination, LOAN_ATTRIBUTES)))


def metrics_long(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack metric tables into ``(metric, month_reporting, value double)``.

    Each table is read once: its value columns become rows with ``explode``.
    """
    parts = []
    for name, cols in METRIC_TABLES.items():
        entries = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                            for c in cols])
        parts.append(tables[name].select(F.col(MONTH), F.explode(entries).alias("e"))
                     .select("e.metric", MONTH, "e.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def portfolio_summary(long: DataFrame) -> DataFrame:
    """One row per month with every metric side by side; NULL where absent.

    A single grouping of the long form: at most one row per metric and
    month, so the pivot holds a handful of values per month.
    """
    cols = [c for cs in METRIC_TABLES.values() for c in cs]
    aggs = []
    for c in cols:
        v = F.max(F.when(F.col("metric") == c, F.col("value")))
        aggs.append((v.cast("bigint") if c == "total_loans" else v).alias(c))
    return long.groupBy(MONTH).agg(*aggs).select(
        MONTH, "total_current_upb", "total_loans", "total_monthly_interest",
        "total_monthly_loss", "current_default_rate", "ever_bad_one_year_default_rate",
        "predicted_ever_bad_one_year_default_rate")
