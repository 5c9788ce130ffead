"""Read-only reports over a snapshot directory of the published tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame; nothing runs until the caller
acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanpanel.operators import (
    analytics,
    forecast,
    histories,
    labels,
    metrics,
    monitoring,
    release_review,
    scoring,
    staging,
    vintages,
)
from loanpanel.operators.as_known import figures_as_known
from loanpanel.operators.drift import COMPARED, release_drift
from loanpanel.operators.interest import paid_interest
from loanpanel.sources.snapshot import read_table, staged_origination, staged_performance


def stage_origination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw origination cleaned row for row: unknown codes to NULL, flags to 'N'."""
    return staging.stage_origination(read_table(spark, tables_dir, "origination"))


def stage_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw performance cleaned row for row: month-end dates, unknown LTV to NULL."""
    return staging.stage_performance(read_table(spark, tables_dir, "performance"))


def monthly_principal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding principal per reporting month over the latest version of each loan-month."""
    return metrics.monthly_principal(staged_performance(spark, tables_dir))


def monthly_loan_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct loans reported per month."""
    return metrics.monthly_loan_count(staged_performance(spark, tables_dir))


def approx_monthly_loan_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct loans per month, within a few percent of exact."""
    return metrics.approx_monthly_loan_count(staged_performance(spark, tables_dir))


def monthly_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realized loss per month; months without a recorded loss are absent."""
    return metrics.monthly_loss(staged_performance(spark, tables_dir))


def paid_interest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest due and interest collected per loan-month, oldest missed instalment first."""
    return paid_interest(staged_performance(spark, tables_dir))


def monthly_interest_paid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest collected per month, in month order."""
    return metrics.monthly_interest_paid(staged_performance(spark, tables_dir))


def interest_shortfall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan: interest due, interest collected and the unpaid difference."""
    return analytics.interest_shortfall(paid_interest(staged_performance(spark, tables_dir)))


def actual_defaults_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current default flag and censored one-year default label per loan-month."""
    return labels.actual_defaults(staged_performance(spark, tables_dir))


def attach_origination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan-months with the scorecard's loan attributes; loans without origination drop out."""
    return scoring.loan_months_with_origination(staged_performance(spark, tables_dir),
                                                staged_origination(spark, tables_dir))


def default_features_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten scorecard inputs per performing loan-month from the scoring start."""
    return scoring.default_features(staged_performance(spark, tables_dir),
                                    staged_origination(spark, tables_dir))


def scorecard_terms_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's contribution and the logit per scored loan-month."""
    return scoring.scorecard_terms(staged_performance(spark, tables_dir),
                                   staged_origination(spark, tables_dir))


def predict_default_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-year default probability per scored loan-month."""
    return scoring.predict_default(staged_performance(spark, tables_dir),
                                   staged_origination(spark, tables_dir))


def portfolio_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly current, realized one-year and predicted default rates over scored loan-months."""
    return metrics.portfolio_risk(staged_performance(spark, tables_dir),
                                  staged_origination(spark, tables_dir), population="scored")


def portfolio_risk_all_loans_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio risk with the current default rate over every loan-month."""
    return metrics.portfolio_risk(staged_performance(spark, tables_dir),
                                  staged_origination(spark, tables_dir), population="all")


def monthly_portfolio_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month with the five metrics side by side."""
    tables = metrics.metric_tables(staged_performance(spark, tables_dir),
                                   staged_origination(spark, tables_dir))
    return metrics.portfolio_summary(metrics.metrics_long(tables))


def scorecard_calibration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed one-year default rate per probability band."""
    scored = scoring.score_loan_months(staged_performance(spark, tables_dir),
                                       staged_origination(spark, tables_dir))
    return analytics.scorecard_calibration(scored)


def delinquency_transitions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly roll-rate counts between delinquency buckets of consecutive reports."""
    return analytics.delinquency_transitions(staged_performance(spark, tables_dir))


def loan_outcomes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan: last reported month and state (active, paid off, defaulted, other)."""
    return analytics.loan_outcomes(staged_performance(spark, tables_dir))


def loss_severity_by_vintage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage year: realized losses against principal removed on disposal."""
    return analytics.loss_severity_by_vintage(staged_performance(spark, tables_dir))


def vintage_default_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage quarter: loans reported, loans ever in default and their share."""
    return analytics.vintage_default_summary(staged_performance(spark, tables_dir))


def servicer_delinquency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of each servicer's loans 60+ days past due or in REO."""
    return analytics.servicer_delinquency(staged_performance(spark, tables_dir),
                                          staged_origination(spark, tables_dir))


def scheduled_payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's level monthly principal-and-interest payment."""
    return analytics.scheduled_payments(staged_origination(spark, tables_dir))


def orphan_performance_loans_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans with performance rows but no origination row, which scoring drops."""
    return analytics.orphan_performance_loans(read_table(spark, tables_dir, "performance"),
                                              read_table(spark, tables_dir, "origination"))


def loan_month_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated loan-month keys in raw performance with their number of distinct versions."""
    return analytics.loan_month_duplicates(read_table(spark, tables_dir, "performance"))


def monthly_prepayment_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly prepayment speed: prepaid principal, SMM and CPR."""
    return analytics.monthly_prepayment_rate(staged_performance(spark, tables_dir))


def vintage_status_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage quarter and loan age: loans in each state and their share."""
    return analytics.vintage_status_mix(staged_performance(spark, tables_dir))


def vintage_loss_curves_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage quarter and month: balance outstanding and losses so far."""
    return vintages.vintage_loss_curves(staged_performance(spark, tables_dir),
                                        staged_origination(spark, tables_dir))


def expected_credit_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage year: the loss to expect over the next year on performing loans."""
    return vintages.expected_credit_loss(staged_performance(spark, tables_dir),
                                         staged_origination(spark, tables_dir))


def monthly_segment_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio size and default rates by month and loan attribute."""
    return metrics.monthly_segment_metrics(staged_performance(spark, tables_dir),
                                           staged_origination(spark, tables_dir))


def release_corrections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that the reload changed in published loans and loan-months."""
    return release_review.release_corrections(*[
        read_table(spark, tables_dir, name)
        for name in ("origination", "performance", "origination_reload", "performance_reload")])


def audit_loan_histories_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks in the monthly histories of reloaded loans."""
    return release_review.history_breaks(
        staging.stage_performance(read_table(spark, tables_dir, "performance_reload")))


def monitor_scorecard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: how well the scorecard ranks loans, its log loss, and drift of its predictions."""
    return monitoring.monitor_scorecard(scoring.score_loan_months(staged_performance(spark, tables_dir),
                                                                  staged_origination(spark, tables_dir)))


def forecast_delinquency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans expected in each state over the next twelve months, from last year's roll rates."""
    return forecast.forecast_delinquency(staged_performance(spark, tables_dir))


def time_to_default_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage quarter and age: loans at risk and the share that has defaulted by then."""
    return histories.time_to_default(staged_performance(spark, tables_dir))


def delinquency_spells_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell of missed payments: when it began, how deep it went and how it ended."""
    return histories.delinquency_spells(staged_performance(spark, tables_dir))


def figures_as_known_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly loans, principal and losses as they were known on each load date."""
    return figures_as_known(read_table(spark, tables_dir, "performance"),
                            read_table(spark, tables_dir, "performance_reload"))


def profile_release_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reloaded vintage quarter and column: quantiles, and the distance from published values."""
    found = [release_drift(t, read_table(spark, tables_dir, t), read_table(spark, tables_dir, f"{t}_reload"))
             for t in COMPARED]
    return found[0].unionByName(found[1])
