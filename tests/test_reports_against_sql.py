"""Each report query equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from loanpanel.operators import reference_sql as ref
from loanpanel.plans import reports
from tests.conftest import duck_views
from tests.helpers import assert_same_rows

CASES = [
    (reports.monthly_principal_report, ref.MONTHLY_PRINCIPAL_SQL),
    (reports.monthly_loan_count_report, ref.MONTHLY_LOAN_COUNT_SQL),
    (reports.monthly_loss_report, ref.MONTHLY_LOSS_SQL),
    (reports.actual_defaults_report, ref.ACTUAL_DEFAULTS_SQL),
    (reports.default_features_report, ref.DEFAULT_FEATURES_SQL),
    (reports.scorecard_terms_report, ref.SCORECARD_TERMS_SQL),
    (reports.predict_default_report, ref.PREDICT_DEFAULT_SQL),
    (reports.portfolio_risk_report, ref.PORTFOLIO_RISK_SQL),
    (reports.portfolio_risk_all_loans_report, ref.PORTFOLIO_RISK_ALL_LOANS_SQL),
    (reports.paid_interest_report, ref.PAID_INTEREST_SQL),
    (reports.monthly_interest_paid_report, ref.MONTHLY_INTEREST_PAID_SQL),
    (reports.interest_shortfall_report, ref.INTEREST_SHORTFALL_SQL),
    (reports.attach_origination_report, ref.ATTACH_ORIGINATION_SQL),
    (reports.delinquency_transitions_report, ref.DELINQUENCY_TRANSITIONS_SQL),
    (reports.loan_outcomes_report, ref.LOAN_OUTCOMES_SQL),
    (reports.loss_severity_by_vintage_report, ref.LOSS_SEVERITY_BY_VINTAGE_SQL),
    (reports.servicer_delinquency_report, ref.SERVICER_DELINQUENCY_SQL),
    (reports.scheduled_payment_report, ref.SCHEDULED_PAYMENT_SQL),
    (reports.orphan_performance_loans_report, ref.ORPHAN_PERFORMANCE_LOANS_SQL),
    (reports.loan_month_duplicates_report, ref.LOAN_MONTH_DUPLICATES_SQL),
    (reports.vintage_default_summary_report, ref.VINTAGE_DEFAULT_SUMMARY_SQL),
    (reports.monthly_prepayment_rate_report, ref.MONTHLY_PREPAYMENT_RATE_SQL),
    (reports.vintage_status_mix_report, ref.VINTAGE_STATUS_MIX_SQL),
    (reports.stage_origination_report, ref.STAGED_ORIGINATION_SQL),
    (reports.stage_performance_report, ref.STAGED_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, request, which, report, sql):
    tables_dir = request.getfixturevalue(which)
    df = report(spark, tables_dir)
    expected = duck_views(tables_dir).execute(sql).fetchall()
    cols = [d[0] for d in duck_views(tables_dir).execute(sql).description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
