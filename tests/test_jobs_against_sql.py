"""Audit, release, check and table jobs equal their reference SQL on the same tables."""

from __future__ import annotations

import pytest

from loanpanel.operators import reference_sql as ref
from loanpanel.plans import jobs
from tests.conftest import duck_views
from tests.helpers import assert_same_rows

CASES = [
    (jobs.missing_loans_job, ref.MISSING_LOANS_SQL),
    (jobs.missing_loan_months_job, ref.MISSING_LOAN_MONTHS_SQL),
    (jobs.audit_exceptions_loans_job, ref.AUDIT_EXCEPTIONS_LOANS_SQL),
    (jobs.audit_exceptions_loan_months_job, ref.AUDIT_EXCEPTIONS_LOAN_MONTHS_SQL),
    (jobs.audit_and_publish_job, ref.AUDIT_AND_PUBLISH_SQL),
    (jobs.assert_no_rows_job, ref.ASSERT_NO_ROWS_SQL),
    (jobs.assert_all_true_job, ref.ASSERT_ALL_TRUE_SQL),
    (jobs.latest_loaded_quarter_job, ref.LATEST_LOADED_QUARTER_SQL),
    (jobs.latest_published_quarter_job, ref.LATEST_PUBLISHED_QUARTER_SQL),
    (jobs.plan_backfill_job, ref.PLAN_BACKFILL_SQL),
    (jobs.daily_release_refresh_job, ref.PLAN_BACKFILL_SQL),
    (jobs.check_unique_job, ref.CHECK_UNIQUE_SQL),
    (jobs.check_odd_job, ref.CHECK_ODD_SQL),
    (jobs.check_even_job, ref.CHECK_EVEN_SQL),
    (jobs.check_positive_job, ref.CHECK_POSITIVE_SQL),
    (jobs.check_not_null_job, ref.CHECK_NOT_NULL_SQL),
    (jobs.clear_vintage_years_job, ref.CLEAR_VINTAGE_YEARS_SQL),
    (jobs.reload_vintage_quarter_job, ref.RELOAD_VINTAGE_QUARTER_SQL),
    (jobs.publish_vintage_years_job, ref.PUBLISH_VINTAGE_YEARS_SQL),
    (jobs.materialize_staging_job, ref.MATERIALIZE_STAGING_SQL),
    (jobs.check_accepted_values_job, ref.CHECK_ACCEPTED_VALUES_SQL),
    (jobs.check_accepted_values_with_null_job, ref.CHECK_ACCEPTED_VALUES_WITH_NULL_SQL),
    (jobs.check_not_negative_job, ref.CHECK_NOT_NEGATIVE_SQL),
    (jobs.check_negative_or_zero_job, ref.CHECK_NEGATIVE_OR_ZERO_SQL),
    (jobs.check_valid_probability_job, ref.CHECK_VALID_PROBABILITY_SQL),
    (jobs.build_metrics_job, ref.BUILD_METRICS_SQL),
    (jobs.export_metrics_job, ref.EXPORT_METRICS_SQL),
    (jobs.run_declared_checks_job, ref.RUN_DECLARED_CHECKS_SQL),
    (jobs.stream_release_watch_job, ref.STREAM_RELEASE_WATCH_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    df = job(spark, tables_dir)
    con = duck_views(tables_dir)
    cur = con.execute(sql)
    expected = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    assert_same_rows(df.collect(), expected)


def test_incomplete_release_is_logged_as_failed(spark, small_dir, caplog):
    rows = jobs.load_planned_release_job(spark, small_dir).collect()
    absent = [f"{r['year']}Q{r['quarter']}" for r in rows if r["state"] != "loaded"]
    assert absent and all(name in caplog.text for name in absent)
