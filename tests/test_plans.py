"""Physical plans: no Python in reports, no unpartitioned window, copies combined map-side."""

from __future__ import annotations

import re

import pytest

from loanpanel.operators.versions import latest_loan_months
from loanpanel.plans import reports
from loanpanel.sources.snapshot import staged_performance

# A window spec whose first argument is an ordering or a frame has no partitioning.
UNPARTITIONED = re.compile(r"windowspecdefinition\((?:[^,()]*? (?:ASC|DESC)\b|specifiedwindowframe)")

REPORTS = [getattr(reports, n) for n in dir(reports) if n.endswith("_report")]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_plan_is_jvm_only_and_partitioned(spark, small_dir, report):
    plan = physical(report(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas",
                         plan)
    for line in plan.splitlines():
        assert not UNPARTITIONED.search(line), f"unpartitioned window: {line}"


def test_version_pick_combines_before_the_shuffle(spark, small_dir):
    plan = physical(latest_loan_months(staged_performance(spark, small_dir)))
    lines = plan.splitlines()
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(loan_num" in l)
    assert any("partial_max" in l for l in lines[exchange + 1:])


def test_version_pick_sorts_narrow_rows(spark, small_dir):
    # Seldom filled columns are one value before rows are sorted, not a dozen in every row.
    lines = physical(latest_loan_months(staged_performance(spark, small_dir))).splitlines()
    last_sort = max(i for i, l in enumerate(lines) if "Sort [loan_num" in l)
    assert any("AS __with_mi_recoveries" in l for l in lines[last_sort + 1:])


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(reports.monthly_principal_report(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {
        "loan_num", "month_reporting", "current_actual_upb"}


def test_unpartitioned_window_is_detected(spark):
    from loanpanel.streaming.release_watch import new_releases

    first = spark.createDataFrame([("2024Q1", (None, 1))],
                                  "token string, first struct<fetched_at: timestamp, page_id: bigint>")
    plan = physical(new_releases(first))
    assert UNPARTITIONED.search(plan)


def test_summary_picks_versions_once(spark, small_dir):
    df = reports.monthly_portfolio_summary_report(spark, small_dir)
    df.collect()
    final = physical(df).split("== Initial Plan ==")[0]
    # The pick of whole rows is the only maximum that compares the last field of the layout.
    picks = [l for l in final.splitlines() if "partial_max(struct(current_actual_upb" in l]
    assert len(picks) == 1, final
