"""Corrections, broken histories, vintage losses and segments on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from loanpanel.operators import metrics, release_review, vintages

LOAN_DDL = "credit_score int, loan_num string, channel string, year int, quarter int, date date"
MONTH_DDL = ("loan_num string, month_reporting string, current_actual_upb double, "
             "zero_balance_code string, year int, quarter int, date date")
DAY, LATER = dt.date(2024, 1, 1), dt.date(2024, 6, 1)


def month(year: int, m: int) -> dt.date:
    return dt.date(year + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_release_corrections(spark):
    loans = spark.createDataFrame([(700, "A", "R", 2020, 1, DAY), (690, "A", "R", 2020, 1, DAY),
                                   (None, "B", "R", 2020, 2, DAY), (650, "C", "R", 2021, 1, DAY)], LOAN_DDL)
    new = spark.createDataFrame([(700, "A", "R", 2020, 1, LATER), (710, "B", "r", 2020, 2, LATER),
                                 (600, "D", "R", 2021, 1, LATER)], LOAN_DDL)
    months = spark.createDataFrame([("A", "202001", 100.0, None, 2020, 1, DAY),
                                    ("A", "202002", 90.0, None, 2020, 1, DAY)], MONTH_DDL)
    new_months = spark.createDataFrame([("A", "202001", 100.0, None, 2020, 1, LATER),
                                        ("A", "202002", None, "01", 2020, 1, LATER)], MONTH_DDL)
    # A keeps its greater version, B got a score and another channel; C and D have no counterpart.
    assert rows_of(release_review.release_corrections(loans, months, new, new_months)) == [
        ("origination", 2020, "channel", 1, 2), ("origination", 2020, "credit_score", 1, 2),
        ("performance", 2020, "current_actual_upb", 1, 2), ("performance", 2020, "zero_balance_code", 1, 2)]
    assert rows_of(release_review.release_corrections(loans, months, loans, months)) == []


def test_history_breaks(spark):
    huge = "9" * 45
    perf = spark.createDataFrame([
        ("whole", month(2023, 12), "0", None), ("whole", month(2024, 1), "1", None),
        ("whole", month(2024, 1), "1", None), ("whole", month(2024, 2), "RA", None),
        ("gap", month(2023, 12), "0", None), ("gap", month(2024, 2), "2", None),
        ("closed", month(2024, 1), "0", "01"), ("closed", month(2024, 2), "0", None),
        ("jump", month(2024, 1), "0", None), ("jump", month(2024, 2), "2", None),
        ("huge", month(2024, 1), "3", None), ("huge", month(2024, 2), huge, None),
        ("huge", month(2024, 3), huge, None), ("one", month(2024, 1), "9", "01"),
        ("one", None, "0", None),
    ], "loan_num string, month_reporting date, current_delinquency_status string, zero_balance_code string")
    assert rows_of(release_review.history_breaks(perf)) == [
        ("closed", month(2024, 2), "after_close", month(2024, 1)),
        ("gap", month(2024, 2), "gap", month(2023, 12)),
        ("huge", month(2024, 2), "status_jump", month(2024, 1)),
        ("jump", month(2024, 2), "status_jump", month(2024, 1))]


def test_vintage_loss_curves(spark):
    loans = spark.createDataFrame([(1000, "A", 2020, 1), (3000, "B", 2020, 1), (0, "C", 2020, 2)],
                                  "upb int, loan_num string, year int, quarter int")
    perf = spark.createDataFrame([
        ("A", month(2020, 5), 900.0, None), ("B", month(2020, 5), 2900.0, None),
        ("A", month(2020, 6), 0.0, -400.0), ("B", month(2020, 7), None, 40.0),
        ("C", month(2020, 7), 5.0, -1.0), ("orphan", month(2020, 7), 7.0, -7.0),
    ], "loan_num string, month_reporting date, current_actual_upb double, actual_loss double")
    assert rows_of(vintages.vintage_loss_curves(perf, loans)) == [
        (2020, 1, month(2020, 5), 4000, 3800.0, 0.0, 0.95, 0.0),
        (2020, 1, month(2020, 6), 4000, 0.0, -400.0, 0.0, 0.1),
        (2020, 1, month(2020, 7), 4000, 0.0, -360.0, 0.0, 0.09),
        (2020, 2, month(2020, 7), 0, 5.0, -1.0, None, None)]


def test_expected_credit_loss_is_probability_times_balance_times_severity(spark, small_dir):
    from loanpanel.plans import reports

    severity = reports.loss_severity_by_vintage_report(spark, small_dir).toPandas()
    rate = -severity["total_loss"].sum() / severity["removal_upb"].sum()
    predicted = reports.predict_default_report(spark, small_dir).toPandas()
    latest = reports.stage_performance_report(spark, small_dir).agg({"month_reporting": "max"}).first()[0]
    balances = reports.attach_origination_report(spark, small_dir).toPandas()
    both = predicted.merge(balances, on=["loan_num", "month_reporting"])
    both = both[both["month_reporting"] == latest]
    got = reports.expected_credit_loss_report(spark, small_dir).toPandas()
    assert got["loans"].sum() == len(both) > 0
    assert got["exposure"].sum() == pytest.approx(both["current_actual_upb"].sum())
    assert got["expected_loss"].sum() == pytest.approx(
        rate * (both["prediction"] * both["current_actual_upb"].fillna(0)).sum())


def test_segments_of_a_month_add_up(spark):
    loans = spark.createDataFrame(
        [("OH", "SF", "P", "R", "P", "A", "N"), (None, "CO", "P", "R", "C", "B", "N")],
        "property_state string, property_type string, occupancy_status string, channel string, "
        "loan_purpose string, loan_num string, first_time_home_buyer_flag string")
    perf = spark.createDataFrame([
        ("A", month(2022, 1), 100.0, "0", None), ("B", month(2022, 1), 50.0, "3", None),
        ("C", month(2022, 1), None, "0", None), ("A", month(2024, 1), 80.0, "RA", None),
    ], "loan_num string, month_reporting date, current_actual_upb double, "
       "current_delinquency_status string, zero_balance_code string")
    got = metrics.monthly_segment_metrics(perf, loans).where("month_reporting < '2023-01-01'")
    by_segment = {(r["dimension"], r["segment"]): tuple(r)[3:] for r in got.collect()}
    assert by_segment["property_state", "OH"] == (1, 100.0, 0.0, 1.0)
    assert by_segment["property_state", None] == (2, 50.0, 0.5, None)
    assert by_segment["occupancy_status", "P"] == (2, 150.0, 0.5, 1.0)
    assert by_segment["channel", None] == (1, None, 0.0, None)
    for dimension in metrics.SEGMENT_DIMENSIONS:
        assert sum(v[0] for (d, _), v in by_segment.items() if d == dimension) == 3
