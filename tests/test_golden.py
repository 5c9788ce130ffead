"""Worked cases with known answers, built as small DataFrames in the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loanpanel.functions import finance
from loanpanel.functions.codes import is_default
from loanpanel.functions.dates import month_end
from loanpanel.operators.labels import label_defaults
from loanpanel.operators.scoring import DEFAULT_SCORECARD, add_terms

PERF_DDL = ", ".join([
    "loan_num string", "month_reporting string", "current_actual_upb double",
    "current_delinquency_status string", "zero_balance_code string", "current_int_rate double",
    "curr_int_upb double"])


def month_ends(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def test_default_labels_golden(spark):
    # Three loans with consecutive month-ends from 2023-01-31; the latest month is 2024-06-30.
    loans = {
        "1": (["0"] * 7 + [str(i) for i in range(1, 11)] + ["RA"], "09",
              [0] * 9 + [1] * 9, [1] * 6 + [None] * 12),
        "2": (["0"] * 12 + ["1", "2"], None, [0] * 14, [0] * 6 + [None] * 8),
        "3": (["0", "0", "1", "2", "3", "4"], "02", [0] * 4 + [1] * 2, [1] * 5 + [None]),
    }
    rows, expected = [], []
    for loan, (statuses, code, cur, bad) in loans.items():
        months = month_ends(dt.date(2023, 1, 31), len(statuses))
        for i, (m, s) in enumerate(zip(months, statuses)):
            last = i == len(statuses) - 1
            rows.append((loan, m, s, code if last else None))
            expected.append((loan, m, cur[i], bad[i]))
    df = spark.createDataFrame(rows, "loan_num string, month_reporting date, "
                               "current_delinquency_status string, zero_balance_code string")
    latest = df.select(F.max("month_reporting")).scalar()
    got = label_defaults(df, latest).select("loan_num", "month_reporting", "curr_default",
                                            "ever_bad_one_year_default").collect()
    assert len(rows) == 38
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_default_flag_cases(spark):
    cases = [("2", None, 0), ("3", None, 1), ("RA", None, 1), ("XX", None, 1), ("0", "01", 0),
             ("0", "15", 1), (None, None, 0), (None, "09", 1), ("", None, 1), ("00", None, 1)]
    df = spark.createDataFrame([c[:2] for c in cases], "s string, z string")
    got = [r[0] for r in df.select(is_default("s", "z")).collect()]
    assert got == [c[2] for c in cases]


def _perf(spark, loan, statuses, balances, rate=12.0):
    rows = [(loan, f"2023{m:02d}", b, s, None, rate, b)
            for m, (s, b) in enumerate(zip(statuses, balances), start=1)]
    return spark.createDataFrame(rows, PERF_DDL).withColumn(
        "month_reporting", month_end("month_reporting"))


def _features(spark, rows):
    ddl = ("borrower_assistance_status_code string, payment_deferral string, "
           "prepay_penalty string, cltv double, credit_score int, payment_ratio double, "
           "delinquency_status int, num_borrowers int, max_delinquency_status_yoy int, "
           "delinquency_status_2_count_yoy bigint")
    return spark.createDataFrame(rows, ddl)


def test_scorecard_worked_cases(spark):
    rows = [
        (None, None, "N", 80.0, 810, 0.2, 0, 3, 0, 0),
        (None, None, "N", 80.0, 780, 0.1, 0, 2, 0, 0),
        (None, None, "N", 80.0, 700, 0.04, 1, 2, 1, 0),
        (None, None, "N", None, None, 0.2, 0, None, 0, 0),
        ("R", "Y", "Y", None, 600, 0.0, 2, 1, 2, 2),
    ]
    expected_logit = [-6.994853308, -5.217322972, -4.098222444, -6.370453617, 0.917854381]
    expected_pred = [0.000915748, 0.005392586, 0.016331030, 0.001708459, 0.714604719]
    got = add_terms(_features(spark, rows)).withColumn(
        "p", finance.logistic(F.col("logit"))).collect()
    for r, lg, p in zip(got, expected_logit, expected_pred):
        assert r["logit"] == pytest.approx(lg, abs=1e-8)
        assert r["p"] == pytest.approx(p, abs=1e-8)


def test_thresholds_stack(spark):
    got = add_terms(_features(spark, [(None, None, "N", 80.0, 690, 0.5, 0, 3, 0, 0)])).first()
    assert got["t5"] > 0 and got["t6"] > 0 and got["t7"] > 0
    assert len(DEFAULT_SCORECARD.terms) == 14


def test_scalar_functions(spark):
    r = spark.range(1).select(
        month_end(F.lit("202402")).alias("m"),
        month_end(F.lit("202402xx")).alias("m2"),
        finance.monthly_interest(F.lit(200000.0), F.lit(6.0)).alias("i"),
        finance.monthly_payment(F.lit(200000), F.lit(6.0), F.lit(360)).alias("pay"),
        finance.monthly_payment(F.lit(1200), F.lit(0.0), F.lit(12)).alias("pay0"),
        finance.monthly_payment(F.lit(1200), F.lit(5.0), F.lit(0)).alias("pay_bad"),
        finance.payment_ratio(F.lit(200000), F.lit(150000.0)).alias("ratio"),
        finance.payment_ratio(F.lit(0), F.lit(150000.0)).alias("ratio0"),
    ).first()
    assert r["m"] == dt.date(2024, 2, 29) and r["m2"] == dt.date(2024, 2, 29)
    assert r["i"] == pytest.approx(1000.0)
    assert r["pay"] == pytest.approx(1199.10105, abs=1e-5)
    assert r["pay0"] == pytest.approx(100.0)
    assert r["pay_bad"] is None
    assert r["ratio"] == pytest.approx(0.25)
    assert r["ratio0"] is None
    assert not math.isnan(r["pay"])
