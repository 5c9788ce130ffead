"""Monitoring, forecasts, spells and survival against plain loops over made-up loans."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from loanpanel.operators.forecast import STATES, forecast_delinquency
from loanpanel.operators.histories import delinquency_spells, time_to_default
from loanpanel.operators.monitoring import monitor_scorecard
from tests.helpers import assert_same_rows

DDL = ("loan_num string, month_reporting date, current_actual_upb double, current_delinquency_status string, "
       "zero_balance_code string, year int, quarter int")
BUCKET = {"0": "current", "1": "30", "2": "60", "3": "90+", "12": "90+", "RA": "reo"}
CLOSED = {"01": "paid_off", "02": "defaulted", "09": "defaulted", "96": "other", "": "other"}


def month(i: int) -> dt.date:
    return dt.date(2022 + (i + 1) // 12, (i + 1) % 12 + 1, 1) - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def loans() -> dict[str, list[tuple]]:
    """Made-up histories with gaps, unreadable statuses, and reports after closing."""
    rng = random.Random(8)
    found = {}
    for n in range(150):
        status, rows = 0, []
        for i in range(rng.randint(0, 20), rng.randint(21, 30)):
            status = max(0, min(3, status + rng.choice([-3, -1, 0, 0, 0, 1, 1])))
            if rng.random() < 0.1:
                continue
            said = rng.choice([None, "XX", "RA", "12", ""]) if rng.random() < 0.1 else str(status)
            code = rng.choice(list(CLOSED)) if rng.random() < 0.03 else None
            rows.append((i, said, code, 2020 + n % 2, 1 + (i > 15)))
        if rows:
            found[f"L{n}"] = rows
    return found


@pytest.fixture(scope="module")
def panel(spark, loans):
    rows = [(loan, month(i), 1.0, s, c, y, q) for loan, history in loans.items() for i, s, c, y, q in history]
    return spark.createDataFrame(rows + rows[:40], DDL).repartition(4)


def state(status, code):
    return CLOSED[code] if code is not None else BUCKET.get(status, "unknown")


def test_forecast_multiplies_roll_rates(spark, loans, panel):
    latest = max(h[-1][0] for h in loans.values())
    moves, now = defaultdict(Counter), Counter()
    for h in loans.values():
        for before, row in zip([None, *h], h):
            if row[0] > latest - 12 and before:
                moves[state(*before[1:3])][state(*row[1:3])] += 1
            now[state(*row[1:3])] += row[0] == latest
    expected = []
    for ahead in range(13):
        expected += [(ahead, month(latest + ahead), s, float(now[s])) for s in STATES]
        after = Counter()
        for a in STATES:
            total = sum(moves[a].values()) if a not in ("paid_off", "defaulted", "other") else 0
            for b in STATES:
                after[b] += now[a] * (moves[a][b] / total if total else float(a == b))
        now = after
    found = forecast_delinquency(panel)
    assert found.columns == ["months_ahead", "month_reporting", "state", "loans"]
    assert_same_rows(found.collect(), expected)
    assert forecast_delinquency(spark.createDataFrame([], DDL)).collect() == []


def test_spells_of_missed_payments(spark, loans, panel):
    expected = []
    for loan, h in loans.items():
        known, spell = "0", []
        for row, after in zip(h, [*h[1:], None]):
            known = row[1] if row[1] in BUCKET else known
            if known != "0":
                spell.append((row[0], BUCKET[known]))
            if spell and (known == "0" or after is None):
                end = row if known == "0" else None
                code = end[2] if end else row[2]
                outcome = CLOSED[code] if code is not None else "cured" if end else "open"
                worst = max((b for _, b in spell), key=["30", "60", "90+", "reo"].index)
                expected.append((loan, month(spell[0][0]), month(spell[-1][0]), len(spell), worst, outcome))
                spell = []
    found = delinquency_spells(panel)
    assert found.columns == ["loan_num", "start_month", "end_month", "months", "worst", "outcome"]
    assert_same_rows(found.collect(), expected)


def test_time_to_default_counts_loans_at_risk(spark, loans, panel):
    ends = defaultdict(list)
    for h in loans.values():
        age, kind = h[-1][0] - h[0][0], "running"
        for i, s, c, _, _ in h:
            if (s is not None and s not in ("0", "1", "2")) or c in ("02", "09"):
                age, kind = i - h[0][0], "default"
                break
            if c is not None:
                age, kind = i - h[0][0], "exit"
                break
        ends[h[0][3:]].append((age, kind))
    expected = []
    for vintage, rows in ends.items():
        share, left = 0.0, 1.0
        for age in range(max(rows)[0] + 1):
            risk = sum(a >= age for a, _ in rows)
            bad, gone = rows.count((age, "default")), rows.count((age, "exit"))
            share += left * bad / risk
            left *= 1 - (bad + gone) / risk
            expected.append((*vintage, age, risk, bad, gone, share))
    found = time_to_default(panel)
    assert found.columns == ["year", "quarter", "age", "at_risk", "defaults", "exits", "cumulative_default_rate"]
    assert_same_rows(found.collect(), expected)


def test_scorecard_monitor_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = [(month(m), rng.choice([0.001, 0.004, 0.0300001, 0.03, 0.3, 0.9, rng.random()]),
             rng.choice([0, 0, 1, None]) if m != 2 else 0, True) for m in range(4) for _ in range(90)]
    rows += [(month(1), None, 1, False), (month(5), 0.5, None, True)]
    df = spark.createDataFrame(rows, "month_reporting date, prediction double, ever_bad_one_year_default int, scored boolean")
    bounds, expected, first = [0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 2], [], None
    for day in sorted({r[0] for r in rows}):
        own = [(p, y) for d, p, y, scored in rows if d == day and scored]
        bad, good = [p for p, y in own if y == 1], [p for p, y in own if y == 0]
        wins = sum((a > b) + (a == b) / 2 for a in bad for b in good)
        losses = [-math.log(p) for p in bad] + [-math.log(1 - p) for p in good]
        shares = [max(sum(a <= p < b for p, _ in own) / len(own), 0.0001) for a, b in zip(bounds, bounds[1:])]
        first = first or shares
        expected.append((day, len(own), len(bad), wins / len(bad) / len(good) if bad and good else None,
                         sum(losses) / len(losses) if losses else None,
                         sum((p - q) * math.log(p / q) for p, q in zip(shares, first))))
    found = monitor_scorecard(df)
    assert found.columns == ["month_reporting", "rows", "defaults", "auc", "log_loss", "psi"]
    assert_same_rows(found.collect(), expected)
