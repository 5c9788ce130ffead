"""Property tests: brute-force equivalence and invariance under order and splitting."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from loanpanel.operators.versions import latest_versions

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

frames = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-50, 50).map(float)),
              st.integers(0, 6), st.integers(0, 6)),
    min_size=1, max_size=25)


def brute_force(rows):
    out = []
    for i, (_, start_back, end_back) in enumerate(rows, start=1):
        lo, hi = max(1, i - start_back), i - end_back
        vals = [rows[j - 1][0] for j in range(lo, hi + 1) if rows[j - 1][0] is not None]
        out.append(sum(vals) if vals else None)
    return out


versions = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from(["202401", "202402"]),
                              st.one_of(st.none(), st.integers(0, 3).map(float)),
                              st.one_of(st.none(), st.sampled_from(["0", "1", "RA"])),
                              st.integers(0, 2)),
                    min_size=1, max_size=30)


@SETTINGS
@given(rows=versions, parts=st.integers(1, 5))
def test_version_pick_ignores_order_and_split(spark, rows, parts):
    ddl = "loan_num string, month_reporting string, current_actual_upb double, " \
          "current_delinquency_status string, d int"
    df = spark.createDataFrame(rows, ddl).withColumn("date", F.date_from_unix_date("d"))
    df = df.drop("d")
    a = latest_versions(df, ["loan_num", "month_reporting"]).collect()
    b = latest_versions(spark.createDataFrame(list(reversed(rows)), ddl).drop("d")
                        .withColumn("date", F.lit(None).cast("date")).repartition(parts),
                        ["loan_num", "month_reporting"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    # Brute force: the greatest version by Python tuple order with NULL lowest.
    best = {}
    for r in rows:
        key = (r[0], r[1])
        rank = tuple((v is not None, v) for v in r[2:4])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r[2:4])
    assert sorted((k[0], k[1], *v[1]) for k, v in best.items()) == \
        sorted(map(tuple, a), key=lambda t: (t[0], t[1]))


paths = st.lists(st.integers(-1, 1), min_size=1, max_size=20)


def test_hot_key_with_many_copies(spark):
    # One loan-month repeated 30,000 times with conflicting balances, next to ordinary rows.
    ddl = ("loan_num string, month_reporting string, current_actual_upb double, "
           "current_delinquency_status string, zero_balance_code string, date date")
    hot = spark.range(30000).select(
        F.lit("HOT").alias("loan_num"), F.lit("202401").alias("month_reporting"),
        (F.col("id") % 997).cast("double").alias("current_actual_upb"),
        F.when(F.col("id") % 2 == 0, F.lit("0")).otherwise(F.lit("3")).alias(
            "current_delinquency_status"),
        F.lit(None).cast("string").alias("zero_balance_code"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 5).cast("int")).alias("date"))
    other = spark.createDataFrame(
        [("HOT", "202402", 10.0, "0", None, dt.date(2024, 3, 1)),
         ("B", "202401", 5.0, "1", None, dt.date(2024, 2, 1))], ddl)
    df = hot.unionByName(other).repartition(8)
    got = {(r[0], r[1]): r[2:] for r in latest_versions(
        df, ["loan_num", "month_reporting"], ["current_actual_upb",
                                              "current_delinquency_status"]).collect()}
    assert got[("HOT", "202401")] == (996.0, "3")
    assert got[("HOT", "202402")] == (10.0, "0") and got[("B", "202401")] == (5.0, "1")
    assert len(got) == 3


prefix_rows = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["202401", "202402"]),
                                 st.one_of(st.none(), st.integers(0, 2).map(float)),
                                 st.one_of(st.none(), st.sampled_from(["0", "3"])),
                                 st.one_of(st.none(), st.integers(0, 2).map(float))),
                       min_size=1, max_size=25)


@SETTINGS
@given(rows=prefix_rows)
def test_prefix_pick_equals_full_pick(spark, rows):
    ddl = ("loan_num string, month_reporting string, current_actual_upb double, "
           "current_delinquency_status string, loan_age double")
    df = spark.createDataFrame(rows, ddl).withColumn("date", F.lit(None).cast("date"))
    keys = ["loan_num", "month_reporting"]
    full = latest_versions(df, keys)
    for needed in (["current_actual_upb"], ["current_delinquency_status"], ["loan_age"]):
        part = latest_versions(df, keys, needed)
        cols = part.columns
        assert sorted(map(tuple, part.collect()), key=str) == \
            sorted(map(tuple, full.select(*cols).collect()), key=str)


def test_seldom_filled_columns_keep_the_order_of_versions(spark):
    ddl = ("loan_num string, zero_balance_code string, zero_balance_effective_date string, "
           "mi_recoveries double, net_sale_proceeds double, eltv double")
    values = [None, 0.0, 1.0]
    rows = [(f"L{i % 40}", (None, "01")[i % 2], (None, "202401")[i // 2 % 2], values[i // 5 % 3], values[i // 7 % 3],
             values[i // 3 % 3]) for i in range(400)]
    expected = {}
    for loan, *version in rows:
        expected[loan] = max(expected.get(loan, []), [(True, v) if v is not None else (False,) for v in version])
    got = latest_versions(spark.createDataFrame(rows, ddl), ["loan_num"]).collect()
    assert {r[0]: [(True, v) if v is not None else (False,) for v in r[1:]] for r in got} == expected
