"""Cleaning rules and column checks on small rows built in the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanpanel.functions.codes import delinquency_bucket
from loanpanel.operators import quality
from loanpanel.operators.staging import stage_origination
from loanpanel.schemas import ORIGINATION_FIELDS, stored_schema


def origination_rows(spark, overrides):
    base = {n: None for n, _ in ORIGINATION_FIELDS}
    base.update(year=2020, quarter=1, date=None)
    rows = []
    for o in overrides:
        r = dict(base)
        r.update(o)
        rows.append(tuple(r[f.name] for f in stored_schema("origination").fields))
    return spark.createDataFrame(rows, stored_schema("origination"))


def test_unknown_codes_exact_text(spark):
    df = origination_rows(spark, [
        {"credit_score": 9999, "channel": "9", "zip_code": "00", "mi_canc_indicator": "7",
         "cltv": 999.0, "prop_val_method": 2, "sup_conf_flag": None},
        {"credit_score": 0, "channel": " 9", "zip_code": "000", "mi_canc_indicator": "n",
         "cltv": 998.0, "prop_val_method": 9, "sup_conf_flag": "Y", "loan_purpose": "09"},
    ])
    a, b = stage_origination(df).collect()
    assert (a["credit_score"], a["channel"], a["zip_code"], a["mi_canc_indicator"], a["cltv"]) == \
        (None, None, None, None, None)
    assert a["prop_val_method"] == "Full Appr." and a["sup_conf_flag"] == "N"
    assert a["ref_indicator"] == "N"
    assert (b["credit_score"], b["channel"], b["zip_code"], b["mi_canc_indicator"], b["cltv"]) == \
        (0, " 9", "000", "n", 998.0)
    assert b["prop_val_method"] is None and b["sup_conf_flag"] == "Y" and b["loan_purpose"] == "09"
    assert stage_origination(df).columns == df.columns


def test_delinquency_buckets(spark):
    values = ["0", "00", "1", "2", "3", "99", "RA", "XX", " 1", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(delinquency_bucket("s")).collect()]
    assert got == ["current", "current", "30", "60", "90+", "90+", "reo", "unknown", "unknown",
                   "unknown", "unknown"]


def test_parity_and_range_checks(spark):
    df = spark.createDataFrame([(-3, 2.0), (4, float("nan")), (None, -0.5), (7, 1.0)],
                               "n int, p double")
    even = {(r["value"], r["rows"]) for r in
            quality.violations_by_value(df, "t", ["n"], "even").collect()}
    assert even == {("-3", 1), ("7", 1)}
    odd = {r["value"] for r in quality.violations_by_value(df, "t", ["n"], "odd").collect()}
    assert odd == {"4"}
    prob = {r["value"] for r in
            quality.violations_by_value(df, "t", ["p"], "valid_probability").collect()}
    assert prob == {"2.0", "NaN", "-0.5"}
    positive = {r["value"] for r in quality.violations_by_value(df, "t", ["p"], "positive").collect()}
    assert positive == {"-0.5"}
    nulls = quality.violations_by_value(df, "t", ["n", "p"], "not_null").collect()
    assert [(r["column"], r["value"], r["rows"]) for r in nulls] == [("n", None, 1)]


def test_declared_suite_counts(spark):
    t = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), ("c", 5), ("c", 6), (None, 1)],
                              "k string, v int")
    suite = [quality.Check("t", "k", "unique"), quality.Check("t", "k", "not_null"),
             quality.Check("t", "v", "accepted_values", ((1, 2),)),
             quality.Check("t", "v", "accepted_values_with_null", ((1, 2, 5),))]
    got = {(r["column"], r["check"]): r["failures"]
           for r in quality.run_checks({"t": t}, suite).collect()}
    assert got == {("k", "unique"): 2, ("k", "not_null"): 1, ("v", "accepted_values"): 2,
                   ("v", "accepted_values_with_null"): 1}
    assert t.where(F.col("k").isNull()).count() == 1


def test_duplicate_composite_keys(spark):
    df = spark.createDataFrame([("A", "202401"), ("A", "202401"), ("A", "202402"), (None, "202401"),
                                (None, "202401")], "loan_num string, month_reporting string")
    got = {(r["value"], r["rows"]) for r in
           quality.duplicate_keys(df, "t", ["loan_num", "month_reporting"]).collect()}
    assert got == {("A|202401", 2), ("NULL|202401", 2)}
