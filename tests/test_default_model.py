"""The trained default model: learns from the past only, and comes back from its file."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loanpanel.operators.scoring import predict_default, score_loan_months
from loanpanel.operators.training import compare_models, fit_default_model, labelled_examples, train_default_model
from loanpanel.sources.snapshot import staged_origination, staged_performance
from loanpanel.sources.tables import Warehouse


@pytest.fixture(scope="module")
def examples(spark, sf_dir):
    scored = score_loan_months(staged_performance(spark, sf_dir), staged_origination(spark, sf_dir))
    return Warehouse(spark).materialize("examples", labelled_examples(scored))


def mean_loss(rows) -> float:
    return sum(-math.log(p if y else 1 - p) for y, p in rows) / len(rows)


def test_split_leaves_a_year_between_training_and_test(examples):
    months = {r[0]: r[1:] for r in examples.groupBy("split").agg(F.min("month_reporting"), F.max("month_reporting")).collect()}
    assert months["test"] == (dt.date(2022, 7, 31), dt.date(2023, 6, 30)) and months["train"][1] == dt.date(2021, 7, 31)


def test_test_labels_change_no_weight(examples):
    def weights(df):
        return fit_default_model(df.where("split = 'train'")).stages[-1].coefficients.toArray().tolist()

    turned = examples.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(F.col("label")))
    assert weights(examples) == pytest.approx(weights(turned), rel=1e-9)


def test_saved_model_beats_the_scorecard_on_training_months(spark, sf_dir):
    perf, orig = staged_performance(spark, sf_dir), staged_origination(spark, sf_dir)
    wh = Warehouse(spark)
    found = train_default_model(wh, perf, orig)
    train = [(r["label"], r["prediction"]) for r in found.where("split = 'train'").collect()]
    assert all(0 < p < 1 for _, p in train)
    losses = {r["split"]: r for r in compare_models(found, predict_default(perf, orig)).collect()}
    assert losses["train"]["rows"] == len(train)
    assert losses["train"]["log_loss"] == pytest.approx(mean_loss(train))
    assert losses["train"]["log_loss"] <= losses["train"]["other_log_loss"]
    with pytest.raises(ValueError, match="old enough"):
        train_default_model(wh, perf.where("month_reporting > '2024-01-31'"), orig)
