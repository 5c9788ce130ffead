"""Train a new one-year default model on past loan-months and test it on later ones.

The split is by time.  Test months are the last twelve with a known outcome.  Training months end
a year before them, so that no training label looks into the test period.

The model is a logistic regression on the fixed scorecard's terms and on what it leaves out.  All
its inputs are known in the loan-month itself.  It is saved as a Spark ML pipeline, and every
prediction comes from the saved model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.operators.scoring import DEFAULT_SCORECARD, align_predictions, score_loan_months
from loanpanel.sources.tables import Warehouse

MONTH = "month_reporting"
#: Calendar months with known outcomes that are held out, and those left out before them.
TEST_MONTHS, GAP_MONTHS = 12, 12
#: Predictions stay this far from 0 and 1, so that one surprise never costs infinitely much.
MARGIN = 1e-6
#: Strength of the penalty on weights.
PENALTY = 1e-3


def _inputs() -> dict[str, Column]:
    """What the model reads beside the scorecard's terms; a missing value has a flag of its own."""
    def value(name: str, scale: float, most: float) -> Column:
        return F.coalesce(F.least(F.greatest(F.col(name) / scale, F.lit(-most)), F.lit(most)), F.lit(0.0))

    def missing(name: str) -> Column:
        return F.col(name).isNull().cast("double")

    status = F.col("delinquency_status")
    return {"score": value("credit_score", 850, 2), "no_score": missing("credit_score"),
            "cltv_share": value("cltv", 100, 3), "repaid": value("payment_ratio", 1, 1), "no_ratio": missing("payment_ratio"),
            "behind": (status >= 1).cast("double"), "far_behind": (status >= 2).cast("double"),
            "was_behind": (F.col("max_delinquency_status_yoy") >= 1).cast("double"),
            "was_far_behind": (F.col("max_delinquency_status_yoy") >= 2).cast("double"),
            "months_behind": value("delinquency_status_2_count_yoy", 12, 1)}


def labelled_examples(scored: DataFrame) -> DataFrame:
    """Scored loan-months with a known outcome: ``loan_num``, month, ``split``, ``label``, the inputs."""
    inputs = _inputs()
    rows = scored.where(F.col("scored") & F.col("ever_bad_one_year_default").isNotNull())
    latest = rows.select(F.max(MONTH)).scalar()
    first_test = F.last_day(F.add_months(latest, 1 - TEST_MONTHS))
    split = (F.when(F.col(MONTH) >= first_test, F.lit("test"))
             .when(F.col(MONTH) <= F.last_day(F.add_months(first_test, -GAP_MONTHS)), F.lit("train")))
    terms = {f"has_{t.name}": (F.col(t.name) != 0).cast("double") for t in DEFAULT_SCORECARD.terms}
    return rows.select("loan_num", MONTH, split.alias("split"), F.col("ever_bad_one_year_default").alias("label"),
                       *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in {**terms, **inputs}.items()]
                       ).where(F.col("split").isNotNull())


def fit_default_model(train: DataFrame) -> PipelineModel:
    """Fit on all columns of ``train`` but its key, ``split`` and ``label``."""
    names = [c for c in train.columns if c not in ("loan_num", MONTH, "split", "label")]
    fit = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, tol=1e-8, regParam=PENALTY)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), fit]).fit(train)


def train_default_model(wh: Warehouse, staged_performance: DataFrame, staged_origination: DataFrame,
                        name: str = "default_model") -> DataFrame:
    """Train, save the model as ``name`` in the warehouse's folder, and score every example with it.

    Returns ``loan_num``, ``month_reporting``, ``split``, ``label`` and ``prediction``.  A panel
    without training months can't teach a model, which raises an error.
    """
    examples = wh.materialize("model_examples", labelled_examples(score_loan_months(staged_performance, staged_origination)))
    train = examples.where("split = 'train'")
    if train.isEmpty():
        raise ValueError("no loan-month with a known outcome is old enough to train on")
    path = f"{wh.location}/{name}"
    fit_default_model(train).write().overwrite().save(path)
    chance = vector_to_array("probability")[1]
    return PipelineModel.load(path).transform(examples).select(
        "loan_num", MONTH, "split", "label",
        F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("prediction"))


def compare_models(examples: DataFrame, other: DataFrame) -> DataFrame:
    """Mean log loss per ``split``: of the new model's ``examples``, and of the ``other`` predictions.

    ``other`` has ``loan_num``, ``month_reporting`` and ``prediction``, such as ``predict_default`` gives.
    """
    both = align_predictions(examples, other.withColumnRenamed("prediction", "other"))

    def loss(p: str) -> Column:
        return F.avg(-F.when(F.col("label") == 1, F.log(p)).otherwise(F.log1p(-F.col(p))))

    return both.groupBy("split").agg(F.count("*").alias("rows"), loss("prediction").alias("log_loss"),
                                     loss("other").alias("other_log_loss"))
