"""Re-estimate the scorecard weights on labelled loan-months.

Each term is a 0/1 indicator, so a loan-month is fully described by its
14-bit pattern of active terms and its label.  The panel is first reduced
to counts per (pattern, label) with partial aggregation: at most 2^15 rows
whatever the panel size, and the likelihood of the reduced rows with their
counts as weights is exactly the panel's.  A logistic regression with an
intercept and no penalty is then fitted by maximum likelihood with Spark
ML on the reduced table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.operators.scoring import DEFAULT_SCORECARD, Scorecard, score_loan_months
from loanpanel.sources.tables import shared_work_dir


def term_indicators(scored: DataFrame, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Labelled scored rows as 0/1 term indicators plus ``label``."""
    rows = scored.where(F.col("scored") & F.col("ever_bad_one_year_default").isNotNull())
    return rows.select(
        *[F.when(F.col(t.name) != 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias(t.name)
          for t in card.terms],
        F.col("ever_bad_one_year_default").cast("double").alias("label"))


def pattern_counts(indicators: DataFrame, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """Counts per distinct (term pattern, label); the sufficient statistics of the fit."""
    names = [t.name for t in card.terms]
    return indicators.groupBy(*names, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_weights(spark: SparkSession, counts: DataFrame, card: Scorecard = DEFAULT_SCORECARD,
                max_iter: int = 200, tol: float = 1e-9) -> DataFrame:
    """``(term, weight)``: the intercept and one weight per term."""
    names = [t.name for t in card.terms]
    # The reduced table is small and read once per optimizer step; checkpoint
    # it to the shared folder so each step reads it instead of the panel.
    shared_work_dir(spark)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(counts).checkpoint()
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                               standardization=False, maxIter=max_iter, tol=tol).fit(data)
    weights = [("intercept", float(model.intercept))]
    weights += [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(weights, "term string, weight double")


def refit_scorecard(staged_performance: DataFrame, staged_origination: DataFrame,
                    card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    scored = score_loan_months(staged_performance, staged_origination, card)
    counts = pattern_counts(term_indicators(scored, card), card)
    return fit_weights(staged_performance.sparkSession, counts, card)


def mean_log_loss(indicators: DataFrame, weights: dict[str, float],
                  card: Scorecard = DEFAULT_SCORECARD) -> float:
    """Mean log loss of ``weights`` on the indicator rows."""
    z = F.lit(weights["intercept"])
    for t in card.terms:
        z = z + F.col(t.name) * F.lit(weights[t.name])
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    eps = 1e-15
    loss = -(F.col("label") * F.log(F.greatest(p, F.lit(eps)))
             + (F.lit(1.0) - F.col("label")) * F.log(F.greatest(F.lit(1.0) - p, F.lit(eps))))
    return float(indicators.agg(F.avg(loss)).first()[0])
