"""Is the default scorecard still good?  Ranking, accuracy and drift per month.

The area under the ROC curve is the chance that a loan-month that defaulted got a higher
prediction than one that did not.  It is counted exactly from how many of each kind share a
prediction and how many lie below it, without comparing pairs.  Predictions are first cut into
bands: a running total over the bands, then one within each band, so that no task sorts all
loans of a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.operators.analytics import CALIBRATION_BOUNDS

MONTH = "month_reporting"
#: Equal parts of [0, 1] that the predictions of a month are sorted in.
SORTED_PARTS = 4096
#: A smaller share of a month's loans counts as this one, so that drift stays finite.
SMALLEST_SHARE = 0.0001
_EXACT = "decimal(38,0)"


def ranking_quality(labelled: DataFrame) -> DataFrame:
    """``auc`` per month over rows with a ``prediction`` and a ``label``; NULL without both labels."""
    part = F.floor(F.col("prediction") * SORTED_PARTS)
    ties = (labelled.where("label is not null").groupBy(MONTH, part.alias("part"), "prediction")
            .agg(F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good")))
    parts = ties.groupBy(MONTH, "part").agg(F.sum("good").alias("good"))
    lower_parts = Window.partitionBy(MONTH).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(MONTH, "part", F.coalesce(F.sum("good").over(lower_parts), F.lit(0)).alias("before"))
    lower = Window.partitionBy(MONTH, "part").orderBy("prediction").rowsBetween(Window.unboundedPreceding, -1)
    within = ties.withColumn("within", F.coalesce(F.sum("good").over(lower), F.lit(0)))
    # Each pair counts twice, so that a tie is a whole number too.
    won = F.col("bad").cast("decimal(19,0)") * (2 * (F.col("before") + F.col("within")) + F.col("good"))
    total = within.join(parts, [MONTH, "part"]).groupBy(MONTH).agg(
        F.sum(won.cast(_EXACT)).cast("double").alias("won"), F.sum("bad").cast("double").alias("bad"),
        F.sum("good").cast("double").alias("good"))
    pairs = F.col("bad") * F.col("good")
    return total.select(MONTH, F.when(pairs > 0, F.col("won") / 2 / pairs).alias("auc"))


def _bands() -> list[Column]:
    """Which band of the calibration report a prediction lies in."""
    p = F.col("prediction")
    return [(p >= low) & (p < high) for low, high in zip(CALIBRATION_BOUNDS, [*CALIBRATION_BOUNDS[1:], 2.0])]


def monitor_scorecard(scored: DataFrame) -> DataFrame:
    """Per month: scored ``rows``, ``defaults``, ``auc``, ``log_loss`` and ``psi``.

    ``scored`` is the output of ``score_loan_months``.  ``psi`` measures how far the mix of
    predictions has moved since the earliest month.
    """
    rows = scored.where("scored").select(MONTH, "prediction", F.col("ever_bad_one_year_default").alias("label"))
    loss = -F.when(F.col("label") == 1, F.log("prediction")).when(F.col("label") == 0, F.log1p(-F.col("prediction")))
    names = [f"band_{i}" for i in range(len(CALIBRATION_BOUNDS))]
    months = rows.groupBy(MONTH).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("defaults"), F.avg(loss).alias("log_loss"),
        *[F.count_if(b).alias(n) for b, n in zip(_bands(), names)])
    # One row per month from here on.
    shares = months.select("*", F.array(*[
        F.greatest(F.col(n) / F.col("rows"), F.lit(SMALLEST_SHARE)) for n in names]).alias("shares"))
    every = shares.agg(F.array_sort(F.collect_list(F.struct(MONTH, "rows", "defaults", "log_loss", "shares"))).alias("months"))
    beside_first = every.select(F.explode("months").alias("m"), F.get("months", F.lit(0))["shares"].alias("at_first"))
    moved = F.zip_with("shares", "at_first", lambda p, q: (p - q) * F.log(p / q))
    return (beside_first.select("m.*", "at_first").join(ranking_quality(rows), MONTH, "left")
            .select(MONTH, "rows", "defaults", "auc", "log_loss",
                    F.aggregate(moved, F.lit(0.0), lambda a, b: a + b).alias("psi")))
