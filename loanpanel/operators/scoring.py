"""One-year default probability from a sparse additive scorecard.

The card is a fixed logistic model trained elsewhere: an intercept plus
fourteen threshold or indicator terms over ten inputs.  Scoring covers the
performing loan-months (not in default) from the scoring start month on.
The look-back features only see those rows: earlier or defaulted months are
never inside a frame.

Everything is built from built-in column expressions; the features need a
single per-loan window, and the join to origination is a plain equi-join on
``loan_num`` that lands on the same partitioning as that window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.codes import months_past_due
from loanpanel.functions.finance import logistic, payment_ratio
from loanpanel.operators.labels import label_defaults, latest_month, loan_window
from loanpanel.operators.versions import latest_loan_months, latest_loans

# First reporting month that is scored (inclusive).
SCORING_START = dt.date(2021, 1, 31)
# Rows in the trailing feature frame, the current one included.
LOOKBACK_ROWS = 12

# Loan attributes the scorecard takes from origination.
LOAN_ATTRIBUTES = ["prepay_penalty", "cltv", "credit_score", "num_borrowers", "upb"]
# Loan-month inputs the scorecard takes from performance.
LOAN_MONTH_INPUTS = ["current_actual_upb", "current_delinquency_status", "zero_balance_code",
                     "payment_deferral", "borrower_assistance_status_code"]

FEATURE_COLUMNS = [
    "borrower_assistance_status_code", "payment_deferral", "prepay_penalty", "cltv",
    "credit_score", "payment_ratio", "delinquency_status", "num_borrowers",
    "max_delinquency_status_yoy", "delinquency_status_2_count_yoy",
]


@dataclass(frozen=True)
class Term:
    """A scorecard term: ``weight`` when ``feature op value`` holds, else 0.

    ``op`` is ``'=='``, ``'<='`` or ``'is_null'``.  A NULL feature makes a
    comparison term 0.
    """
    name: str
    feature: str
    op: str
    value: object
    weight: float

    def condition(self, features: dict[str, Column] | None = None) -> Column:
        c = (features or {}).get(self.feature, F.col(self.feature))
        if self.op == "is_null":
            return c.isNull()
        if self.op == "==":
            return c == F.lit(self.value)
        if self.op == "<=":
            return c <= F.lit(self.value)
        raise ValueError(f"unknown operator {self.op!r}")


@dataclass(frozen=True)
class Scorecard:
    intercept: float
    terms: tuple[Term, ...]


# The default scorecard: intercept, then the fourteen terms in order.
DEFAULT_SCORECARD = Scorecard(
    intercept=-2.82531915031764,
    terms=(
        Term("t1", "borrower_assistance_status_code", "==", "R", 1.1300736179557895),
        Term("t2", "payment_deferral", "==", "Y", 0.7102330370749436),
        Term("t3", "prepay_penalty", "==", "Y", 0.2445560085700683),
        Term("t4", "cltv", "is_null", None, 0.6243996910665761),
        Term("t5", "credit_score", "<=", 700, 0.342532931496905),
        Term("t6", "credit_score", "<=", 750, 0.30011853258974325),
        Term("t7", "credit_score", "<=", 800, 0.6754464719390741),
        Term("t8", "payment_ratio", "<=", 0.04, 0.2275324032429015),
        Term("t9", "payment_ratio", "<=", 0.06, 0.24891666097736245),
        Term("t10", "payment_ratio", "<=", 0.11, 0.453543993793661),
        Term("t11", "delinquency_status", "<=", 1, -1.7910298493949692),
        Term("t12", "num_borrowers", "<=", 2, 0.6485398699883044),
        Term("t13", "max_delinquency_status_yoy", "<=", 2, -1.86271968782344),
        Term("t14", "delinquency_status_2_count_yoy", "<=", 1, -0.5157846201670598),
    ),
)


def scoring_population(labelled: DataFrame, start: dt.date = SCORING_START) -> Column:
    """True for loan-months that are scored: not in default, from ``start`` on."""
    return (F.col("curr_default") == 0) & (F.col("month_reporting") >= F.lit(start))


def attach_origination(loan_months: DataFrame, loans: DataFrame, how: str = "inner") -> DataFrame:
    """Add the scorecard's loan attributes; ``loans`` has one row per loan_num.

    Inner by default, so loan-months of loans without origination drop out.
    No broadcast is forced: at full scale the loan table has tens of millions
    of rows, and adaptive execution broadcasts it only when it is small.
    """
    return loan_months.join(loans.select("loan_num", *LOAN_ATTRIBUTES), "loan_num", how)


def add_features(df: DataFrame, partition: tuple[str, ...] = ("loan_num",),
                 mask: Column | None = None) -> DataFrame:
    """The ten scorecard inputs; frames run over ``partition`` in month order.

    ``mask`` marks the rows whose status is read as a number; other rows
    (such as 'RA') get a NULL ``delinquency_status`` instead of failing the
    cast.
    """
    trailing = loan_window(*partition).rowsBetween(-(LOOKBACK_ROWS - 1), 0)
    status = F.col("current_delinquency_status")
    numeric = months_past_due(status if mask is None else F.when(mask, status))
    return (
        df.withColumn("payment_ratio", payment_ratio("upb", "current_actual_upb"))
        .withColumn("delinquency_status", numeric)
        .withColumn("max_delinquency_status_yoy", F.max("delinquency_status").over(trailing))
        .withColumn("delinquency_status_2_count_yoy",
                    F.sum(F.when(status == "2", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
                    .over(trailing))
    )


def add_terms(df: DataFrame, card: Scorecard = DEFAULT_SCORECARD) -> DataFrame:
    """One column per term holding its contribution, plus ``intercept`` and ``logit``."""
    cols = {"intercept": F.lit(card.intercept).cast("double")}
    for t in card.terms:
        cols[t.name] = F.when(t.condition(), F.lit(t.weight)).otherwise(F.lit(0.0))
    logit = F.col("intercept")
    for t in card.terms:
        logit = logit + F.col(t.name)
    return df.withColumns(cols).withColumn("logit", logit)


def score_loan_months(
    staged_performance: DataFrame,
    staged_origination: DataFrame,
    card: Scorecard = DEFAULT_SCORECARD,
    start: dt.date = SCORING_START,
) -> DataFrame:
    """Every loan-month with its labels and, where scored, features and prediction.

    ``scored`` is true for performing loan-months from ``start`` on whose loan
    has an origination row.  Feature frames are partitioned by
    ``(loan_num, scored)``, so they only see scored rows, while the look-ahead
    labels were computed over all of a loan's rows first.  Both windows and
    the join share the ``loan_num`` partitioning, so the panel is shuffled
    once after the version pick.
    """
    lm = latest_loan_months(staged_performance, LOAN_MONTH_INPUTS)
    return score_from_loan_months(lm, latest_month(staged_performance),
                                  latest_loans(staged_origination, LOAN_ATTRIBUTES), card, start)


def score_from_loan_months(lm: DataFrame, latest: Column, loans: DataFrame,
                           card: Scorecard = DEFAULT_SCORECARD,
                           start: dt.date = SCORING_START) -> DataFrame:
    """:func:`score_loan_months` over one row per loan-month and one per loan."""
    labelled = label_defaults(lm, latest)
    loans = loans.select("loan_num", *LOAN_ATTRIBUTES).withColumn("__has_loan", F.lit(True))
    joined = labelled.join(loans, "loan_num", "left")
    joined = joined.withColumn(
        "scored", scoring_population(joined, start) & F.col("__has_loan").isNotNull())
    feats = add_features(joined, partition=("loan_num", "scored"), mask=F.col("scored"))
    termed = add_terms(feats, card)
    return termed.withColumn(
        "prediction", F.when(F.col("scored"), logistic(F.col("logit")))).drop("__has_loan")


def align_predictions(labels: DataFrame, predictions: DataFrame, how: str = "inner") -> DataFrame:
    """Labels next to predictions of the same loan-month.

    For tables built separately, such as the predictions of two models;
    :func:`score_loan_months` gives labels and predictions side by side without a join.
    """
    return labels.join(predictions, ["loan_num", "month_reporting"], how)


def default_features(staged_performance: DataFrame, staged_origination: DataFrame,
                     start: dt.date = SCORING_START) -> DataFrame:
    s = score_loan_months(staged_performance, staged_origination, start=start)
    return s.where("scored").select("loan_num", "month_reporting", *FEATURE_COLUMNS)


def scorecard_terms(staged_performance: DataFrame, staged_origination: DataFrame,
                    card: Scorecard = DEFAULT_SCORECARD, start: dt.date = SCORING_START) -> DataFrame:
    s = score_loan_months(staged_performance, staged_origination, card, start)
    return s.where("scored").select("loan_num", "month_reporting", "intercept",
                                    *[t.name for t in card.terms], "logit")


def predict_default(staged_performance: DataFrame, staged_origination: DataFrame,
                    card: Scorecard = DEFAULT_SCORECARD, start: dt.date = SCORING_START) -> DataFrame:
    s = score_loan_months(staged_performance, staged_origination, card, start)
    return s.where("scored").select("loan_num", "month_reporting", "prediction")


def loan_months_with_origination(staged_performance: DataFrame,
                                 staged_origination: DataFrame) -> DataFrame:
    """Loan-months enriched with the scorecard's loan attributes (inner join)."""
    lm = latest_loan_months(staged_performance, ["current_delinquency_status"])
    loans = latest_loans(staged_origination, LOAN_ATTRIBUTES)
    out = attach_origination(lm, loans)
    return out.select("loan_num", "month_reporting", "current_actual_upb",
                      "current_delinquency_status", *LOAN_ATTRIBUTES)
