"""Default labels per loan-month.

``curr_default`` says whether a loan-month is in default now.
``ever_bad_one_year_default`` says whether it defaults within the next twelve
reported rows; it is censored (NULL) where the outcome period has not fully
elapsed before the latest month of the whole table, and NULL on a loan's last
row, whose look-ahead frame is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.codes import is_default
from loanpanel.functions.dates import shift_months
from loanpanel.operators.versions import latest_loan_months

DEFAULT_HORIZON = 12

LABEL_INPUTS = ["current_delinquency_status", "zero_balance_code"]


def loan_window(*partition: str) -> Window:
    """A loan's rows in month order."""
    return Window.partitionBy(*(partition or ("loan_num",))).orderBy("month_reporting")


def latest_month(staged_performance: DataFrame) -> Column:
    """The table-wide latest reporting month as a scalar subquery.

    Computed once by an aggregate with partial aggregation, instead of an
    empty ``OVER ()`` window that would move the table into one partition.
    """
    return staged_performance.select(F.max("month_reporting")).scalar()


def with_current_default(loan_months: DataFrame) -> DataFrame:
    return loan_months.withColumn(
        "curr_default", is_default("current_delinquency_status", "zero_balance_code"))


def label_defaults(loan_months: DataFrame, latest: Column, horizon: int = DEFAULT_HORIZON,
                   partition: tuple[str, ...] = ("loan_num",)) -> DataFrame:
    """Add ``curr_default`` and ``ever_bad_one_year_default`` to one row per loan-month."""
    w = loan_window(*partition)
    df = with_current_default(loan_months)
    ahead = F.max("curr_default").over(w.rowsBetween(1, horizon))
    censored = F.col("month_reporting") > shift_months(latest, -horizon)
    return df.withColumn("ever_bad_one_year_default",
                         F.when(~censored, ahead).cast("int"))


def actual_defaults(staged_performance: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Current and censored one-year default flags per loan-month."""
    lm = latest_loan_months(staged_performance, LABEL_INPUTS)
    labelled = label_defaults(lm, latest_month(staged_performance), horizon)
    return labelled.select("loan_num", "month_reporting", "curr_default",
                           "ever_bad_one_year_default")
