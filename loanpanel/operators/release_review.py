"""What a new release changed, and whether its loan histories are whole.

A reload replaces whole vintage years, so corrections to earlier figures
arrive unannounced.  These reports show them before or after publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.codes import is_whole_number
from loanpanel.operators.audit import LOAN_KEY, LOAN_MONTH_KEY
from loanpanel.operators.labels import loan_window
from loanpanel.operators.versions import latest_loan_months, latest_versions

MONTH = "month_reporting"
LINEAGE = ("year", "quarter", "date")


def changed_values(published: DataFrame, reload: DataFrame, keys: list[str]) -> DataFrame:
    """Per vintage year and column, keys whose value differs between two raw tables.

    One row per key is kept on each side before a single join.  All columns are
    counted in one pass, so only a row per year leaves each task.
    """
    columns = [c for c in published.columns if c not in (*keys, *LINEAGE)]
    old = latest_versions(published, keys).select(*keys, "year", F.struct(*columns).alias("old"))
    new = latest_versions(reload, keys).select(*keys, F.struct(*columns).alias("new"))
    counts = old.join(new, keys).groupBy("year").agg(
        F.count(F.lit(1)).alias("compared"),
        *[F.count_if(~F.col("old")[c].eqNullSafe(F.col("new")[c])).alias(f"n_{c}") for c in columns])
    per_column = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("changed"))
                                     for c in columns]))
    return (counts.select("year", "compared", per_column.alias("c")).where("c.changed > 0")
            .select("year", "c.column", "c.changed", "compared"))


def release_corrections(origination: DataFrame, performance: DataFrame, new_origination: DataFrame,
                        new_performance: DataFrame) -> DataFrame:
    """Values that a reload changed in loans and loan-months published before."""
    parts = [changed_values(old, new, keys).select(F.lit(name).alias("table_name"), "*")
             for name, old, new, keys in (
                 ("origination", origination, new_origination, LOAN_KEY),
                 ("performance", performance, new_performance, LOAN_MONTH_KEY))]
    return parts[0].unionByName(parts[1])


def history_breaks(staged_performance: DataFrame) -> DataFrame:
    """Breaks between consecutive reports of a loan, one row per problem.

    * ``gap``: at least one calendar month between the two reports is missing;
    * ``after_close``: the loan reports although an earlier row closed it;
    * ``status_jump``: the months past due rose by more than the months that passed.

    Rows without a valid reporting month have no place in a history and are
    left out.
    """
    lm = latest_loan_months(staged_performance, ["current_delinquency_status", "zero_balance_code"])
    loan, status = loan_window(), F.col("current_delinquency_status")
    rows = lm.where(F.col(MONTH).isNotNull()).select(
        "loan_num", MONTH, status.alias("status"), F.lag(MONTH).over(loan).alias("previous_month"),
        F.lag(status).over(loan).alias("previous_status"),
        F.count("zero_balance_code").over(loan.rowsBetween(Window.unboundedPreceding, -1)).alias("closings"))

    def months(c: str) -> Column:
        return F.year(c) * 12 + F.month(c)

    def rise(kind: str) -> Column:
        return (F.col("status").try_cast(kind) - F.col("previous_status").try_cast(kind)).cast("double")

    passed = months(MONTH) - months("previous_month")
    # Statuses of more digits than a decimal holds are compared as doubles.
    jumped = F.when(is_whole_number("status") & is_whole_number("previous_status"),
                    F.coalesce(rise("decimal(37,0)"), rise("double")) > passed)
    problems = F.filter(F.array(F.when(passed > 1, "gap"), F.when(F.col("closings") > 0, "after_close"),
                                F.when(jumped, "status_jump")), lambda p: p.isNotNull())
    return (rows.where(F.col("previous_month").isNotNull())
            .select("loan_num", MONTH, F.explode(problems).alias("problem"), "previous_month"))
