"""Column checks: a check is a query whose rows are the violations.

``violations_by_value`` reports one row per checked column and offending
value with the number of rows holding it, in the shape
``(table_name, column, value, rows)``.  All columns of a table are checked
in one scan: each row is fanned out into one (column, value) entry per
checked column, violations are kept and counted with partial aggregation.

``run_checks`` evaluates a whole suite of declared checks and reports one
row per check with its failure count, 0 meaning pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "column", "value", "rows"]


def _accepted(values: Sequence) -> Callable[[Column], Column]:
    return lambda c: c.isNotNull() & ~c.isin(list(values))


# A violation predicate per check kind.  NULL passes every check but not_null;
# NaN is ordered above every number, as Spark orders it.
CHECKS: dict[str, Callable[..., Callable[[Column], Column]]] = {
    "not_null": lambda: (lambda c: c.isNull()),
    "accepted_values": _accepted,
    "accepted_values_with_null": _accepted,
    "positive": lambda: (lambda c: c <= 0),
    "not_negative": lambda: (lambda c: c < 0),
    "negative_or_zero": lambda: (lambda c: c > 0),
    "valid_probability": lambda: (lambda c: (c < 0) | (c > 1)),
    "even": lambda: (lambda c: F.pmod(c, F.lit(2)) == 1),
    "odd": lambda: (lambda c: F.pmod(c, F.lit(2)) == 0),
}


def predicate(check: str, *args) -> Callable[[Column], Column]:
    if check == "unique":
        raise ValueError("unique is checked by grouping, not by a row predicate")
    return CHECKS[check](*args)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def violations_by_value(df: DataFrame, table_name: str, columns: Sequence[str], check: str,
                        *args) -> DataFrame:
    """Offending values of ``check`` over ``columns`` with their row counts."""
    if check == "unique":
        return duplicates(df, table_name, columns)
    bad = predicate(check, *args)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), _as_text(F.col(c)).alias("value"),
                 F.coalesce(bad(F.col(c)), F.lit(False)).alias("bad"))
        for c in columns])
    fanned = df.select(F.explode(entries).alias("e")).select("e.*").where("bad")
    return (fanned.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column", "value", "rows"))


def duplicates(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Non-NULL values seen in more than one row, exact comparison."""
    parts = []
    for c in columns:
        parts.append(
            df.where(F.col(c).isNotNull()).groupBy(F.col(c)).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column"),
                    _as_text(F.col(c)).alias("value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Composite keys seen in more than one row; a NULL key part counts as a value.

    ``column`` names the key columns joined by ',' and ``value`` their values
    joined by '|'.  One grouping with partial aggregation.
    """
    joined = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("column"),
                    joined.alias("value"), "rows"))


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    check: str
    args: tuple = field(default_factory=tuple)


def _single_row_checks(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of row-predicate checks on one table, in one aggregate pass."""
    aggs = [F.count_if(F.coalesce(predicate(k.check, *k.args)(F.col(k.column)), F.lit(False)))
            .alias(f"c{i}") for i, k in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(k.table).alias("table_name"), F.lit(k.column).alias("column"),
                 F.lit(k.check).alias("check"), F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, k in enumerate(checks)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def run_checks(tables: dict[str, DataFrame], suite: Sequence[Check]) -> DataFrame:
    """One row per check: ``(table_name, column, check, failures)``.

    Row-predicate checks of a table share one aggregate pass; ``unique``
    counts distinct repeated values with a grouping.
    """
    parts = []
    for table in dict.fromkeys(k.table for k in suite):
        checks = [k for k in suite if k.table == table and k.check != "unique"]
        if checks:
            parts.append(_single_row_checks(tables[table], table, checks))
        for k in suite:
            if k.table == table and k.check == "unique":
                dup = duplicates(tables[table], table, [k.column])
                parts.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(table).alias("table_name"), F.lit(k.column).alias("column"),
                    F.lit("unique").alias("check"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The thirty declared checks on the staged, label, prediction and metric tables.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("stg_origination", "loan_num", "unique"),
    Check("stg_origination", "loan_num", "not_null"),
    Check("stg_origination", "int_rate", "not_negative"),
    Check("stg_origination", "credit_score", "positive"),
    Check("stg_origination", "upb", "positive"),
    Check("stg_performance", "loan_num", "not_null"),
    Check("stg_performance", "month_reporting", "not_null"),
    Check("actual_defaults", "loan_num", "not_null"),
    Check("actual_defaults", "curr_default", "accepted_values", ((0, 1),)),
    Check("actual_defaults", "ever_bad_one_year_default", "accepted_values_with_null", ((0, 1),)),
    Check("predictions", "loan_num", "not_null"),
    Check("predictions", "prediction", "not_null"),
    Check("predictions", "prediction", "valid_probability"),
    Check("m_principal", "month_reporting", "not_null"),
    Check("m_principal", "total_current_upb", "not_null"),
    Check("m_principal", "total_current_upb", "positive"),
    Check("m_loans_number", "month_reporting", "not_null"),
    Check("m_loans_number", "total_loans", "not_null"),
    Check("m_loans_number", "total_loans", "positive"),
    Check("m_interest", "month_reporting", "not_null"),
    Check("m_interest", "total_monthly_interest", "not_null"),
    Check("m_interest", "total_monthly_interest", "not_negative"),
    Check("m_loss", "month_reporting", "not_null"),
    Check("m_loss", "total_monthly_loss", "not_null"),
    Check("m_loss", "total_monthly_loss", "negative_or_zero"),
    Check("m_portfolio_risk", "current_default_rate", "valid_probability"),
    Check("m_portfolio_risk", "ever_bad_one_year_default_rate", "valid_probability"),
    Check("m_portfolio_risk", "predicted_ever_bad_one_year_default_rate", "valid_probability"),
    Check("m_portfolio_risk", "current_default_rate", "not_null"),
    Check("m_portfolio_risk", "predicted_ever_bad_one_year_default_rate", "not_null"),
)
