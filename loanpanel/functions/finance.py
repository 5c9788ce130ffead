"""Loan arithmetic on columns.  Rates are percent per year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def monthly_int_rate(rate: Column | str) -> Column:
    """Monthly rate as a fraction: ``rate / 100 / 12``."""
    return _col(rate) / 100 / 12


def monthly_interest(principal: Column | str, rate: Column | str) -> Column:
    """One month of simple interest, ``principal * (rate / 100) / 12``.

    Evaluated left to right in that order so results match a plain SQL
    expression of the same formula bit for bit.
    """
    return _col(principal) * (_col(rate) / 100) / 12


def monthly_payment(principal: Column | str, rate: Column | str, term: Column | str) -> Column:
    """Level principal-and-interest payment of an amortizing loan.

    ``P * r * (1 + r)^n / ((1 + r)^n - 1)`` with ``r`` the monthly rate and
    ``n`` the term in months; ``P / n`` at a zero rate.  NULL when an input
    is NULL or the term is not positive.
    """
    p, n = _col(principal).cast("double"), _col(term)
    r = monthly_int_rate(rate)
    growth = F.pow(F.lit(1.0) + r, n)
    return (
        F.when(p.isNull() | r.isNull() | n.isNull() | (n <= 0), F.lit(None).cast("double"))
        .when(r == 0, p / n)
        .otherwise(p * r * growth / (growth - F.lit(1.0)))
    )


def payment_ratio(original_upb: Column | str, current_upb: Column | str) -> Column:
    """Share of the original principal repaid; NULL for a zero or NULL original."""
    o, c = _col(original_upb), _col(current_upb)
    return F.try_divide(o - c, F.when(o != 0, o).cast("double"))


def logistic(z: Column | str) -> Column:
    """``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))
