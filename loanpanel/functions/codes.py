"""Delinquency statuses and zero-balance codes.

``current_delinquency_status`` is text: months past due (``'0'``, ``'1'``, ...)
or ``'RA'`` once the property was acquired (REO).  ``zero_balance_code`` says
why a balance went to zero: ``01`` paid off, ``02`` third-party sale, ``03``
short sale, ``09`` REO disposition, ``15`` note sale, ``96`` repurchase.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that count as performing (not in default), compared as text.
PERFORMING_STATUSES = ["0", "1", "2"]
# Zero-balance codes that end a loan through default.
DEFAULT_ZERO_BALANCE_CODES = ["02", "03", "09", "15"]
# Zero-balance code of a loan paid off in full.
PAID_OFF_CODE = "01"

_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_default(status: Column | str, zero_balance_code: Column | str) -> Column:
    """1 when a loan-month is in default, else 0; never NULL.

    A status other than '0', '1' or '2' (so 'RA', '3', 'XX' or '') counts,
    as does a default zero-balance code.  A NULL status falls through to
    the code.
    """
    s, z = _col(status), _col(zero_balance_code)
    return (
        F.when(s.isNotNull() & ~s.isin(PERFORMING_STATUSES), F.lit(1))
        .when(z.isin(DEFAULT_ZERO_BALANCE_CODES), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def is_whole_number(status: Column | str) -> Column:
    """True when the status is a run of ASCII digits (NULL for NULL)."""
    return _col(status).rlike(_DIGITS)


def months_past_due(status: Column | str) -> Column:
    """The status as an integer.

    Under ANSI mode this raises on text such as 'RA'; filter such rows
    first, as every caller does.
    """
    return _col(status).cast("int")


def delinquency_bucket(status: Column | str) -> Column:
    """Roll-rate bucket of a status: current, 30, 60, 90+, reo or unknown.

    Only a text of digits is read as a number; ' 1', NULL and 'XX' are
    'unknown'.
    """
    s = _col(status)
    return (
        F.when(s == "RA", F.lit("reo"))
        .when(s.rlike(r"\A0+\z"), F.lit("current"))
        .when(s.rlike(r"\A0*1\z"), F.lit("30"))
        .when(s.rlike(r"\A0*2\z"), F.lit("60"))
        .when(is_whole_number(s), F.lit("90+"))
        .otherwise(F.lit("unknown"))
    )


def quarter_token_parts(token: Column | str) -> tuple[Column, Column]:
    """Split a ``YYYYQn`` token into integer year and quarter columns."""
    t = _col(token)
    return F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 1).cast("int")
