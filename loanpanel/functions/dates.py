"""Reporting-month helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(yyyymm: Column | str) -> Column:
    """Last day of the month named by the first six characters (``YYYYMM``).

    Characters after the sixth are ignored: ``'202402'`` gives 2024-02-29.
    Text that is not a month gives NULL instead of failing the job.  Built
    from integer parts, which is cheaper per row than a date-pattern parse.
    """
    c = F.col(yyyymm) if isinstance(yyyymm, str) else yyyymm
    head = F.substring(c, 1, 6)
    year = F.substring(head, 1, 4).try_cast("int")
    month = F.substring(head, 5, 2).try_cast("int")
    valid = head.rlike(r"\A[0-9]{6}\z")
    return F.when(valid & (month >= 1) & (month <= 12) & (year >= 1),
                  F.last_day(F.make_date(year, month, F.lit(1))))


def shift_months(d: Column | str, months: int) -> Column:
    """Calendar-month shift that clips to the end of a shorter month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.add_months(c, months)
