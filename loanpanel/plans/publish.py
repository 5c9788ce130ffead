"""Write-audit-publish of reloaded vintage years.

Both audits run before either published table changes.  If any published
loan or loan-month of a reloaded year is missing from the reload, the step
raises with the exceptions and publishes nothing.  Otherwise the reloaded
years are replaced in published performance first and origination last, so
the "newest loaded quarter" read from origination only moves once both
tables are complete.  Parquet tables offer no multi-table transaction; a
stop between the two replacements is repaired by rerunning the step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanpanel.operators.audit import (
    AuditFailed,
    audit_exceptions,
    missing_loan_months,
    missing_loans,
    reload_years,
)
from loanpanel.sources.tables import Warehouse

EXCEPTION_SCHEMA = "check string, year int, num_exceptions bigint"


def audit_reload(published_orig: DataFrame, published_perf: DataFrame, audit_orig: DataFrame,
                 audit_perf: DataFrame, years: DataFrame | Iterable[int]) -> DataFrame:
    """Exceptions of both audits: ``(check, year, num_exceptions)``, empty when clean."""
    per_year = [
        audit_exceptions(missing).select(F.lit(name).alias("check"), "year", "num_exceptions")
        for name, missing in (("loans", missing_loans(published_orig, audit_orig, years)),
                              ("loan_months", missing_loan_months(published_perf, audit_perf, years)))]
    return per_year[0].unionByName(per_year[1])


def audit_and_publish(wh: Warehouse, published_orig: str, published_perf: str,
                      audit_orig: str, audit_perf: str,
                      years: Iterable[int] | None = None) -> list[Row]:
    """Audit the reload, then replace its years in the published tables.

    Raises :class:`AuditFailed` (carrying the exception rows) and changes
    nothing when an audit finds exceptions.  Returns the (empty) exceptions.
    """
    a_orig = wh.read(audit_orig, "origination")
    a_perf = wh.read(audit_perf, "performance")
    if years is None:
        # One value per reloaded vintage year.
        years = [r["year"] for r in reload_years(a_orig).collect()]
    years = sorted({int(y) for y in years})
    exceptions = audit_reload(wh.read(published_orig, "origination"),
                              wh.read(published_perf, "performance"), a_orig, a_perf,
                              years).collect()
    if exceptions:
        raise AuditFailed("reload lacks published keys: "
                          + ", ".join(f"{r['check']} {r['year']}: {r['num_exceptions']}"
                                      for r in exceptions), exceptions)
    wh.replace_years(published_perf, a_perf, years)
    wh.replace_years(published_orig, a_orig, years)
    return exceptions
