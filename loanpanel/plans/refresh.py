"""The daily refresh: detect a release, reload, audit, publish, rebuild, export.

1. Compare the newest quarter the release site offers with the newest one
   loaded; plan the vintage years to reload (empty plan: stop here).
2. Clear the planned years from the audit tables and load each planned
   vintage quarter from its delivered archive; stop when one has none.
3. Audit the reload against the published tables; stop before publishing
   when an audit fails.
4. Publish the reloaded years, rebuild and check the metric tables, and
   export the five metric tables last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanpanel.operators.audit import AuditFailed
from loanpanel.plans.build import build_metrics
from loanpanel.plans.ingest import AUDIT_ORIGINATION, AUDIT_PERFORMANCE, load_planned_release
from loanpanel.plans.publish import audit_and_publish
from loanpanel.sources.archives import DEFAULT_RUN_DATE
from loanpanel.sources.export import export_metrics
from loanpanel.sources.releases import (
    DEFAULT_START_YEAR,
    latest_loaded_quarter,
    latest_published_quarter,
    plan_backfill,
)
from loanpanel.sources.tables import Warehouse

PLAN_SCHEMA = "year int, last_quarter int"
METRIC_TABLE_NAMES = ["m_principal", "m_loans_number", "m_loss", "m_interest", "m_portfolio_risk"]


@dataclass
class RefreshResult:
    plan: DataFrame
    status: str
    detail: str = ""


def daily_release_refresh(wh: Warehouse, release_pages: DataFrame, archives: DataFrame,
                          export_target: str, published_orig: str = "origination",
                          published_perf: str = "performance",
                          start_year: int = DEFAULT_START_YEAR,
                          run_date: dt.date = DEFAULT_RUN_DATE,
                          raise_on_audit_failure: bool = False) -> RefreshResult:
    """Run the refresh; ``status`` is 'up_to_date', 'incomplete', 'audit_failed' or 'published'."""
    loaded = latest_loaded_quarter(wh.read(published_orig, "origination"))
    plan_df = plan_backfill(latest_published_quarter(release_pages), loaded, start_year)
    # One row per vintage year to reload.
    plan_rows = plan_df.collect()
    plan = wh.spark.createDataFrame([tuple(r) for r in plan_rows], PLAN_SCHEMA)
    if not plan_rows:
        return RefreshResult(plan, "up_to_date")

    years = [r["year"] for r in plan_rows]
    release = load_planned_release(wh, [(r["year"], r["last_quarter"]) for r in plan_rows],
                                   archives, run_date)
    if release.absent:
        return RefreshResult(plan, "incomplete", f"no usable archive for {', '.join(release.absent)}")

    try:
        audit_and_publish(wh, published_orig, published_perf, AUDIT_ORIGINATION,
                          AUDIT_PERFORMANCE, years)
    except AuditFailed as failure:
        if raise_on_audit_failure:
            raise
        return RefreshResult(plan, "audit_failed", str(failure))

    built = build_metrics(wh, wh.read(published_orig, "origination"),
                          wh.read(published_perf, "performance"))
    export_metrics(wh.spark, {n: built.tables[n] for n in METRIC_TABLE_NAMES}, export_target)
    return RefreshResult(plan, "published")
