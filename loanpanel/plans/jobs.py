"""Entry points over a snapshot directory of tables: ``job(spark, tables_dir)``.

Read-only jobs return a lazy DataFrame.  Jobs that change tables first load
the snapshot's published tables into a fresh warehouse in the shared work
folder (the snapshot itself is never written), run the operation, and
return a summary read back from the tables they changed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.operators import audit, metrics, quality
from loanpanel.operators.audit import AuditFailed
from loanpanel.operators.refit import refit_scorecard
from loanpanel.operators.training import train_default_model
from loanpanel.plans import reports
from loanpanel.plans.build import build_metrics
from loanpanel.plans.incremental import build_mergeable_metrics, refresh_metrics
from loanpanel.plans.ingest import audit_table_counts, ingest_archives, load_planned_release
from loanpanel.plans.publish import EXCEPTION_SCHEMA, audit_and_publish, audit_reload
from loanpanel.plans.refresh import METRIC_TABLE_NAMES, daily_release_refresh
from loanpanel.sources import archives as arc
from loanpanel.sources import releases
from loanpanel.sources.export import export_metrics
from loanpanel.sources.snapshot import read_table, staged_origination, staged_performance
from loanpanel.sources.tables import Warehouse, shared_work_dir

log = logging.getLogger(__name__)


# -- audits ----------------------------------------------------------------
def _reload_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reload_years(read_table(spark, tables_dir, "origination_reload"))


def missing_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published loans of the reloaded years that the reload lacks."""
    return audit.missing_loans(read_table(spark, tables_dir, "origination"),
                               read_table(spark, tables_dir, "origination_reload"),
                               _reload_years(spark, tables_dir))


def missing_loan_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published loan-months of the reloaded years that the reload lacks."""
    return audit.missing_loan_months(read_table(spark, tables_dir, "performance"),
                                     read_table(spark, tables_dir, "performance_reload"),
                                     _reload_years(spark, tables_dir))


def audit_exceptions_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing published loans counted per vintage year."""
    return audit.audit_exceptions(missing_loans_job(spark, tables_dir))


def audit_exceptions_loan_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing published loan-months counted per vintage year."""
    return audit.audit_exceptions(missing_loan_months_job(spark, tables_dir))


def assert_no_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan audit as a gate: whether it failed and the number of rows found."""
    found = 0
    try:
        audit.assert_no_rows(audit_exceptions_loans_job(spark, tables_dir), "loan audit")
    except AuditFailed as failure:
        found = failure.n_rows
    return spark.createDataFrame([(found > 0, found)], "failed boolean, n_rows bigint")


def assert_all_true_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate on monthly principal being positive in every month."""
    principal = reports.monthly_principal_report(spark, tables_dir)
    return audit.all_true(principal.withColumn("ok", F.col("total_current_upb") > 0))


# -- column checks -----------------------------------------------------------
def _labels(spark, tables_dir):
    return reports.actual_defaults_report(spark, tables_dir)


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL loan keys and reporting months in the staged tables."""
    perf = quality.violations_by_value(staged_performance(spark, tables_dir), "stg_performance",
                                       ["loan_num", "month_reporting"], "not_null")
    orig = quality.violations_by_value(staged_origination(spark, tables_dir), "stg_origination",
                                       ["loan_num"], "not_null")
    return perf.unionByName(orig)


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan numbers that repeat in staged origination."""
    return quality.violations_by_value(staged_origination(spark, tables_dir), "stg_origination",
                                       ["loan_num"], "unique")


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current default flags outside 0 and 1."""
    return quality.violations_by_value(_labels(spark, tables_dir), "actual_defaults",
                                       ["curr_default"], "accepted_values", (0, 1))


def check_accepted_values_with_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-year default labels outside 0, 1 and NULL."""
    return quality.violations_by_value(_labels(spark, tables_dir), "actual_defaults",
                                       ["ever_bad_one_year_default"],
                                       "accepted_values_with_null", (0, 1))


def check_positive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit scores and original balances that are zero or negative."""
    return quality.violations_by_value(staged_origination(spark, tables_dir), "stg_origination",
                                       ["credit_score", "upb"], "positive")


def check_not_negative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative interest rates."""
    return quality.violations_by_value(staged_origination(spark, tables_dir), "stg_origination",
                                       ["int_rate"], "not_negative")


def check_negative_or_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose realized loss total is a gain."""
    return quality.violations_by_value(reports.monthly_loss_report(spark, tables_dir), "m_loss",
                                       ["total_monthly_loss"], "negative_or_zero")


def check_valid_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions outside [0, 1]."""
    return quality.violations_by_value(reports.predict_default_report(spark, tables_dir),
                                       "predictions", ["prediction"], "valid_probability")


def check_even_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odd loan terms (negative odd values included)."""
    return quality.violations_by_value(staged_origination(spark, tables_dir), "stg_origination",
                                       ["loan_term"], "even")


def check_odd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even unit counts (zero included)."""
    return quality.violations_by_value(staged_origination(spark, tables_dir), "stg_origination",
                                       ["num_units"], "odd")


# -- releases ----------------------------------------------------------------
def latest_published_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest vintage quarter linked from the fetched download pages."""
    return releases.latest_published_quarter(read_table(spark, tables_dir, "release_pages"))


def latest_loaded_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest vintage quarter in published origination."""
    return releases.latest_loaded_quarter(read_table(spark, tables_dir, "origination"))


def plan_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vintage years to reload and the last quarter of each."""
    return releases.plan_backfill(latest_published_quarter_job(spark, tables_dir),
                                  latest_loaded_quarter_job(spark, tables_dir))


# -- archives ----------------------------------------------------------------
def validate_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered archive classified as a usable zip or not, with the reason."""
    return arc.validate_archives(read_table(spark, tables_dir, "archives"))


def read_archive_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line of each valid archive's two layout members."""
    return arc.read_archive_lines(read_table(spark, tables_dir, "archives"))


def _parsed(spark, tables_dir, kind):
    lines = arc.read_archive_lines(read_table(spark, tables_dir, "archives"))
    return arc.parse_lines(lines, kind)


def parse_origination_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination lines split into the layout's 32 positional fields."""
    return _parsed(spark, tables_dir, "origination").drop("year", "quarter")


def parse_performance_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance lines split into the layout's 32 positional fields."""
    return _parsed(spark, tables_dir, "performance").drop("year", "quarter")


def conform_origination_job(spark: SparkSession, tables_dir: str,
                            run_date: dt.date = arc.DEFAULT_RUN_DATE) -> DataFrame:
    """Parsed origination lines as stored rows, lineage stamped."""
    return arc.conform(_parsed(spark, tables_dir, "origination"), "origination",
                       run_date=run_date)


# -- tables --------------------------------------------------------------------
# Warehouse tables loaded from a snapshot: (table, kind, snapshot table).
PUBLISHED_TABLES = [("origination", "origination", "origination"),
                    ("performance", "performance", "performance")]
RELOAD_TABLES = [("audit_origination", "origination", "origination_reload"),
                 ("audit_performance", "performance", "performance_reload")]


def published_warehouse(spark: SparkSession, tables_dir: str,
                        with_reload: bool = False) -> Warehouse:
    """A fresh warehouse holding the snapshot's published tables (and reloads)."""
    wh = Warehouse(spark)
    for name, kind, source in PUBLISHED_TABLES + (RELOAD_TABLES if with_reload else []):
        wh.load_snapshot(name, kind, read_table(spark, tables_dir, source))
    return wh


def reload_vintage_quarter_job(spark: SparkSession, tables_dir: str, year: int = 2024,
                               quarter: int = 1) -> DataFrame:
    """Replace vintage quarter 2024Q1 of performance with the reload's rows; rows per quarter."""
    wh = Warehouse(spark)
    wh.load_snapshot("performance", "performance", read_table(spark, tables_dir, "performance"))
    reload = read_table(spark, tables_dir, "performance_reload")
    wh.replace_quarter("performance", reload, year, quarter)
    return wh.quarter_counts("performance")


def clear_vintage_years_job(spark: SparkSession, tables_dir: str,
                            years: tuple[int, ...] = (2015, 2016)) -> DataFrame:
    """Remove whole vintage years from performance; rows per remaining quarter."""
    wh = Warehouse(spark)
    wh.load_snapshot("performance", "performance", read_table(spark, tables_dir, "performance"))
    wh.clear_years("performance", years)
    return wh.quarter_counts("performance")


def publish_vintage_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the reloaded years of performance with the reload; rows per quarter."""
    wh = Warehouse(spark)
    wh.load_snapshot("performance", "performance", read_table(spark, tables_dir, "performance"))
    reload = read_table(spark, tables_dir, "performance_reload")
    # One value per reloaded vintage year.
    years = [r["year"] for r in audit.reload_years(reload).collect()]
    wh.replace_years("performance", reload, years)
    return wh.quarter_counts("performance")


def materialize_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both staged tables as written tables; rows per table."""
    wh = Warehouse(spark)
    parts = []
    for name, staged in (("stg_origination", staged_origination(spark, tables_dir)),
                         ("stg_performance", staged_performance(spark, tables_dir))):
        written = wh.materialize(name, staged)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    return parts[0].unionByName(parts[1])


def export_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the five metric tables, export them to a serving store and report them as read back."""
    wh = Warehouse(spark)
    built = build_metrics(wh, read_table(spark, tables_dir, "origination"),
                          read_table(spark, tables_dir, "performance"))
    return export_metrics(spark, {n: built.tables[n] for n in METRIC_TABLE_NAMES},
                          f"{wh.location}_serving")


def audit_and_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exceptions found by the audit; when there are none the reload was published."""
    # The snapshot is audited as it lies, so nothing is copied for a reload that fails.
    orig, perf, new_orig, new_perf = (
        read_table(spark, tables_dir, name)
        for name in ("origination", "performance", "origination_reload", "performance_reload"))
    found = audit_reload(orig, perf, new_orig, new_perf, audit.reload_years(new_orig)).collect()
    if found:
        return spark.createDataFrame([tuple(r) for r in found], EXCEPTION_SCHEMA)
    wh = published_warehouse(spark, tables_dir, with_reload=True)
    try:
        rows = audit_and_publish(wh, "origination", "performance", "audit_origination",
                                 "audit_performance")
    except AuditFailed as failure:
        rows = failure.rows
    return spark.createDataFrame([tuple(r) for r in rows], EXCEPTION_SCHEMA)


def ingest_archives_job(spark: SparkSession, tables_dir: str,
                        run_date: dt.date = arc.DEFAULT_RUN_DATE) -> DataFrame:
    """Load the delivered archives into fresh audit tables; one report row per archive."""
    wh = Warehouse(spark)
    result = ingest_archives(wh, read_table(spark, tables_dir, "archives"), run_date)
    return result.report


def load_planned_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the planned release into fresh audit tables; the state of each planned quarter.

    An incomplete release is logged as an error that names the quarters it lacks.
    """
    # One row per vintage year.
    plan = [(r["year"], r["last_quarter"]) for r in plan_backfill_job(spark, tables_dir).collect()]
    release = load_planned_release(Warehouse(spark), plan, read_table(spark, tables_dir, "archives"))
    if release.absent:
        log.error("release failed: no usable archive for %s", ", ".join(release.absent))
    return release.quarters


def audit_counts_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per vintage quarter in the audit tables after one full archive load."""
    wh = Warehouse(spark)
    ingest_archives(wh, read_table(spark, tables_dir, "archives"))
    return audit_table_counts(wh)


def build_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five metric tables as built and checked, in long form."""
    wh = Warehouse(spark)
    built = build_metrics(wh, read_table(spark, tables_dir, "origination"),
                          read_table(spark, tables_dir, "performance"))
    return metrics.metrics_long({n: built.tables[n] for n in METRIC_TABLE_NAMES})


def refresh_metrics_after_reload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the reloaded years and refresh the five metric tables, in long form."""
    wh = published_warehouse(spark, tables_dir)
    build_mergeable_metrics(wh)
    # One value per reloaded vintage year.
    years = [r["year"] for r in _reload_years(spark, tables_dir).collect()]
    for table in ("performance", "origination"):
        wh.replace_years(table, read_table(spark, tables_dir, f"{table}_reload"), years)
    return metrics.metrics_long(refresh_metrics(wh, years))


def run_declared_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts of the thirty declared checks on the built tables."""
    wh = Warehouse(spark)
    built = build_metrics(wh, read_table(spark, tables_dir, "origination"),
                          read_table(spark, tables_dir, "performance"))
    return built.checks


def daily_release_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh on a copy of the published tables; the backfill plan.

    A refresh that stops before it publishes is logged as an error with its reason.
    """
    plan = plan_backfill_job(spark, tables_dir)
    if plan.isEmpty():
        return plan  # up to date: nothing to copy
    wh = published_warehouse(spark, tables_dir)
    result = daily_release_refresh(
        wh, read_table(spark, tables_dir, "release_pages"),
        read_table(spark, tables_dir, "archives"),
        export_target=f"{wh.location}_serving")
    if result.status != "published":
        log.error("refresh failed (%s): %s", result.status, result.detail)
    return result.plan


def refit_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard weights re-estimated by maximum likelihood on labelled loan-months."""
    return refit_scorecard(staged_performance(spark, tables_dir),
                           staged_origination(spark, tables_dir))


def train_default_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a new default model; its predictions for training and later test months."""
    return train_default_model(Warehouse(spark), staged_performance(spark, tables_dir),
                               staged_origination(spark, tables_dir))


# -- streams -------------------------------------------------------------------
def stream_release_watch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the release watch over the snapshot's pages as a stream, then report."""
    from loanpanel.streaming.archive_ingest import stream_table
    from loanpanel.streaming.release_watch import release_watch_result, start_release_watch

    base = f"{shared_work_dir(spark)}/{Warehouse(spark).database}_watch"
    query = start_release_watch(stream_table(spark, tables_dir, "release_pages"),
                                f"{base}/first_pages", f"{base}/checkpoint")
    query.awaitTermination()
    return release_watch_result(spark, f"{base}/first_pages")


def stream_archive_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archive stream into fresh audit tables, then report what was loaded."""
    from loanpanel.streaming.archive_ingest import ingest_state, start_archive_ingest, stream_table

    wh = Warehouse(spark)
    query = start_archive_ingest(wh, stream_table(spark, tables_dir, "archives"),
                                 f"{wh.location}_checkpoint")
    query.awaitTermination()
    return ingest_state(wh)


def stream_default_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the snapshot's loan-months as a stream, then report the alerts that stand."""
    from loanpanel.streaming.archive_ingest import stream_table
    from loanpanel.streaming.default_alerts import current_alerts, start_default_alerts

    base = f"{shared_work_dir(spark)}/{Warehouse(spark).database}_alerts"
    loan_months = stream_table(spark, tables_dir, "performance", batch_bytes=1 << 30)
    query = start_default_alerts(loan_months, f"{base}/alerts", f"{base}/checkpoint")
    query.awaitTermination()
    return current_alerts(spark, f"{base}/alerts")
