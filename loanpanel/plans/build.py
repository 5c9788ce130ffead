"""Build the staged, label, prediction and metric tables, then check them.

The raw published tables are staged once and written as tables bucketed by
``loan_num``.  The version pick (one row per loan-month) then runs once on
the bucketed table, with no shuffle, and is written bucketed too as
``loan_months``.  Labels, predictions, paid interest and every monthly
metric read that one table: the per-loan windows and the join to
origination need no shuffle of the panel, and the version pick is not
repeated per metric.  All tables are rebuilt in full on every run.  The
thirty declared checks then run over the written tables, and their failures
are reported, never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.operators import metrics
from loanpanel.operators.labels import latest_month
from loanpanel.operators.quality import DECLARED_CHECKS, duplicate_keys, run_checks
from loanpanel.operators.scoring import LOAN_ATTRIBUTES, score_from_loan_months
from loanpanel.operators.staging import stage_origination, stage_performance
from loanpanel.operators.versions import latest_loan_months, latest_loans
from loanpanel.sources.tables import Warehouse


@dataclass
class BuildResult:
    tables: dict[str, DataFrame]
    checks: DataFrame
    key_checks: DataFrame

    def failures(self) -> DataFrame:
        return self.checks.where(F.col("failures") > 0)


def _buckets(wh: Warehouse, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(wh.spark.conf.get("spark.sql.shuffle.partitions"))


def write_staged(wh: Warehouse, raw_orig: DataFrame, raw_perf: DataFrame,
                 buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write ``stg_origination`` and ``stg_performance`` bucketed by loan and read them back."""
    n = _buckets(wh, buckets)
    out = []
    for name, df in (("stg_origination", stage_origination(raw_orig)),
                     ("stg_performance", stage_performance(raw_perf))):
        out.append(write_bucketed(wh, name, df, n))
    return out[0], out[1]


def write_bucketed(wh: Warehouse, name: str, df: DataFrame, buckets: int) -> DataFrame:
    """``df`` as a table of one file per bucket: rows are grouped by bucket before the write."""
    (df.repartition(buckets, "loan_num").write.mode("overwrite").format("parquet").bucketBy(buckets, "loan_num")
     .saveAsTable(wh.qualified(name)))
    return wh.spark.table(wh.qualified(name))


def build_metrics(wh: Warehouse, raw_orig: DataFrame, raw_perf: DataFrame,
                  buckets: int | None = None) -> BuildResult:
    """Raw published tables to the five checked metric tables."""
    n = _buckets(wh, buckets)
    stg_orig, stg_perf = write_staged(wh, raw_orig, raw_perf, n)
    lm = write_bucketed(wh, "loan_months", latest_loan_months(stg_perf), n)
    loans = write_bucketed(wh, "loans", latest_loans(stg_orig, LOAN_ATTRIBUTES), n)
    scored = score_from_loan_months(lm, latest_month(stg_perf), loans).select(
        "loan_num", "month_reporting", "curr_default", "ever_bad_one_year_default", "scored",
        "prediction")
    scored = wh.materialize("loan_month_scores", scored)
    labels = wh.materialize("actual_defaults", scored.select(
        "loan_num", "month_reporting", "curr_default", "ever_bad_one_year_default"))
    predictions = wh.materialize("predictions", scored.where("scored").select(
        "loan_num", "month_reporting", "prediction"))
    tables = {"stg_origination": stg_orig, "stg_performance": stg_perf,
              "actual_defaults": labels, "predictions": predictions}
    tables.update({name: wh.materialize(name, df) for name, df in metrics.metrics_of(lm, scored).items()})
    checks = wh.materialize("check_results", run_checks(tables, DECLARED_CHECKS))
    # On top of the declared suite: repeated loan-months in staged performance,
    # which the version pick resolves but which point at a faulty load.
    key_checks = wh.materialize("key_check_results", duplicate_keys(
        stg_perf, "stg_performance", ["loan_num", "month_reporting"]))
    return BuildResult(tables, checks, key_checks)
