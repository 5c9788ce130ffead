"""Load delivered archives into the audit tables.

Every valid archive replaces its vintage quarter in the audit origination
and performance tables.  Invalid archives are reported and skipped without
failing the run.  When a quarter arrives more than once, the last one
received wins, which is also what loading them one after another gives.

The job is restartable at any point: unpacked lines are written once to a
table partitioned by vintage quarter, and one write per audit table then
replaces all delivered quarters.  A rerun after a stop replaces the same
quarters again, so no quarter stays half-loaded or loaded twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.sources.archives import (
    DEFAULT_RUN_DATE,
    checks_of,
    conform,
    lines_of,
    member_check,
    parse_lines,
    unpack_archives,
    with_vintage,
    without_byte_order_mark,
)
from loanpanel.sources.tables import Warehouse, fresh_name

AUDIT_ORIGINATION = "audit_origination"
AUDIT_PERFORMANCE = "audit_performance"


@dataclass
class IngestResult:
    report: DataFrame
    quarters: list[tuple[int, int, int]]


def archive_report(inspected: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per archive: vintage, validity, reason and line counts per member."""
    counts = (lines.groupBy("archive_id")
              .agg(F.count_if(F.col("kind") == "origination").alias("orig_rows"),
                   F.count_if(F.col("kind") == "performance").alias("perf_rows")))
    valid = F.col("reason").isNull()
    return inspected.join(counts, "archive_id", "left").select(
        "archive_id", "year", "quarter", valid.alias("is_valid"), "reason",
        F.when(valid, F.coalesce("orig_rows", F.lit(0))).cast("bigint").alias("orig_rows"),
        F.when(valid, F.coalesce("perf_rows", F.lit(0))).cast("bigint").alias("perf_rows"))


def winning_archives(inspected: DataFrame) -> DataFrame:
    """The last valid archive received for each vintage quarter."""
    last = F.max(F.struct("received_at", "archive_id")).alias("last")
    return (inspected.where(F.col("reason").isNull()).groupBy("year", "quarter").agg(last)
            .select("year", "quarter", F.col("last.archive_id").alias("archive_id"),
                    F.col("last.received_at").alias("received_at")))


def ingest_archives(wh: Warehouse, archives: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE,
                    orig_table: str = AUDIT_ORIGINATION,
                    perf_table: str = AUDIT_PERFORMANCE) -> IngestResult:
    """Load every valid archive's quarter into the audit tables."""
    wh.ensure_loan_table(orig_table, "origination")
    wh.ensure_loan_table(perf_table, "performance")
    # The archive bytes are read and opened once; checks and lines are both
    # taken from the written result, which is dropped at the end.
    text_table = fresh_name("archive_unpacked")
    unpacked = wh.materialize(text_table, unpack_archives(archives), partition_by=["year", "quarter"])
    inspected = member_check(checks_of(archives, unpacked))
    lines = lines_of(unpacked).join(
        inspected.where(F.col("reason").isNull()).select("archive_id"), "archive_id", "left_semi")
    report = wh.materialize(fresh_name("archive_report"), archive_report(inspected, lines))
    # One row per vintage quarter of the release: a few dozen values.
    winners = (winning_archives(inspected).join(report.drop("year", "quarter"), "archive_id")
               .orderBy("year", "quarter").collect())
    mine = without_byte_order_mark(lines.where(F.col("archive_id").isin([r["archive_id"] for r in winners])))
    for kind, table, count in (("performance", perf_table, "perf_rows"),
                               ("origination", orig_table, "orig_rows")):
        rows = conform(parse_lines(mine, kind), kind, run_date=run_date).drop("archive_id", "line_no")
        if any(r[count] for r in winners):
            wh.replace_quarters(table, rows)
        for r in winners:
            if not r[count]:  # an empty member leaves an empty quarter
                wh.replace_quarter(table, rows, r["year"], r["quarter"])
    wh.drop(text_table)
    return IngestResult(report, [(r["year"], r["quarter"], r["archive_id"]) for r in winners])


@dataclass
class ReleaseLoad:
    """One row per planned vintage quarter, and the quarters without a usable archive."""

    quarters: DataFrame
    absent: list[str]


RELEASE_LOAD_SCHEMA = ("year int, quarter int, state string, arrivals bigint, archive_id bigint, "
                       "orig_rows bigint, perf_rows bigint")


def load_planned_release(wh: Warehouse, plan: list[tuple[int, int]], archives: DataFrame,
                         run_date: dt.date = DEFAULT_RUN_DATE) -> ReleaseLoad:
    """Load quarters 1 to ``last_quarter`` of every planned ``(year, last_quarter)``.

    The planned years are cleared from the audit tables first.  A quarter is
    'loaded', 'rejected' (archives came, but none is usable) or 'missing'; the
    release is complete only if ``absent`` is empty, and a caller must not
    publish it otherwise.
    """
    for table, kind in ((AUDIT_ORIGINATION, "origination"), (AUDIT_PERFORMANCE, "performance")):
        wh.ensure_loan_table(table, kind)
        wh.clear_years(table, [year for year, _ in plan])
    planned = [(year, q) for year, last in plan for q in range(1, last + 1)]
    quarters = wh.spark.createDataFrame(planned, "year int, quarter int")
    # At most four rows per calendar year.
    wanted = (with_vintage(archives).join(F.broadcast(quarters), ["year", "quarter"], "left_semi")
              .select(*archives.columns))
    result = ingest_archives(wh, wanted, run_date)
    arrivals = {(r["year"], r["quarter"]): r["count"]
                for r in result.report.groupBy("year", "quarter").count().collect()}
    used = {archive: (year, q) for year, q, archive in result.quarters}
    rows = {used[r["archive_id"]]: (r["archive_id"], r["orig_rows"], r["perf_rows"])
            for r in result.report.where(F.col("archive_id").isin(list(used))).collect()}
    found = []
    for key in planned:
        state = "loaded" if key in rows else "rejected" if key in arrivals else "missing"
        found.append((*key, state, arrivals.get(key, 0), *rows.get(key, (None, None, None))))
    return ReleaseLoad(wh.spark.createDataFrame(found, RELEASE_LOAD_SCHEMA),
                       [f"{y}Q{q}" for y, q in planned if (y, q) not in rows])


def audit_table_counts(wh: Warehouse, orig_table: str = AUDIT_ORIGINATION,
                       perf_table: str = AUDIT_PERFORMANCE) -> DataFrame:
    """Rows per vintage quarter in the two audit tables (0 where absent)."""
    o = wh.quarter_counts(orig_table).withColumnRenamed("rows", "orig_rows")
    p = wh.quarter_counts(perf_table).withColumnRenamed("rows", "perf_rows")
    return o.join(p, ["year", "quarter"], "full").select(
        "year", "quarter", F.coalesce("orig_rows", F.lit(0)).alias("orig_rows"),
        F.coalesce("perf_rows", F.lit(0)).alias("perf_rows"))
