"""Keep one version of each repeated key.

Loads repeat rows: exact copies, late re-appends with a newer load ``date``
and, rarely, conflicting versions of the same key.  Downstream windows need
one row per key, so every metric first keeps the *greatest* version of each
key, comparing the columns in table order with NULL lowest and ignoring the
load ``date``.  That rule is deterministic, so the result does not depend on
row order or on how the input is split.

Two properties keep this cheap at scale:

* It is a ``groupBy`` whose partial aggregation runs before the shuffle, so
  copies of a hot key collapse on the map side instead of piling into one
  task.
* The comparison is lexicographic, so the winning row's first ``k`` columns
  are the maximum of a struct of those ``k`` columns alone.  A caller that
  needs only ``current_actual_upb`` (the third column) aggregates one double;
  columns after the last needed one are never read from Parquet.

Each task sorts its rows for that aggregation, so their width decides how much memory it takes.
Neighbouring columns that are seldom filled travel as one value, NULL where all of them are.
NULL is lowest on either level, so the order of versions stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAN_MONTH_KEY = ("loan_num", "month_reporting")
LOAN_KEY = ("loan_num",)

#: Neighbouring columns that are filled only when a loan is disposed of, modified or assisted.
SELDOM_FILLED = (
    ("zero_balance_code", "zero_balance_effective_date"),
    ("mi_recoveries", "net_sale_proceeds", "non_mi_recoveries", "total_expenses", "legal_costs",
     "maintenance_and_preservation_costs", "taxes_and_insurance", "miscellaneous_expenses", "actual_loss",
     "cum_modification_cost", "step_modification_flag", "payment_deferral"),
    ("zero_bal_removal_upb", "delinquent_accrued_int", "disaster_delinq_flag", "borrower_assistance_status_code",
     "curr_month_modification_cost"),
)

_VERSION = "__version"


def _packed(compared: Sequence[str]) -> dict[str, list[str]]:
    """Runs of seldom filled columns within ``compared``, each by the name of the value that holds it."""
    run_of = {c: i for i, run in enumerate(SELDOM_FILLED) for c in run}
    runs = [list(run) for i, run in groupby(compared, run_of.get) if i is not None]
    return {f"__with_{run[0]}": run for run in runs if len(run) > 1}


def latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    needed: Iterable[str] | None = None,
    ignore: Sequence[str] = ("date",),
) -> DataFrame:
    """One row per ``keys``: the greatest version, NULL lowest.

    ``needed`` names the non-key columns the caller reads; the result holds
    the keys and every column up to the last needed one, in table order.
    ``None`` keeps every column except ``ignore``.
    """
    order = [c for c in df.columns if c not in ignore]
    wanted = [c for c in order if c not in keys] if needed is None else list(needed)
    missing = [c for c in wanted if c not in order]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    last = max((order.index(c) for c in wanted if c not in keys), default=-1)
    compared = [c for c in order[: last + 1] if c not in keys]
    out_order = [c for c in order[: max(last + 1, 0)] if c in keys or c in compared]
    out_order += [k for k in keys if k not in out_order]
    if not compared:
        return df.groupBy(*keys).agg().select(*out_order)
    if len(compared) == 1:
        (only,) = compared
        agg = df.groupBy(*keys).agg(F.max(only).alias(only))
        return agg.select(*out_order)
    packed = _packed(compared)
    holder = {c: name for name, run in packed.items() for c in run}
    rows = df.select(*keys, *[c for c in compared if c not in holder], *[
        F.when(reduce(or_, [F.col(c).isNotNull() for c in run]), F.struct(*run)).alias(name)
        for name, run in packed.items()])
    fields = list(dict.fromkeys(holder.get(c, c) for c in compared))
    agg = rows.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(_VERSION))
    path = {c: f"{_VERSION}.{holder[c]}.{c}" if c in holder else f"{_VERSION}.{c}" for c in compared}
    return agg.select(*[F.col(path[c]).alias(c) if c in path else F.col(c) for c in out_order])


def latest_loan_months(staged_performance: DataFrame, needed: Iterable[str] | None = None) -> DataFrame:
    """One row per (loan_num, month_reporting) of staged performance."""
    return latest_versions(staged_performance, LOAN_MONTH_KEY, needed)


def latest_loans(staged_origination: DataFrame, needed: Iterable[str] | None = None) -> DataFrame:
    """One row per loan_num of staged origination."""
    return latest_versions(staged_origination, LOAN_KEY, needed)
