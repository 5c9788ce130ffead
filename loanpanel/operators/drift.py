"""How far a new release has drifted from what is published, per vintage quarter and column.

Both sides are summarised by quantile sketches, which tasks build and merge in one pass, and are
compared on their quantiles alone.  A sketch is off by one part in :data:`ACCURACY` of the values,
and :data:`STEPS` quantiles leave at most ``1 / STEPS`` between two neighbours.  Quantiles are
therefore right within 0.0001 of the values, and distances within 0.006.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.operators.staging import stage_origination, stage_performance

COMPARED = {"origination": ["credit_score", "dti", "ltv", "cltv", "upb", "int_rate"],
            "performance": ["current_actual_upb", "current_int_rate", "eltv"]}
STEPS, ACCURACY = 400, 10_000


def _profile(staged: DataFrame, columns: list[str]) -> DataFrame:
    """Per vintage quarter and column: ``rows``, ``nulls`` and ``grid``, the quantiles in equal steps."""
    shares = [i / STEPS for i in range(STEPS + 1)]
    one = F.array(*[F.struct(F.lit(c).alias("column"), F.count(c).alias("filled"), F.percentile_approx(
        F.col(c).cast("double"), shares, ACCURACY).alias("grid")) for c in columns])
    return (staged.groupBy("year", "quarter").agg(F.count("*").alias("rows"), one.alias("columns"))
            .select("year", "quarter", "rows", F.explode("columns").alias("c"))
            .select("year", "quarter", "c.column", "rows", (F.col("rows") - F.col("c.filled")).alias("nulls"), "c.grid"))


def _share_up_to(grid: str, x: Column) -> Column:
    """The share of values at or below ``x``, in the middle of what the quantiles allow."""
    reached = F.size(F.filter(grid, lambda q: q <= x))
    return F.when(reached == 0, 0.0).when(reached > STEPS, 1.0).otherwise((reached - 0.5) / STEPS)


def release_drift(table: str, published: DataFrame, reload: DataFrame) -> DataFrame:
    """Drift of ``table`` ('origination' or 'performance'), from its raw rows.

    Each reloaded quarter is compared with the published one or, if that is new, with the newest
    published one.  ``distance`` is the greatest difference between both sides' shares of values
    up to any value.
    """
    stage = stage_origination if table == "origination" else stage_performance
    quarter = F.struct("year", "quarter")
    # A few dozen vintage quarters on either side.
    known = published.select(quarter.alias("base")).distinct()
    newest = known.select(F.max("base")).scalar()
    pairs = (reload.select("year", "quarter", quarter.alias("own")).distinct()
             .join(known, F.col("own") == F.col("base"), "left")
             .select("year", "quarter", F.coalesce("base", newest).alias("base")))
    wanted = pairs.select("base.year", "base.quarter").distinct()
    before = _profile(stage(published).join(F.broadcast(wanted), ["year", "quarter"], "left_semi"), COMPARED[table])
    before = before.select(F.struct("year", "quarter").alias("base"), "column", F.col("grid").alias("before"))
    now = _profile(stage(reload), COMPARED[table]).join(pairs, ["year", "quarter"])
    apart = F.transform(F.array_distinct(F.concat("grid", "before")),
                        lambda x: F.abs(_share_up_to("grid", x) - _share_up_to("before", x)))
    quantiles = [F.get("grid", F.lit(round(p * STEPS))).alias(n) for n, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))]
    return now.join(before, ["base", "column"], "left").select(
        F.lit(table).alias("table_name"), "column", "year", "quarter", F.col("base.year").alias("baseline_year"),
        F.col("base.quarter").alias("baseline_quarter"), "rows", "nulls", *quantiles,
        F.array_max(apart).alias("distance"))
