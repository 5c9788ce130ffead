"""Monthly figures as they were known on each load date.

A row counts from its load date on, and a published row only until a reload of its vintage year
begins.  So each loan-month has a few dates on which its kept version can change.  Only these
changes are summed, and running totals over the load dates then give every day's figures.  The
panel is read once, however many load dates there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.operators.staging import stage_performance

MONTH = "month_reporting"
_MONEY = "decimal(28,8)"


def figures_as_known(performance: DataFrame, reload: DataFrame) -> DataFrame:
    """Per ``known_on`` (a load date) and month: loans, principal and losses known by then.

    Takes raw tables.  Repeated loan-months are resolved among the rows known on the day.
    """
    columns = [c for c in performance.columns if c != "date"]
    compared = [c for c in columns[:columns.index("actual_loss") + 1] if c not in ("loan_num", MONTH)]
    # One row per vintage year.
    superseded = reload.groupBy("year").agg(F.min("date").alias("until"))
    published = stage_performance(performance).join(F.broadcast(superseded), "year", "left")
    current = stage_performance(reload).withColumn("until", F.lit(None).cast("date"))
    picked = ["loan_num", MONTH, "date", "until", F.struct(*compared).alias("version")]
    rows = published.where("until is null or date < until").select(*picked).unionByName(current.select(*picked))

    # The greatest version of each time span, then those of a loan-month side by side: one per load date at most.
    spans = rows.groupBy("loan_num", MONTH, "date", "until").agg(F.max("version").alias("version"))
    keys = spans.groupBy("loan_num", MONTH).agg(F.collect_list(F.struct("date", "until", "version")).alias("spans"))

    def known(day: Column) -> Column:
        valid = F.filter("spans", lambda s: (s["date"] <= day) & (s["until"].isNull() | (s["until"] > day)))
        return F.array_max(F.transform(valid, lambda s: s["version"]))

    days = F.array_sort(F.array_compact(F.array_distinct(F.concat("spans.date", "spans.until"))))
    states = F.transform(days, lambda day: F.struct(day.alias("day"), known(day).alias("kept")))
    steps = keys.select(MONTH, F.posexplode(states).alias("i", "now"), states.alias("all")).select(
        MONTH, F.col("now.day").alias("known_on"), F.col("now.kept").alias("kept"),
        F.when(F.col("i") > 0, F.get("all", F.col("i") - 1)["kept"]).alias("before"))

    def change(value) -> Column:
        return F.sum(F.coalesce(value(F.col("kept")), F.lit(0)) - F.coalesce(value(F.col("before")), F.lit(0)))

    figures = {"loans": lambda v: v.isNotNull().cast("bigint")}
    for name, column in (("upb", "current_actual_upb"), ("loss", "actual_loss")):
        figures[name] = lambda v, c=column: v[c].cast(_MONEY)
        figures[f"n_{name}"] = lambda v, c=column: v[c].isNotNull().cast("bigint")
    changes = steps.groupBy(MONTH, "known_on").agg(*[change(f).alias(n) for n, f in figures.items()])

    # A row per month and load date, also where nothing changed.
    dates = performance.select("date").unionByName(reload.select("date")).distinct()
    every_day = dates.agg(F.collect_list("date")).scalar()
    grid = (changes.select(MONTH).distinct().select(MONTH, F.explode(every_day).alias("known_on"))
            .unionByName(changes, allowMissingColumns=True))
    so_far = Window.partitionBy(MONTH).orderBy("known_on")
    totals = (grid.groupBy(MONTH, "known_on").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in figures])
              .select("known_on", MONTH, *[F.sum(n).over(so_far).alias(n) for n in figures]))
    return totals.where("loans > 0").select(
        "known_on", MONTH, F.col("loans").cast("bigint").alias("total_loans"),
        F.when(F.col("n_upb") > 0, F.col("upb")).cast("double").alias("total_current_upb"),
        F.when(F.col("n_loss") > 0, F.col("loss")).cast("double").alias("total_monthly_loss"))
