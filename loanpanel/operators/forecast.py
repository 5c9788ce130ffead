"""What will become of today's loans?  Roll rates carried forward month by month.

Loans move between states as they did over the last year: a Markov chain.  The panel is
reduced to counts of moves between states; the chain itself works on a handful of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.codes import DEFAULT_ZERO_BALANCE_CODES, PAID_OFF_CODE, delinquency_bucket
from loanpanel.operators.labels import LABEL_INPUTS, latest_month, loan_window
from loanpanel.operators.versions import latest_loan_months

MONTH = "month_reporting"
LIVE_STATES = ["current", "30", "60", "90+", "reo", "unknown"]
FINAL_STATES = ["paid_off", "defaulted", "other"]
STATES = [*LIVE_STATES, *FINAL_STATES]


def closing_outcome(code: Column) -> Column:
    """How a zero-balance code ended its loan; NULL while the loan runs."""
    return (F.when(code.isin(DEFAULT_ZERO_BALANCE_CODES), F.lit("defaulted"))
            .when(code == PAID_OFF_CODE, F.lit("paid_off")).when(code.isNotNull(), F.lit("other")))


def forecast_delinquency(staged_performance: DataFrame, months: int = 12, observed: int = 12) -> DataFrame:
    """Expected ``loans`` per state, now and in each of the next ``months`` months.

    Roll rates are those of the last ``observed`` calendar months.  A loan stays in a final state,
    and in one that no loan has left or kept in that time.  An empty panel gives no rows.
    """
    latest = latest_month(staged_performance)
    state = F.coalesce(closing_outcome(F.col("zero_balance_code")), delinquency_bucket("current_delinquency_status"))
    moves = (latest_loan_months(staged_performance, LABEL_INPUTS).withColumn("to", state)
             .withColumn("from", F.lag("to").over(loan_window()))
             .where(F.col(MONTH) > F.last_day(F.add_months(latest, -observed)))
             .groupBy("from", "to", (F.col(MONTH) == latest).alias("now"), latest.alias("latest"))
             .agg(F.count("*").alias("loans")))

    def loans(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("loans"))), F.lit(0)).cast("double")

    def named(column: str, one: str) -> Column:
        return F.col(column) == one

    counts = moves.groupBy("latest").agg(
        F.array(*[loans(named("to", s) & F.col("now")) for s in STATES]).alias("start"),
        *[F.array(*[loans(named("from", a) & named("to", b)) for b in STATES]).alias(f"from_{i}")
          for i, a in enumerate(LIVE_STATES)])
    def divided(values: str) -> Column:
        """Shares of the sum of ``values``; NULL if that is 0."""
        total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return F.when(total > 0, F.transform(values, lambda n: F.try_divide(n, total)))

    def times(rate: str, share: Column) -> Column:
        return F.transform(rate, lambda r: r * share)

    rates = []
    for i in range(len(STATES)):
        stays = F.array(*[F.lit(float(i == j)) for j in range(len(STATES))])
        if i < len(LIVE_STATES):
            stays = F.coalesce(divided(f"from_{i}"), stays)
        rates.append(stays.alias(f"rate_{i}"))

    def next_month(now: Column) -> Column:
        moved = [times(f"rate_{i}", now[i]) for i in range(len(STATES))]
        total = moved[0]
        for one in moved[1:]:
            total = F.zip_with(total, one, lambda a, b: a + b)
        return total

    path = F.aggregate(F.sequence(F.lit(1), F.lit(months)), F.array("start"),
                       lambda done, _: F.concat(done, F.array(next_month(F.element_at(done, -1)))))
    ahead = F.col("months_ahead")
    return (counts.select("latest", "start", *rates).select("latest", F.posexplode(path).alias("months_ahead", "now"))
            .select("latest", "months_ahead", F.explode(F.arrays_zip(F.array(*map(F.lit, STATES)).alias("state"),
                                                                     F.col("now").alias("loans"))).alias("s"))
            .select("months_ahead", F.last_day(F.add_months("latest", ahead)).alias(MONTH), "s.state", "s.loans"))
