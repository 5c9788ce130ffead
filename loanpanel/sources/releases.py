"""Detect a new release and plan the reload.

The release site lists every published vintage quarter as a download link
``download.php?f=historical_data_YYYYQn``.  Fetched copies of that page are
rows of a table; the newest quarter offered is the greatest token over all
of them.  The newest quarter already loaded is the greatest
``(year, quarter)`` in published origination.  When the site offers a newer
quarter, every vintage year from the first one kept is reloaded, because a
release may silently correct history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.codes import quarter_token_parts

# First vintage year the portfolio keeps.
DEFAULT_START_YEAR = 2015

# A release link on the download page; group 1 is the YYYYQn token.
RELEASE_LINK_PATTERN = r"(?s)download.php\?f=historical_data_([0-9]{4}Q[0-9])"


def page_release_token(html: str = "html") -> F.Column:
    """The greatest release token linked from one page, NULL when none."""
    return F.array_max(F.regexp_extract_all(F.col(html), F.lit(RELEASE_LINK_PATTERN), 1))


def latest_published_quarter(pages: DataFrame, html: str = "html") -> DataFrame:
    """Exactly one row ``(year, quarter)``; both NULL when no page links a release.

    Each page is reduced to its greatest token where it is read; only one
    value per partition reaches the final aggregate.
    """
    best = pages.select(page_release_token(html).alias("token")).agg(F.max("token").alias("token"))
    y, q = quarter_token_parts("token")
    return best.select(y.alias("year"), q.alias("quarter"))


def latest_loaded_quarter(origination: DataFrame) -> DataFrame:
    """The greatest loaded ``(year, quarter)``; no row when the table is empty."""
    best = (origination.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
            .agg(F.max(F.struct("year", "quarter")).alias("q")))
    return best.where(F.col("q").isNotNull()).select("q.year", "q.quarter")


def plan_backfill(published: DataFrame, loaded: DataFrame,
                  start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Vintage years to reload with the last quarter of each; empty when up to date.

    ``published`` has one row (NULLs when nothing is published) and
    ``loaded`` at most one.  The loaded quarter enters as a scalar subquery,
    so no join is needed.
    """
    loaded_q = loaded.select(F.struct("year", "quarter")).scalar()
    pub_q = F.struct("year", "quarter")
    newer = loaded_q.isNull() | (pub_q > loaded_q)
    todo = published.where(F.col("year").isNotNull() & F.col("quarter").isNotNull()
                           & newer & (F.lit(start_year) <= F.col("year")))
    years = todo.select(F.explode(F.sequence(F.lit(start_year), F.col("year"))).alias("y"),
                        F.col("year").alias("pub_year"), F.col("quarter").alias("pub_quarter"))
    return years.select(
        F.col("y").cast("int").alias("year"),
        F.when(F.col("y") == F.col("pub_year"), F.col("pub_quarter")).otherwise(F.lit(4))
        .cast("int").alias("last_quarter"))
