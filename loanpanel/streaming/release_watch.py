"""Watch fetched download pages and report each newly published quarter.

Pages arrive as a stream.  For every release token the stream keeps the
first page carrying it, ``min((fetched_at, page_id))``: a stateful
aggregation with one row of state per vintage quarter, which is tiny and
bounded by the calendar.  Because a minimum does not depend on arrival
order, late or reordered pages give the same state.

A token is a new release when it is greater than every token of all earlier
pages.  Equivalently its first page comes before the first page of every
greater token; that is decided over the per-token state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanpanel.functions.codes import quarter_token_parts
from loanpanel.sources.releases import page_release_token


def first_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Per release token, the first page (by fetched_at, then page_id) linking it.

    Works on a batch or a streaming DataFrame of pages.
    """
    tokens = pages.select(page_release_token(html).alias("token"), "fetched_at", "page_id")
    return (tokens.where(F.col("token").isNotNull()).groupBy("token")
            .agg(F.min(F.struct("fetched_at", "page_id")).alias("first")))


def new_releases(first: DataFrame) -> DataFrame:
    """Tokens that were greater than every earlier page's token when first seen.

    ``first`` holds one row per release quarter, so the ordered window below
    runs over a few hundred rows at most.
    """
    later_tokens = Window.orderBy(F.col("token").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    earliest_greater = F.min("first").over(later_tokens)
    y, q = quarter_token_parts("token")
    return (first.withColumn("greater_first", earliest_greater)
            .where(F.col("greater_first").isNull() | (F.col("first") < F.col("greater_first")))
            .select(y.alias("year"), q.alias("quarter"),
                    F.col("first.fetched_at").alias("first_seen_at"),
                    F.col("first.page_id").alias("page_id")))


def start_release_watch(pages_stream: DataFrame, state_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Run the watch; each micro-batch rewrites the per-token first pages at ``state_path``.

    The aggregate is emitted in complete mode and written whole, so
    replaying a batch after a restart rewrites the same table.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_path)

    writer = (first_pages(pages_stream).writeStream.outputMode("complete")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def release_watch_result(spark: SparkSession, state_path: str) -> DataFrame:
    return new_releases(spark.read.parquet(state_path))
