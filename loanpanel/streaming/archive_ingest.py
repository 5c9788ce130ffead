"""Load archives as they land, each valid arrival replacing its quarter.

Archives arrive as a stream (a table of delivered files or a landing folder
read with ``binaryFile``).  Each micro-batch is handled with
``foreachBatch``: archives received after the one already loaded for their
vintage quarter are read, and the last usable one replaces that quarter in the
audit tables.  A
small progress table, which only grows, records each archive loaded.

Exactly-once effect: the stream's checkpoint makes a restarted query replay
only the batch that did not commit, and replaying it replaces the same
quarters with the same archives again.  Because the replacement is guarded
by the progress table, archives arriving out of order never overwrite a
newer one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanpanel.plans.ingest import (
    AUDIT_ORIGINATION,
    AUDIT_PERFORMANCE,
    audit_table_counts,
    ingest_archives,
)
from loanpanel.sources.archives import DEFAULT_RUN_DATE, with_vintage
from loanpanel.sources.tables import Warehouse

PROGRESS_TABLE = "archive_progress"
PROGRESS_SCHEMA = "year int, quarter int, archive_id bigint, received_at timestamp"


def loaded_progress(wh: Warehouse) -> DataFrame:
    """The archive loaded last for each vintage quarter."""
    if not wh.spark.catalog.tableExists(wh.qualified(PROGRESS_TABLE)):
        return wh.spark.createDataFrame([], PROGRESS_SCHEMA)
    last = F.max(F.struct("received_at", "archive_id")).alias("last")
    return (wh.spark.table(wh.qualified(PROGRESS_TABLE)).groupBy("year", "quarter").agg(last)
            .select("year", "quarter", "last.archive_id", "last.received_at"))


def ingest_batch(wh: Warehouse, batch: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE) -> None:
    """Load the archives of one micro-batch that are newer than those loaded.

    The load itself reads every archive and decides which one of a quarter is usable, so
    a damaged archive never hides a good one, in this batch or an earlier one.
    """
    order = F.struct("received_at", "archive_id")
    done = loaded_progress(wh).select("year", "quarter", order.alias("done"))
    newer = (with_vintage(batch).join(done, ["year", "quarter"], "left")
             .where(F.col("done").isNull() | (order > F.col("done"))).select(*batch.columns))
    # One entry per vintage quarter touched by this batch.
    loaded = ingest_archives(wh, newer, run_date).quarters
    if not loaded:
        return
    chosen = (wh.spark.createDataFrame(loaded, "year int, quarter int, archive_id bigint")
              .join(newer.select("archive_id", "received_at"), "archive_id")
              .select("year", "quarter", "archive_id", "received_at"))
    # Rows are only added, so a stop during the write cannot lose earlier progress.
    chosen.coalesce(1).write.mode("append").format("parquet").saveAsTable(wh.qualified(PROGRESS_TABLE))


def start_archive_ingest(wh: Warehouse, archives_stream: DataFrame, checkpoint: str,
                         run_date: dt.date = DEFAULT_RUN_DATE,
                         available_now: bool = True) -> StreamingQuery:
    wh.ensure_loan_table(AUDIT_ORIGINATION, "origination")
    wh.ensure_loan_table(AUDIT_PERFORMANCE, "performance")

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(wh, batch, run_date)

    writer = (archives_stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_state(wh: Warehouse) -> DataFrame:
    """Per loaded vintage quarter: the archive loaded and the audit tables' row counts."""
    counts = audit_table_counts(wh)
    return loaded_progress(wh).join(counts, ["year", "quarter"], "left").select(
        "year", "quarter", "archive_id",
        F.coalesce("orig_rows", F.lit(0)).alias("orig_rows"),
        F.coalesce("perf_rows", F.lit(0)).alias("perf_rows"))


def stream_table(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """A snapshot table of ``tables_dir``, one file or a folder of them, read as a stream.

    A micro-batch takes one file, or with ``batch_bytes`` files of about that size in all.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", 1)
    stream = spark.readStream.schema(table.schema).option(*limit)
    files = table.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        # A stream reads folders, so a single file is picked out of the one that holds it.
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return stream.parquet(path)
