"""Partitioned loan tables and their replace operations.

Raw loan tables are Parquet catalog tables partitioned by vintage
``(year, quarter)``.  Both replace operations are partition overwrites done
by Spark itself:

* a quarter: ``INSERT OVERWRITE t PARTITION (year=Y, quarter=Q) SELECT ...``
* a year:    ``INSERT OVERWRITE t PARTITION (year=Y, quarter) SELECT ...``

With static overwrite, the second form removes every quarter of year ``Y``
before writing, so a quarter missing from the new rows does not linger (a
dynamic overwrite would keep it).  Tables are created with the table option
``partitionOverwriteMode 'static'``, which wins over the session setting.
Several quarters at once are replaced by one write whose rows name the
partitions.  Each operation replaces its partitions as one Spark job, so rerunning
an interrupted load replaces the same partitions again: loads are idempotent.

Written tables live in a shared folder: the session's
``spark.checkpoint.dir``.  Only a local session (tests, a laptop) gets a
fresh temporary folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.schemas import LAYOUTS, ddl, stored_columns


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context).  A local-mode session without one gets a fresh temporary
    folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


class Warehouse:
    """A catalog database of loan tables in a folder.

    ``location`` defaults to a new folder under the shared work folder.
    """

    def __init__(self, spark: SparkSession, database: str | None = None,
                 location: str | None = None):
        self.spark = spark
        self.database = database or fresh_name("loanpanel")
        self.location = location or f"{shared_work_dir(spark)}/{self.database}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    # -- raw loan tables -------------------------------------------------
    def ensure_loan_table(self, name: str, kind: str) -> str:
        """Create the partitioned raw table ``name`` of ``kind`` if it is absent."""
        fields = LAYOUTS[kind] + [("date", "date"), ("year", "int"), ("quarter", "int")]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl(fields)}) USING parquet "
            f"PARTITIONED BY (year, quarter) OPTIONS (partitionOverwriteMode 'static')")
        return self.qualified(name)

    def read(self, name: str, kind: str | None = None) -> DataFrame:
        """A table; raw loan tables come back in file-layout column order."""
        df = self.spark.table(self.qualified(name))
        return df.select(*stored_columns(kind)) if kind else df

    def _insert_columns(self, name: str) -> list[str]:
        parts = {"year", "quarter"}
        return [c for c in self.spark.table(self.qualified(name)).columns if c not in parts]

    def _view(self, df: DataFrame) -> str:
        view = fresh_name("loanpanel_src")
        df.createOrReplaceTempView(view)
        return view

    def replace_quarter(self, name: str, rows: DataFrame, year: int, quarter: int) -> None:
        """Replace vintage quarter ``(year, quarter)`` with its rows in ``rows``."""
        cols = ", ".join(f"`{c}`" for c in self._insert_columns(name))
        view = self._view(rows)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} "
                f"PARTITION (year={int(year)}, quarter={int(quarter)}) "
                f"SELECT {cols} FROM {view} WHERE year = {int(year)} AND quarter = {int(quarter)}")
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_quarters(self, name: str, rows: DataFrame) -> None:
        """Replace every vintage quarter that has a row in ``rows``; all others stay."""
        folder = (self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(name)}")
                  .where("col_name = 'Location'").first()["data_type"])
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "quarter").parquet(folder))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def replace_years(self, name: str, rows: DataFrame, years: Iterable[int]) -> None:
        """Replace whole vintage years with their rows in ``rows`` (none: cleared)."""
        cols = ", ".join(f"`{c}`" for c in self._insert_columns(name))
        view = self._view(rows)
        try:
            for y in sorted({int(y) for y in years}):
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (year={y}, quarter) "
                    f"SELECT {cols}, quarter FROM {view} WHERE year = {y}")
        finally:
            self.spark.catalog.dropTempView(view)

    def clear_years(self, name: str, years: Iterable[int]) -> None:
        """Remove every quarter of the listed vintage years; other years stay."""
        schema = self.spark.table(self.qualified(name)).schema
        self.replace_years(name, self.spark.createDataFrame([], schema), years)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows (positional, in table column order); an empty batch is a no-op."""
        cols = self._insert_columns(name) + ["year", "quarter"]
        rows.select(*cols).write.insertInto(self.qualified(name))

    def load_snapshot(self, name: str, kind: str, rows: DataFrame) -> str:
        """Create ``name`` and fill it with ``rows`` (all partitions at once).

        Rows are first gathered by vintage, so a quarter gets one file, or a few
        if it is large; adaptive execution splits a hot vintage over tasks.
        """
        self.ensure_loan_table(name, kind)
        self.append(name, rows.hint("rebalance", F.col("year"), F.col("quarter")))
        return self.qualified(name)

    def quarter_counts(self, name: str) -> DataFrame:
        """Rows per ``(year, quarter)``, repeats included."""
        return (self.spark.table(self.qualified(name)).groupBy("year", "quarter")
                .agg(F.count(F.lit(1)).alias("rows")))

    def drop(self, name: str) -> None:
        """Drop an intermediate table that the calling job has written itself."""
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    # -- derived tables ----------------------------------------------------
    def materialize(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                    as_view: bool = False) -> DataFrame:
        """Rebuild a derived table in full and return it read back.

        Reading the written table back cuts the lineage, so later steps scan
        Parquet instead of recomputing the plan.  ``as_view`` registers the
        plan as a temporary view instead, for steps cheap enough to recompute.
        """
        if as_view:
            df.createOrReplaceTempView(name)
            return self.spark.table(name)
        w = df.write.mode("overwrite").format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.saveAsTable(self.qualified(name))
        return self.spark.table(self.qualified(name))
