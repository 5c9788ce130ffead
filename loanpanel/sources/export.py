"""Copy metric tables over same-named tables in a serving store.

The store is any Spark data source: a folder of Parquet or CSV tables, or a
database over JDBC.  Each table is overwritten in full, keeping its column
names and order; the result is read back from the store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _target(fmt: str, target: str, name: str, options: Mapping[str, str]) -> dict[str, str]:
    opts = dict(options)
    if fmt == "jdbc":
        opts.setdefault("url", target)
        opts["dbtable"] = name
    else:
        opts["path"] = f"{target.rstrip('/')}/{name}"
    return opts


def export_tables(tables: Mapping[str, DataFrame], target: str, fmt: str = "parquet",
                  options: Mapping[str, str] | None = None) -> None:
    """Overwrite each named table in the store with ``tables[name]``."""
    for name, df in tables.items():
        df.write.mode("overwrite").format(fmt).options(
            **_target(fmt, target, name, options or {})).save()


def read_back(spark: SparkSession, names: list[str], target: str, fmt: str = "parquet",
              options: Mapping[str, str] | None = None) -> DataFrame:
    """``(table_name, rows, column_names)`` of tables in the store."""
    parts = []
    for name in names:
        reader = spark.read.format(fmt).options(**_target(fmt, target, name, options or {}))
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.load()
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(",".join(df.columns)).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_metrics(spark: SparkSession, tables: Mapping[str, DataFrame], target: str,
                   fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Export the tables, then report them as read back from the store."""
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    export_tables(tables, target, fmt, opts)
    return read_back(spark, list(tables), target, fmt, opts)
