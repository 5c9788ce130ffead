"""Read the loan tables from a snapshot directory.

A snapshot directory holds one Parquet dataset per table, named
``<table>.parquet`` (``origination``, ``performance``, their ``_reload``
copies, ``archives``, ``release_pages``).  Reads are lazy, so Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanpanel.operators.staging import stage_origination, stage_performance


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def staged_origination(spark: SparkSession, tables_dir: str, name: str = "origination") -> DataFrame:
    return stage_origination(read_table(spark, tables_dir, name))


def staged_performance(spark: SparkSession, tables_dir: str, name: str = "performance") -> DataFrame:
    return stage_performance(read_table(spark, tables_dir, name))
