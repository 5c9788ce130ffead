"""Files in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from loanpanel.sources.tables import shared_work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no earlier run has used."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read again.

    Later steps then read the files instead of repeating the work, also after
    an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_filesystem(folder: str):
    """The file system of a folder and the folder's path there; tasks use it too."""
    from pyarrow import fs

    if not urlsplit(folder).scheme:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)
