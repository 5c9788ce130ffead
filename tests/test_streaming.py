"""Streams give the batch answer whatever the arrival order, and survive restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from loanpanel.streaming.archive_ingest import ingest_batch, ingest_state, start_archive_ingest
from loanpanel.streaming.release_watch import (
    first_pages,
    new_releases,
    release_watch_result,
    start_release_watch,
)
from loanpanel.sources.tables import Warehouse
from tests.test_archives import PERF_LINE, archives_df, good_zip, make_zip

PAGE_DDL = "page_id bigint, url string, fetched_at timestamp, http_status int, html string"


def link(token):
    return f'<a href="download.php?f=historical_data_{token}">{token}</a>'


def t(days):
    return dt.datetime(2024, 5, 1) + dt.timedelta(days=days)


def page_rows():
    # Made-up copies of a download page: links in no order, prose mentions, sign-in pages.
    return [
        (1, "u", t(0), 200, link("2023Q3") + link("2023Q4") + " next: historical_data_2024Q1"),
        (2, "u", t(5), 200, "please sign in"),
        (3, "u", t(9), 200, link("2023Q4") + link("2024Q1")),
        (4, "u", t(9), 200, link("2024Q1")),
        (5, "u", t(20), 503, None),
        (6, "u", t(30), 200, link("2024Q2") + link("2023Q1")),
        (7, "u", t(31), 200, link("2024Q1")),
    ]


def expected_watch():
    return [(2023, 4, t(0), 1), (2024, 1, t(9), 3), (2024, 2, t(30), 6)]


def test_release_watch_batch(spark):
    df = spark.createDataFrame(page_rows(), PAGE_DDL)
    got = sorted(tuple(r) for r in new_releases(first_pages(df)).collect())
    assert got == expected_watch()


def write_files(spark, folder, groups, ddl):
    for i, rows in enumerate(groups):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i}")


def stream_of(spark, folder, ddl):
    return (spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_release_watch_stream_reordered_and_restarted(spark):
    rows = page_rows()
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{base}/landing"
    # Later pages arrive first, across several micro-batches and two runs.
    write_files(spark, landing, [rows[5:], rows[2:5]], PAGE_DDL)
    q = start_release_watch(stream_of(spark, landing, PAGE_DDL), f"{base}/state", f"{base}/ck")
    q.awaitTermination()
    spark.createDataFrame(rows[:2], PAGE_DDL).coalesce(1).write.parquet(f"{landing}/part9")
    q = start_release_watch(stream_of(spark, landing, PAGE_DDL), f"{base}/state", f"{base}/ck")
    q.awaitTermination()
    got = sorted(tuple(r) for r in release_watch_result(spark, f"{base}/state").collect())
    assert got == expected_watch()


ARCHIVE_DDL = "archive_id bigint, path string, received_at timestamp, content binary"


def test_archive_stream_keeps_latest_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{base}/landing"
    newer = make_zip({"historical_data_2021Q1.txt": b"1|2|3",
                      "historical_data_time_2021Q1.txt": (PERF_LINE + "\n").encode()})
    rows = [tuple(r) for r in archives_df(spark, [
        ("a/historical_data_2021Q1.zip", good_zip()),
        ("b/historical_data_2021Q1.zip", newer),
        ("c/historical_data_2021Q2.zip", b"<html>not a zip</html>"),
    ]).collect()]
    wh = Warehouse(spark)
    # The newer 2021Q1 archive lands first; the older one arrives in a later run.
    write_files(spark, landing, [[rows[1]], [rows[2]]], ARCHIVE_DDL)
    q = start_archive_ingest(wh, stream_of(spark, landing, ARCHIVE_DDL), f"{base}/ck")
    q.awaitTermination()
    first = sorted(tuple(r) for r in ingest_state(wh).collect())
    assert first == [(2021, 1, 1, 1, 1)]
    spark.createDataFrame([rows[0]], ARCHIVE_DDL).coalesce(1).write.parquet(f"{landing}/part9")
    q = start_archive_ingest(wh, stream_of(spark, landing, ARCHIVE_DDL), f"{base}/ck")
    q.awaitTermination()
    assert sorted(tuple(r) for r in ingest_state(wh).collect()) == first


@pytest.mark.parametrize("batches", [1, 2])
def test_damaged_archive_never_replaces_a_good_one(spark, batches):
    # Made up: a later archive of the same quarter whose member fails its checksum.
    good = good_zip()
    at = good.index(b"historical_data_2021Q1.txt") + 40
    damaged = good[:at] + bytes(b ^ 255 for b in good[at:at + 8]) + good[at + 8:]
    rows = archives_df(spark, [("a/historical_data_2021Q1.zip", good), ("b/historical_data_2021Q1.zip", damaged)])
    wh = Warehouse(spark)
    for table, kind in (("audit_origination", "origination"), ("audit_performance", "performance")):
        wh.ensure_loan_table(table, kind)
    for part in [rows] if batches == 1 else [rows.where("archive_id = 0"), rows.where("archive_id = 1")]:
        ingest_batch(wh, part)
    assert [tuple(r) for r in ingest_state(wh).collect()] == [(2021, 1, 0, 3, 2)]
