"""Archive validation, unpacking, parsing and loading with zips built in the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from loanpanel.plans.ingest import audit_table_counts, ingest_archives
from loanpanel.sources.tables import Warehouse

# Made-up loan lines for the test, in the two pipe-delimited layouts.
ORIG_LINE = "|".join(["720", "202103", "N", "205102", "", "0", "1", "P", "80", "30", "200000", "80",
                      "3.5", "R", "N", "FRM", "OH", "SF", "43000", "F21Q10099999", "P", "360", "2",
                      "Seller A", "Servicer B", "", "", "9", "", "2", "N", "N"])
PERF_LINE = "|".join(["F21Q10099999", "202104", "199500.5", "0", "1", "359"] + [""] * 4
                     + ["3.5", "0", "202103"] + [""] * 12 + ["NA"] + [""] * 5 + ["199500.5"])


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def archives_df(spark, items):
    rows = [(i, path, dt.datetime(2024, 10, 1, 0, 0, i), content)
            for i, (path, content) in enumerate(items)]
    return spark.createDataFrame(rows, "archive_id bigint, path string, received_at timestamp, "
                                 "content binary")


def good_zip():
    orig = ("﻿" + ORIG_LINE + "\r\n\r\n   \r\n" + ORIG_LINE.replace("720", "710.9") + "  \n"
            + "1|2").encode("utf-8")
    perf = (PERF_LINE + "\n" + PERF_LINE + "|extra|fields\n").encode("utf-8")
    return make_zip({"historical_data_2021Q1.txt": orig,
                     "historical_data_time_2021Q1.txt": perf, "readme.txt": b"notes"})


def test_load_reads_the_first_field_behind_a_byte_order_mark(spark):
    wh = Warehouse(spark)
    ingest_archives(wh, archives_df(spark, [("x/historical_data_2021Q1.zip", good_zip())]))
    assert sorted(r[0] for r in wh.read("audit_origination").select("credit_score").collect()) == [1, 710, 720]


def test_ingest_replaces_quarter_and_reruns_cleanly(spark):
    perf_only = make_zip({"historical_data_time_2021Q2.txt": PERF_LINE.encode()})
    items = [("x/historical_data_2021Q1.zip", good_zip()),
             ("x/historical_data_2021Q1.zip", good_zip()),
             ("y/historical_data_2021Q2.zip", perf_only),
             ("z/historical_data_2021Q3.zip", b"not a zip")]
    wh = Warehouse(spark)
    first = ingest_archives(wh, archives_df(spark, items))
    report = {r["archive_id"]: tuple(r)[1:] for r in first.report.collect()}
    assert report[0] == (2021, 1, True, None, 3, 2)
    assert report[1] == (2021, 1, True, None, 3, 2)
    assert report[2] == (2021, 2, False, "missing_member", None, None)
    assert report[3] == (2021, 3, False, "signature", None, None)
    once = sorted(tuple(r) for r in audit_table_counts(wh).collect())
    assert once == [(2021, 1, 3, 2)]
    ingest_archives(wh, archives_df(spark, items))
    assert sorted(tuple(r) for r in audit_table_counts(wh).collect()) == once
