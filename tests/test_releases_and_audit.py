"""Release detection, backfill planning, audits and gates on small inputs."""

from __future__ import annotations

import pytest
from loanpanel.sources import releases


def pages(spark, htmls):
    return spark.createDataFrame([(i, h) for i, h in enumerate(htmls)], "page_id bigint, html string")


def test_latest_published_quarter(spark):
    # Made-up page text for the test: two release links, a sample link and prose.
    html = ('<a href="download.php?f=historical_data_2023Q4">x</a> sample_2024.zip '
            '<a href="download.php?f=historical_data_2024Q2">y</a> next: historical_data_2024Q3')
    got = releases.latest_published_quarter(pages(spark, [html, None, "sign in"])).collect()
    assert [tuple(r) for r in got] == [(2024, 2)]


def test_latest_published_quarter_none(spark):
    got = releases.latest_published_quarter(pages(spark, ["sign in", None])).collect()
    assert [tuple(r) for r in got] == [(None, None)]


def quarter(spark, rows):
    return spark.createDataFrame(rows, "year int, quarter int")


@pytest.mark.parametrize("loaded", [[(2024, 1)], []])
def test_plan_backfill_new_release(spark, loaded):
    plan = releases.plan_backfill(quarter(spark, [(2024, 2)]), quarter(spark, loaded), 2022)
    assert sorted(tuple(r) for r in plan.collect()) == [(2022, 4), (2023, 4), (2024, 2)]


def test_plan_backfill_up_to_date_and_guards(spark):
    pub = quarter(spark, [(2024, 2)])
    assert releases.plan_backfill(pub, quarter(spark, [(2024, 2)]), 2022).count() == 0
    assert releases.plan_backfill(pub, quarter(spark, [(2025, 1)]), 2022).count() == 0
    assert releases.plan_backfill(pub, quarter(spark, []), 2025).count() == 0
    assert releases.plan_backfill(quarter(spark, [(None, None)]), quarter(spark, []), 2022).count() == 0


def test_latest_loaded_quarter(spark):
    o = quarter(spark, [(2023, 4), (2024, 1), (2024, 1), (2022, 3)])
    assert [tuple(r) for r in releases.latest_loaded_quarter(o).collect()] == [(2024, 1)]
    assert releases.latest_loaded_quarter(quarter(spark, [])).count() == 0
