"""Every job with reference SQL returns exactly the rows DuckDB computes from the
same tables, on the regular tables and on the copy with NULLs and repeats."""

from __future__ import annotations

import os

import pytest

from adcredit.plans.sql import names, reference_query
from tests.jobs import job
from tests.oracle import assert_same_rows

ORDERED = {"top_attributed_visitors", "top_daily_campaigns"}
BY_PLACE = {
    "campaign_scorecard", "campaign_scorecard_summed_spend", "filtered_campaign_scorecard", "top_profitable_campaigns", "content_scorecard",
}


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    result = job(name)(spark, tables_dir)
    assert_same_rows(result, tables_dir, reference_query(name), ordered=name in ORDERED)
    if name in BY_PLACE:
        places = [row.place for row in result.select("place").collect()]
        assert places == sorted(places)
