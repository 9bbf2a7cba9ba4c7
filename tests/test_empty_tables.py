"""Reports over empty tables keep one row per column or table, with zeros; and exported
rows keep their microseconds."""

from __future__ import annotations

from datetime import datetime

import pytest

from adcredit.plans import attribution_jobs, quality_jobs
from adcredit.sources.schemas import TABLE_SCHEMAS


@pytest.fixture()
def empty_tables(spark, out_dir):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir


@pytest.mark.parametrize("table", ["sessions", "leads"])
def test_column_reports(spark, empty_tables, table):
    rows = getattr(quality_jobs, f"{table}_quality_report")(spark, empty_tables).collect()
    assert [tuple(row) for row in rows] == [(table, name, 0, 0, 0) for name in TABLE_SCHEMAS[table].fieldNames()]


def test_ads_report(spark, empty_tables):
    rows = quality_jobs.ads_quality_report(spark, empty_tables).collect()
    assert {tuple(row) for row in rows} == {(name, 0, 0, 0, 0, 0, 0, None, None) for name in ("ya_ads", "vk_ads")}


def test_ingest(spark, empty_tables):
    rows = quality_jobs.marketing_tables_ingest(spark, empty_tables).collect()
    assert {tuple(row) for row in rows} == {(name, 0, 0, 0) for name in TABLE_SCHEMAS}


def test_top_visitors_keep_microseconds(spark, out_dir):
    visit = datetime(2024, 3, 1, 10, 0, 0, 123456)
    # A made-up visit at a time finer than a millisecond.
    for name, schema in TABLE_SCHEMAS.items():
        rows = [("v1", visit, "vk", "cpc", "spring", "a")] if name == "sessions" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/{name}.parquet")
    assert attribution_jobs.top_attributed_visitors(spark, out_dir).first().visit_date == visit
