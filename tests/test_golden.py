"""Golden results on the hand-made dataset, including row order."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from adcredit.plans import attribution_jobs, dashboard_jobs, mart_jobs
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="adcredit-golden-"))


def d(day):
    return dt.date(2024, 3, day)


def test_top_attributed_visitors(spark, golden, out_dir):
    rows = attribution_jobs.top_attributed_visitors(spark, golden, out_dir=out_dir).collect()
    got = [(r.visitor_id, r.utm_source, r.utm_medium, r.utm_campaign, r.lead_id, r.amount) for r in rows]
    assert got == [
        ("v01", "yandex", "cpc", "alpha", "L01", 1000),
        ("v05", "telegram", "cpp", "gamma", "L06", 700),
        ("v02", "yandex", "cpc", "alpha", "L02", 500),
        ("v06", "vk", "social", "delta", "L07", 400),
        ("v04", "vk", "cpc", "beta", "L04", 300),
        ("v11", "vk", "cpc", "zeta", "L09", 100),
        ("v07", "yandex", "cpc", "omega", "L08", 50),
        ("v09", "yandex", "cpc", None, None, None),
        ("v03", "vk", "cpc", "beta", None, None),
        ("v10", "site", "referral", "gamma", None, None),
    ]
    assert rows[0].visit_date == dt.datetime(2024, 3, 1, 10, 0)
    assert rows[0].closing_reason == "won" and rows[0].status_id == 142


def test_top_daily_campaigns(spark, golden, out_dir):
    rows = mart_jobs.top_daily_campaigns(spark, golden, out_dir=out_dir).collect()
    assert [tuple(r) for r in rows] == [
        (d(1), 2, "yandex", "cpc", "alpha", 200, 2, 2, 1500),
        (d(2), 1, "telegram", "cpp", "gamma", None, 1, 1, 700),
        (d(2), 1, "vk", "social", "delta", None, 1, 1, 400),
        (d(1), 1, "vk", "cpc", "beta", 100, 1, 1, 300),
        (d(3), 1, "vk", "cpc", "zeta", 30, 1, 1, 100),
        (d(2), 1, "yandex", "cpc", "omega", 90, 1, 0, 50),
        (d(2), 1, "yandex", "cpc", None, None, 0, 0, None),
        (d(3), 1, "site", "referral", "gamma", None, 0, 0, None),
        (d(3), 1, "vk", "cpc", "beta", 60, 0, 0, None),
    ]


def test_source_unit_economics(spark, golden, out_dir):
    rows = {r.utm_source: tuple(r)[1:] for r in dashboard_jobs.source_unit_economics(spark, golden, out_dir=out_dir).collect()}
    assert rows == {
        "vk": (Decimal("47.50"), Decimal("63.33"), Decimal("63.33"), Decimal("321.05")),
        "yandex": (Decimal("72.50"), Decimal("96.67"), Decimal("145.00"), Decimal("434.48")),
    }


def test_campaign_scorecard(spark, golden, out_dir):
    rows = [tuple(r) for r in dashboard_jobs.campaign_scorecard(spark, golden, out_dir=out_dir).collect()]
    D = Decimal
    assert rows == [
        ("yandex", "cpc", "alpha", 2, 2, 2, 200, 1500, 1, D("100.00"), D("100.00"), D("100.00"), D("650.00"), 1300, 4, 2),
        ("vk", "cpc", "beta", 2, 1, 1, 160, 300, 2, D("80.00"), D("160.00"), D("160.00"), D("87.50"), 140, 1, 2),
        ("vk", "cpc", "zeta", 1, 1, 1, 30, 100, 3, D("30.00"), D("30.00"), D("30.00"), D("233.33"), 70, 0, 2),
        ("yandex", "cpc", "omega", 1, 1, 0, 90, 50, 4, D("90.00"), D("90.00"), D("0.00"), D("-44.44"), -40, 0, 2),
    ]


def test_scorecard_schema(spark, golden, out_dir):
    schema = dashboard_jobs.campaign_scorecard(spark, golden, out_dir=out_dir).schema
    assert schema.simpleString() == (
        "struct<utm_source:string,utm_medium:string,utm_campaign:string,visitors_count:bigint,"
        "leads_count:bigint,purchases_count:bigint,total_cost:bigint,revenue:bigint,place:bigint,"
        "cpu:decimal(20,2),cpl:decimal(20,2),cppu:decimal(20,2),roi:decimal(20,2),net_profit:bigint,"
        "close_leads_90perc:bigint,middle_90_perc:bigint>"
    )
