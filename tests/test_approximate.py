"""Approximate jobs stay within their stated error against exact brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from adcredit.plans import attribution_jobs, traffic_jobs
from adcredit.plans.inputs import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_visitors_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    approx = traffic_jobs.approx_daily_visitors(spark, d)
    exact = (
        Tables(spark, d)
        .sessions.where(F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date").alias("visit_date"), "source")
        .agg(F.count(F.lit(1)).alias("visits_exact"), F.count_distinct("visitor_id").alias("exact"))
    )
    exact = exact.withColumnRenamed("visit_date", "day").withColumnRenamed("source", "src")
    on = (F.col("visit_date") == F.col("day")) & F.col("source").eqNullSafe(F.col("src"))
    rows = approx.join(exact, on, "full_outer").collect()
    assert rows
    within5 = 0
    for r in rows:
        assert r["visits"] == r["visits_exact"]
        if r["exact"] == 0:
            assert r["approx_visitors"] == 0
            within5 += 1
            continue
        err = abs(r["approx_visitors"] - r["exact"]) / r["exact"]
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_campaigns_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    top = {r["campaign"]: r["approx_visits"] for r in traffic_jobs.approx_top_campaigns_by_visits(spark, d).collect()}
    counts = {
        r["campaign"]: r["n"]
        for r in Tables(spark, d).sessions.where(F.col("campaign").isNotNull()).groupBy("campaign").agg(
            F.count(F.lit(1)).alias("n")
        ).collect()
    }
    total = sum(counts.values())
    assert 0 < len(top) <= 20
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    for campaign, estimate in top.items():
        assert abs(estimate - counts[campaign]) <= 0.001 * total
        assert counts[campaign] >= twentieth - 0.002 * total
    for campaign, n in counts.items():
        if n > 0.05 * total:
            assert campaign in top


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_lead_close_percentile_rank(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    approx = attribution_jobs.approx_lead_close_percentile(spark, d).collect()
    lags = attribution_jobs.conversion_lag(spark, d).where(F.col("status_id") == 142)
    groups: dict = {}
    for r in lags.collect():
        groups.setdefault((r["utm_source"], r["utm_medium"], r["utm_campaign"]), []).append(r["diff_lids_day"])
    assert len(approx) == len(groups)
    for r in approx:
        values = sorted(groups[(r["utm_source"], r["utm_medium"], r["utm_campaign"])])
        n = len(values)
        assert r["purchases"] == n
        target = math.ceil(0.9 * n)
        slack = max(1, math.ceil(0.01 * n))
        positions = [i + 1 for i, v in enumerate(values) if v == r["approx_p90"]]
        assert positions, "the estimate must be one of the lags"
        assert min(abs(p - target) for p in positions) <= slack
