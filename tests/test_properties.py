"""Properties of attribution on the regular tables, and plan checks."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from adcredit.operators import attribution, economics, marts, timing
from adcredit.plans.inputs import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_one_row_per_paid_visitor_and_leads_not_before_click(tables):
    attributed = tables.attributed()
    paid_visitors = (
        tables.sessions.where(F.col("medium").isNotNull() & (F.col("medium") != "organic"))
        .select("visitor_id")
        .distinct()
        .count()
    )
    assert attributed.count() == paid_visitors
    assert attributed.select("visitor_id").distinct().count() == paid_visitors
    assert attributed.where(F.col("created_at") < F.col("visit_date")).count() == 0


def test_purchases_never_exceed_visitors(tables):
    funnel = tables.funnel()
    assert funnel.where(F.col("purchases_count") > F.col("visitors_count")).count() == 0


def test_input_order_and_partitioning_do_not_matter(tables):
    base = rows(tables.attributed())
    shuffled = attribution.last_paid_click(
        tables.sessions.repartition(13).orderBy(F.rand(7)), tables.leads.repartition(3).orderBy(F.rand(3))
    )
    assert rows(shuffled) == base


def test_added_organic_visits_change_nothing(tables, spark):
    base = rows(tables.attributed())
    extra = tables.sessions.limit(500).withColumn("medium", F.lit("organic")).withColumn(
        "visit_date", F.col("visit_date") + F.expr("INTERVAL 1 DAY")
    )
    assert rows(attribution.last_paid_click(tables.sessions.unionByName(extra), tables.leads)) == base


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_report_plans_stay_in_the_jvm_without_products(tables):
    attributed = tables.attributed()
    mart = tables.mart()
    totals = economics.campaign_totals(mart)
    p90 = timing.lead_close_percentile(timing.conversion_lag(attributed))
    for df in (
        attribution.top_attributed_visitors(attributed),
        marts.top_daily_campaigns(mart),
        economics.unit_economics(mart),
        economics.campaign_scorecard(totals, p90),
    ):
        text = plan_text(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand"):
            assert forbidden not in text, forbidden


def test_paid_filter_reaches_the_scan(tables):
    text = plan_text(tables.attributed())
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert any("Not(EqualTo(medium,organic))" in line and "IsNotNull(medium)" in line for line in pushed)
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "visit_date" in line]
    assert read_schemas and all("content" not in line for line in read_schemas)


def test_attribution_shuffles_sessions_once(tables):
    attributed = tables.attributed()
    attributed.collect()
    plan = attributed._jdf.queryExecution().executedPlan().toString()
    # Only the adaptive plan as executed, not the initial plan printed after it.
    final_plan = plan.split("== Initial Plan ==")[0]
    session_shuffles = [
        line
        for line in final_plan.splitlines()
        if "Exchange hashpartitioning(visitor_id" in line and "Reused" not in line
    ]
    assert "ReusedExchange" in final_plan
    # One shuffle of sessions, reused by the lead join; leads are shuffled once or
    # broadcast.
    assert 1 <= len(session_shuffles) <= 2
