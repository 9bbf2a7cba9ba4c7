"""Source credits against paths that are walked one by one, lead scores against plain counts, and
heavy visitors split over several tasks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
import random

import pytest

from adcredit.operators.attribution import last_paid_click
from adcredit.operators.journeys import attribution_model_comparison, markov_source_attribution, path_steps
from adcredit.operators.lead_scoring import lead_sale_scores
from adcredit.plans import journey_jobs
from adcredit.plans.refresh import marketing_reports_run
from adcredit.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA

START = dt.datetime(2024, 3, 1)


def _invented_tables(rng):
    """Made-up visits and leads with NULLs, repeats and equal times."""
    sessions = [
        (rng.choice(["a", "b", "c", "d", "e", "f", None]), rng.choice([None] + [START + dt.timedelta(hours=9 * h) for h in range(20)]),
         rng.choice(["x", "y", "z", None]), rng.choice(["cpc", "cpc", "organic", None]), "k", None)
        for _ in range(70)
    ]
    leads = [
        (str(i), rng.choice(["a", "b", "c", "d", None]), START + dt.timedelta(hours=9 * rng.randint(0, 20)), 1, "won", rng.choice([142, 143]))
        for i in range(12)
    ]
    return sessions + sessions[:10], leads


def _credits_by_iteration(sessions, leads):
    """Sale chances found by repeated substitution, once with each source leading nowhere."""
    touches = {}
    for v, at, source, medium, *rest in set(sessions):
        if v and at and medium and medium != "organic":
            touches.setdefault(v, []).append((at, source is None, source or ""))
    steps, sales = {}, 0
    for v, path in touches.items():
        path.sort()
        won = [r[2] for r in leads if r[1] == v and r[5] == 142 and r[2] >= path[0][0]]
        states = ["start"] + [t[1:] for t in path if not won or t[0] <= min(won)] + ["sale" if won else "none"]
        sales += bool(won)
        for a, b in zip(states, states[1:]):
            steps.setdefault(a, []).append(b)

    def chance(removed=None):
        value = {"sale": 1.0, "none": 0.0} | {s: 0.0 for s in steps}
        for _ in range(3000):
            for s, after in steps.items():
                value[s] = sum(value[b] for b in after if b != removed) / len(after)
        return value["start"]

    effects = {s: 1 - chance(s) / chance() for s in steps if s != "start"} if sales else {}
    return {(None if s[0] else s[1]): (e, sales * e / sum(effects.values())) for s, e in effects.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_source_credits_match_walked_paths(spark, seed):
    sessions, leads = _invented_tables(random.Random(seed))
    found = markov_source_attribution(spark.createDataFrame(sessions, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA))
    got = {r.utm_source: (r.removal_effect, r.credited_sales) for r in found.collect()}
    want = _credits_by_iteration(sessions, leads)
    assert got.keys() == want.keys()
    for source, pair in want.items():
        assert got[source] == pytest.approx(pair, abs=1e-6)


def test_source_credits_without_sales(spark):
    visits = spark.createDataFrame([("a", START, "x", "cpc", None, None)], SESSIONS_SCHEMA)
    assert markov_source_attribution(visits, spark.createDataFrame([], LEADS_SCHEMA)).collect() == []


def test_attribution_models_read_the_visits_once(spark):
    sessions, leads = _invented_tables(random.Random(4))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    visits = spark.createDataFrame(sessions, SESSIONS_SCHEMA).mapInPandas(counted, SESSIONS_SCHEMA)
    assert attribution_model_comparison(visits, spark.createDataFrame(leads, LEADS_SCHEMA)).collect()
    assert seen.value == len(sessions)


def test_steps_between_sources_are_counted_without_sorting_aggregates(spark):
    """Such an aggregate holds and sorts all rows of its task."""
    sessions, leads = _invented_tables(random.Random(5))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        path_steps(spark.createDataFrame(sessions, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA)).explain()
    assert "HashAggregate" in text.getvalue() and "SortAggregate" not in text.getvalue()


def test_lead_scores_follow_sources_and_ignore_later_facts(spark):
    day = dt.timedelta(days=1)
    visits = [(f"v{i}", START, "buys" if i % 2 else "never", "cpc", None, None) for i in range(400)]
    leads = [(str(i), f"v{i}", START + day, 5, "", 142 if i % 2 else 143) for i in range(300)]
    fresh = [(str(i), f"v{i}", START + 40 * day, None, None, None) for i in range(300, 400)]
    late_visit = [("v9999", START + 41 * day, "buys", "cpc", None, None)]
    stray = [("9999", "v9999", START + 40 * day, None, None, 142), ("9998", None, START + 40 * day, None, None, 143)]
    scores = lead_sale_scores(
        spark.createDataFrame(visits + late_visit, SESSIONS_SCHEMA), spark.createDataFrame(leads + fresh + stray, LEADS_SCHEMA), START + 30 * day
    )
    found = dict(map(tuple, scores.collect()))
    assert len(found) == 102 and found["301"] > 0.8 and found["300"] < 0.2
    assert found["9999"] == found["9998"] == pytest.approx(0.5)
    nothing = lead_sale_scores(spark.createDataFrame([], SESSIONS_SCHEMA), spark.createDataFrame(fresh, LEADS_SCHEMA), START)
    assert {r.score for r in nothing.collect()} == {0.5}


def test_lead_scores_are_no_worse_than_the_overall_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = dict(map(tuple, journey_jobs.lead_sale_scoring(spark, folder).collect()))
    fate, created = {}, {}
    for r in spark.read.parquet(os.path.join(folder, "leads.parquet")).collect():
        created[r.lead_id] = min(r.created_at, created.get(r.lead_id, r.created_at))
        if r.status_id in (142, 143):
            fate[r.lead_id] = max(r.status_id == 142, fate.get(r.lead_id, False))
    assert scores.keys() == {lead for lead, at in created.items() if at >= journey_jobs.SCORED_FROM}
    learned = [sold for lead, sold in fate.items() if lead not in scores]
    share = sum(learned) / len(learned)

    def loss(score):
        losses = [-math.log(score(lead) if fate[lead] else 1 - score(lead)) for lead in scores if lead in fate]
        return sum(losses) / len(losses)

    assert loss(scores.get) <= 1.01 * loss(lambda lead: share)


def test_reports_run_lists_every_report(spark, sf001, out_dir):
    rows = {r.report_name: r for r in marketing_reports_run(spark, sf001, out_dir).collect()}
    assert len(rows) == 6 and rows["top_daily_campaigns"].row_count == 15
    assert rows["source_unit_economics"].revenue is None and rows["campaign_scorecard"].total_cost > 0


def test_leads_of_a_heavy_visitor_are_split(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {key: spark.conf.get(key, None) for key in small}
    ids = spark.range(0, 40_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 'heavy', concat('v', id)) AS visitor_id")
    leads = ids.selectExpr("cast(id AS string) AS lead_id", "visitor_id", "timestamp_ntz'2024-04-01' AS created_at",
                           "id AS amount", "md5(cast(id AS string)) AS closing_reason", "142 AS status_id")
    visits = ids.selectExpr("visitor_id", "timestamp_ntz'2024-03-01' AS visit_date", "'x' AS source", "'cpc' AS medium", "'k' AS campaign")
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        table = last_paid_click(visits, leads)
        assert len(table.collect()) == 40_000 - 13_334 + 1
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            table.explain("formatted")
        assert "skewed" in text.getvalue() or "skew=true" in text.getvalue()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
