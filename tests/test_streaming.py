"""Reports that follow files as they arrive equal the batch jobs over all files, across restarts, late rows and a
batch that runs twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adcredit.operators.attribution import last_paid_click
from adcredit.operators.marts import daily_cost_mart, daily_funnel
from adcredit.operators.spend import daily_ad_spend
from adcredit.operators.traffic import daily_visits_by_channel
from adcredit.streaming.facts import found_facts, merged_facts, table_stream
from adcredit.streaming.reports import LiveReports
from tests.fixtures import LEADS, SESSIONS, VK_ADS, YA_ADS, frames

TABLES = ("sessions", "leads", "ya_ads", "vk_ads")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def deliver(spark, root, number, kinds, **tables):
    """Land the tables as new files, and let a new object follow them, as after a restart."""
    for name, df in frames(spark, **({"sessions": [], "leads": [], "ya": [], "vk": []} | tables)).items():
        df.coalesce(1).write.parquet(f"{root}/landing/{name}/delivery-{number}")
    reports = LiveReports(spark, root, kinds, heavy_threshold=3)
    reports.follow({name: table_stream(spark, f"{root}/landing/{name}/*", name) for name in TABLES})
    return reports


@pytest.fixture(scope="module")
def followed(spark):
    root = tempfile.mkdtemp(prefix="adcredit-stream-")
    kinds = ("clicks", "leads", "spend", "visits")
    # Newest rows first, so older days arrive late.
    deliver(spark, root, 0, kinds, sessions=SESSIONS[8:], leads=LEADS[5:], ya=YA_ADS[3:], vk=VK_ADS[2:])
    return deliver(spark, root, 1, kinds, sessions=SESSIONS[:8], leads=LEADS[:5], ya=YA_ADS[:3], vk=VK_ADS[:2])


def assert_current(spark, reports):
    full = frames(spark)
    attributed = last_paid_click(full["sessions"], full["leads"])
    funnel, spend = daily_funnel(attributed), daily_ad_spend(full["ya_ads"], full["vk_ads"])
    assert rows(reports.table("attribution")) == rows(attributed)
    assert rows(reports.table("funnel")) == rows(funnel)
    assert rows(reports.spend()) == rows(spend)
    assert rows(reports.table("mart")) == rows(daily_cost_mart(funnel, spend))


def test_reports_equal_batch_jobs_after_late_rows_and_a_restart(spark, followed):
    assert_current(spark, followed)
    visits = daily_visits_by_channel(frames(spark)["sessions"])
    assert rows(followed.visits_by_channel().select(*visits.columns)) == rows(visits)


def test_a_batch_that_runs_twice_changes_nothing(spark, followed):
    """Repeats the newest batch from its stored rows, as Spark does after a stop between output and checkpoint."""
    newest = followed._stored("clicks").agg(F.max("batch")).first()[0]
    for name in followed.kinds:
        again = followed._stored(name).where(F.col("batch") == newest).drop("batch")
        followed._append(name, spark.createDataFrame(again.collect(), again.schema), newest)
    followed._attribute(newest)
    followed._refresh_mart(newest)
    assert_current(spark, followed)


def test_a_new_lead_brings_the_visitors_latest_click(spark):
    root, kinds = tempfile.mkdtemp(prefix="adcredit-clicks-"), ("clicks", "leads")
    visits = [(visitor, dt.datetime(2024, 3, day), "vk", "cpc", "a", None) for visitor, day in [("v", 1), ("v", 2), ("w", 1)]]
    deliver(spark, root, 0, kinds, sessions=visits)
    reports = deliver(spark, root, 1, kinds, leads=[("7", "v", dt.datetime(2024, 3, 3), 100, "won", 142)])
    newest = reports._stored("clicks").where("batch = 1")
    assert [(r.visitor_id, r.visit_date.day) for r in newest.collect()] == [("v", 2)]
    assert {(r.visitor_id, r.visit_date.day, r.lead_id) for r in reports.table("attribution").collect()} == {("v", 2, "7"), ("w", 1, None)}


def test_leads_are_stored_without_reading_visits(spark, monkeypatch):
    read, merge = {}, LiveReports._merge

    def counted(self, kind, changes, batch):
        read[kind] = changes.count()
        merge(self, kind, changes, batch)

    monkeypatch.setattr(LiveReports, "_merge", counted)
    deliver(spark, tempfile.mkdtemp(prefix="adcredit-reads-"), 0, ("clicks", "leads"), sessions=SESSIONS, leads=LEADS)
    assert read["leads"] == len(LEADS)


def test_a_stop_after_leads_were_stored_loses_none(spark, monkeypatch):
    root, kinds, day = tempfile.mkdtemp(prefix="adcredit-stop-"), ("clicks", "leads"), dt.datetime(2024, 3, 1)
    deliver(spark, root, 0, kinds, sessions=[(visitor, day, "vk", "cpc", "a", None) for visitor in ("v", None)])
    # Invented leads: one recorded twice, and one without a visitor.
    leads = [("7", "v", day, 100, "won", 142)] * 2 + [("8", None, day, 50, None, 1)]
    with monkeypatch.context() as stopped, pytest.raises(StreamingQueryException):
        stopped.setattr(LiveReports, "_publish", lambda *_: 1 / 0)
        deliver(spark, root, 1, kinds, leads=leads)
    reports = deliver(spark, root, 2, kinds)
    assert {(r.visitor_id, r.lead_id) for r in reports.table("attribution").collect()} == {("v", "7"), (None, None)}
    assert [(r.visitors_count, r.leads_count, r.revenue) for r in reports.table("funnel").collect()] == [(1, 1, 100)]


def test_days_with_the_same_counts_are_not_rewritten(spark):
    root, kinds, day = tempfile.mkdtemp(prefix="adcredit-days-"), ("clicks", "leads", "spend"), dt.datetime(2024, 3, 1)
    # Invented records of one lead that differ only in the closing reason; the smaller one counts.
    deliver(spark, root, 0, kinds, sessions=[("v", day, "vk", "cpc", "a", None)], leads=[("7", "v", day, 100, "won", 142)])
    reports = deliver(spark, root, 1, kinds, leads=[("7", "v", day, 100, "paid", 142)])
    assert [r.closing_reason for r in reports.table("attribution").collect()] == ["paid"]
    assert reports.table("mart").count() == 1
    assert reports._stored("mart").where("batch = 1").count() == 0


def test_changed_days_are_found_once(spark, monkeypatch):
    """The funnel's new rows and its changed days come from kept results, not from comparing the stored days for each."""
    read, append, root = [], LiveReports._append, tempfile.mkdtemp(prefix="adcredit-once-")

    def noted(self, name, rows, batch):
        read.extend(rows.inputFiles() if name == "funnel" else [])
        append(self, name, rows, batch)

    monkeypatch.setattr(LiveReports, "_append", noted)
    for number, visits in enumerate([SESSIONS[8:], SESSIONS[:8]]):
        deliver(spark, root, number, ("clicks", "leads"), sessions=visits, leads=LEADS)
    assert read == []


def test_reading_a_report_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="adcredit-reads-")
    reports = LiveReports(spark, root, ("clicks", "leads", "spend"))
    assert [reports.table(name).count() for name in ("attribution", "funnel", "mart")] == [0, 0, 0]
    assert reports.spend().count() == 0
    assert os.listdir(root) == []


def test_facts_are_merged_over_the_columns_of_their_kind(spark, capsys):
    """Wide rows and needless sorts make large batches spill: sums need no sort, and clicks carry nothing of other kinds."""
    facts = found_facts(frames(spark), ("clicks", "leads", "spend"))
    merged = {kind: merged_facts(kind, facts.where(F.col("kind") == kind), None) for kind in ("clicks", "spend")}
    assert merged["clicks"].columns == ["id", "click", "has_leads", "new"]
    merged["spend"].explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_heavy_visitors_are_raised_once_with_final_counts(spark):
    root, found = tempfile.mkdtemp(prefix="adcredit-alerts-"), []
    for number, hours in enumerate([(0, 1), (5, 6), (10,)]):
        visits = [("bot", dt.datetime(2024, 3, 1, hour), "yandex", "cpc", "a", None) for hour in hours]
        reports = deliver(spark, root, number, ("visitor_days",), sessions=visits)
        found.append([(r.visitor_id, r.visits) for r in reports.heavy_visitors().collect()])
    assert found == [[], [("bot", 4)], [("bot", 5)]]
    assert reports._stored("alerts").count() == 1


def test_current_lead_records_prefer_closed_ones(spark):
    root, when = tempfile.mkdtemp(prefix="adcredit-leads-"), dt.datetime(2024, 3, 1)
    # Invented CRM records: an open snapshot, then the closed deal, then a late repeat of the snapshot.
    for number, record in enumerate([("7", "v", when, 100, None, 1), ("7", "v", when, 900, "won", 142), ("7", "v", when, 100, None, 1)]):
        reports = deliver(spark, root, number, ("records",), leads=[record, (None, *record[1:])])
    assert [(r.lead_id, r.status_id, r.amount) for r in reports.table("records").collect()] == [("7", 142, 900)]
