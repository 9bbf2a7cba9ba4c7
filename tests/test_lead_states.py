"""Lead states, time to sale, browsing sessions and shared audiences on small made-up tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from adcredit.operators.audiences import audience_overlap, daily_audiences
from adcredit.operators.browsing import browsing_sessions
from adcredit.operators.lead_states import lead_status_by_day, time_to_sale
from adcredit.operators.timing import sale_closing
from adcredit.sources.schemas import ATTRIBUTION_SCHEMA, LEAD_HISTORY_SCHEMA, SESSIONS_SCHEMA


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 3, day, hour, minute, second)


def log(spark, *writes):
    """Invented writes of (lead, time, status, amount), numbered in order."""
    rows = [(i, lead, when, "v", at(1), amount, None, status) for i, (lead, when, status, amount) in enumerate(writes)]
    return spark.createDataFrame(rows, LEAD_HISTORY_SCHEMA)


def test_leads_leave_their_old_state_when_refunded_or_reopened(spark):
    history = log(
        spark, ("a", at(1, 9), 1, None), ("a", at(1, 10), 142, 100), ("b", at(2, 9), None, 50), ("b", at(2, 9), 143, 0),
        ("a", at(4, 8), 143, 0), ("b", at(4, 23, 59), 142, None), ("b", at(5), 7, 30),
    )
    days = [tuple(row) for row in lead_status_by_day(history.union(history)).orderBy("status_day").collect()]
    counts = [(0, 1, 0, 100), (0, 1, 1, 100), (0, 1, 1, 100), (0, 1, 1, 0), (1, 0, 1, 0)]
    assert days == [(dt.date(2024, 3, 1 + i), *row) for i, row in enumerate(counts)]
    assert lead_status_by_day(history.limit(0)).count() == 0


def test_the_last_write_decides_whether_a_lead_is_sold(spark):
    history = log(spark, ("a", at(1), 142, 9), ("a", at(2), 1, 9), ("b", at(3), 143, 0), ("b", at(3), 142, 9), ("b", at(2), 142, 9))
    assert [tuple(row) for row in sale_closing(history).collect()] == [("b", at(2))]


def test_young_leads_are_no_failures(spark):
    # Clicks on day 1: sold after 2 days, sold after 5 and then refunded, lost; and a click on day 7 that is still open on day 11.
    history = log(
        spark, ("a", at(3), 142, 9), ("b", at(6), 142, 9), ("b", at(8), 143, 0), ("c", at(4), 143, 0), ("d", at(11), 1, None), ("x", at(2), 142, 1)
    )
    clicks = [(lead, at(day, 23), "s", "cpc", None, lead, at(day, 23), 9, None, 1) for lead, day in (("a", 1), ("b", 1), ("c", 1), ("d", 7), ("gone", 1))]
    found = time_to_sale(spark.createDataFrame(clicks, ATTRIBUTION_SCHEMA), history).orderBy("days").collect()
    assert [row[:4] for row in found] == [("s", 2, 1, 4), ("s", 5, 1, 2)]
    assert [round(row.sold_share, 12) for row in found] == [0.25, 1 - 0.75 * 0.5]


def test_browsing_sessions_end_after_thirty_minutes_only(spark):
    visits = [
        ("v", at(1, 23, 50), "b", None, None, None), ("v", at(1, 23, 50), "a", "cpc", None, None), ("v", at(2, 0, 19, 59), "c", None, None, None),
        ("v", at(2, 0, 49, 59), None, "x", None, None), ("w", at(2, 0, 20), "d", None, None, None), (None, at(1), "a", None, None, None), ("w", None, "a", None, None, None),
    ]
    sessions = spark.createDataFrame(visits + visits[:2], SESSIONS_SCHEMA)
    found = sorted((tuple(row) for row in browsing_sessions(sessions).collect()), key=str)
    assert found == sorted([
        ("v", at(1, 23, 50), at(2, 0, 19, 59), 3, "a", "cpc", None),
        ("v", at(2, 0, 49, 59), at(2, 0, 49, 59), 1, None, "x", None),
        ("w", at(2, 0, 20), at(2, 0, 20), 1, "d", None, None),
    ], key=str)


def test_audience_overlap_for_a_range_of_days(spark):
    chance = random.Random(4)
    visits = {(f"v{chance.randrange(60_000)}", day, source) for source, count in (("a", 40_000), ("b", 20_000), ("c", 500)) for day in (1, 2, 3) for _ in range(count)}
    visits.add(("only", 9, "d"))
    rows = [(visitor, at(day), source, None, None, None) for visitor, day, source in visits]
    audiences = daily_audiences(spark.createDataFrame(rows, SESSIONS_SCHEMA)).persist()
    for first, last in ((None, None), (dt.date(2024, 3, 2), dt.date(2024, 3, 3))):
        exact: dict[str, set] = {}
        for visitor, day, source in visits:
            if first is None or 2 <= day <= 3:
                exact.setdefault(source, set()).add(visitor)
        found = {(row.source_a, row.source_b): row for row in audience_overlap(audiences, first, last).collect()}
        assert set(found) == set(itertools.combinations(sorted(exact), 2))
        for (a, b), row in found.items():
            assert abs(row.visitors_a - len(exact[a])) <= 0.05 * len(exact[a]) and abs(row.visitors_b - len(exact[b])) <= 0.05 * len(exact[b])
            assert abs(row.shared_visitors - len(exact[a] & exact[b])) <= 0.05 * len(exact[a] | exact[b])
