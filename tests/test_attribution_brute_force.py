"""Attribution on random small tables equals a plain-Python brute force of the
rules: latest paid visit (undated counts as latest, ties by tags, NULLs last),
then the earliest eligible lead with the stated tie order."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adcredit.operators.attribution import last_paid_click
from adcredit.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA

# Invented values: a few visitors, instants and tags so that ties are common.
VISITORS = ["a", "b", "c", None]
INSTANTS = [dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 2, 9), None]
SOURCES = ["vk", "yandex", "Yandex", None]
MEDIUMS = ["cpc", "social", "organic", "", "CPC", None]
CAMPAIGNS = ["x", "y", None]

session_rows = st.lists(
    st.tuples(
        st.sampled_from(VISITORS),
        st.sampled_from(INSTANTS),
        st.sampled_from(SOURCES),
        st.sampled_from(MEDIUMS),
        st.sampled_from(CAMPAIGNS),
        st.just(None),
    ),
    max_size=14,
)
lead_rows = st.lists(
    st.tuples(
        st.sampled_from(["L1", "L2", "L3"]),
        st.sampled_from(VISITORS),
        st.sampled_from([i for i in INSTANTS if i is not None]),
        st.sampled_from([None, 0, 5]),
        st.sampled_from([None, "r", "q"]),
        st.sampled_from([142, 143, None]),
    ),
    max_size=8,
)


def nulls_last(v):
    return (v is None, v if v is not None else 0)


def brute_force(sessions, leads):
    paid = [s for s in sessions if s[3] is not None and s[3] != "organic"]
    out = []
    for visitor in {s[0] for s in paid}:
        mine = [s for s in paid if s[0] == visitor]
        winner = min(
            mine,
            key=lambda s: (
                s[1] is not None,
                -(s[1].timestamp()) if s[1] is not None else 0,
                nulls_last(s[2]),
                nulls_last(s[3]),
                nulls_last(s[4]),
            ),
        )
        eligible = [
            lead
            for lead in leads
            if visitor is not None and winner[1] is not None and lead[1] == visitor and lead[2] >= winner[1]
        ]
        lead = (
            min(eligible, key=lambda r: (r[2], nulls_last(r[0]), nulls_last(r[3]), nulls_last(r[5]), nulls_last(r[4])))
            if eligible
            else (None, None, None, None, None, None)
        )
        out.append((visitor, winner[1], winner[2], winner[3], winner[4], lead[0], lead[2], lead[3], lead[4], lead[5]))
    return out


def key(row):
    return tuple((v is None, str(v)) for v in row)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_matches_brute_force(spark, sessions, leads):
    got = last_paid_click(
        spark.createDataFrame(sessions, SESSIONS_SCHEMA), spark.createDataFrame(leads, LEADS_SCHEMA)
    ).collect()
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(sessions, leads), key=key)
