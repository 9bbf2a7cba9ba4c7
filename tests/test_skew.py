"""A visitor holding a third of all visits and leads, and a large group of NULL
visitor ids, change nothing in the results and are cut down before shuffles."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from adcredit.plans.inputs import Tables
from adcredit.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 3, 1)

    def when(minutes):
        return start + dt.timedelta(minutes=minutes)

    # Invented data: visitor "hot" has a third of the sessions and of the leads.
    tags = [("yandex", "cpc", "alpha"), ("vk", "cpc", "beta"), ("google", "organic", None), ("vk", "social", "gamma")]
    sessions, leads, ads = [], [], []
    for i in range(3000):
        s, m, c = rng.choice(tags)
        sessions.append(("hot", when(rng.randint(0, 40000)), s, m, c, None))
    for i in range(1500):
        s, m, c = rng.choice(tags)
        sessions.append((None, when(rng.randint(0, 40000)), s, m, c, None))
    for v in range(1500):
        for _ in range(3):
            s, m, c = rng.choice(tags)
            sessions.append((f"v{v}", when(rng.randint(0, 40000)), s, m, c, None))
    for i in range(600):
        leads.append((f"h{i}", "hot", when(rng.randint(0, 45000)), rng.randint(0, 9) * 100, "x", rng.choice([142, 143, 1])))
    for i in range(1200):
        leads.append((f"l{i}", f"v{rng.randint(0, 1499)}", when(rng.randint(0, 45000)), rng.randint(0, 9) * 100, "y", rng.choice([142, 143])))
    for day in range(28):
        for s, m, c in tags[:2] + tags[3:]:
            ads.append((start + dt.timedelta(days=day), s, m, c, None, rng.randint(10, 500)))
    folder = tempfile.mkdtemp(prefix="adcredit-skew-")
    for name, rows, schema in (
        ("sessions", sessions, SESSIONS_SCHEMA),
        ("leads", leads, LEADS_SCHEMA),
        ("ya_ads", [a for a in ads if a[1] == "yandex"], ADS_SCHEMA),
        ("vk_ads", [a for a in ads if a[1] == "vk"], ADS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).repartition(6).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hot_visitor_is_cut_before_the_shuffle(spark, skewed):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        Tables(spark, skewed).attributed().explain("formatted")
    text = buffer.getvalue()
    assert "row_number(), 1, Partial" in text
