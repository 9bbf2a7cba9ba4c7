"""The daily refresh stores the same tables the single jobs compute."""

from __future__ import annotations

import os

from adcredit.plans.refresh import build_dashboard_tables
from tests.fixtures import SESSIONS, write_tables


def test_a_second_run_replaces_the_reports(spark, out_dir):
    folders = [write_tables(spark, f"{out_dir}/raw-{run}", **rows) for run, rows in enumerate([{}, {"ya": [], "sessions": SESSIONS[:6]}])]
    for folder in folders:
        for name, table in build_dashboard_tables(spark, folder, f"{out_dir}/reports").items():
            assert spark.table(name).collect() == table.collect(), name
    assert spark.table("last_paid_click_mart").count() < len({row[0] for row in SESSIONS})
