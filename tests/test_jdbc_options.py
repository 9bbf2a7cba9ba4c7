"""Day slices of a database read: every row, with or without a day, meets exactly one."""

from __future__ import annotations

from datetime import date, timedelta

import duckdb
import pytest

from adcredit.plans import inputs
from adcredit.sources.readers import day_slices


@pytest.mark.parametrize("slices", [1, 2, 7, 64, 500])
def test_day_slices_have_no_gap_and_no_overlap(slices):
    first, last = date(2024, 3, 1), date(2024, 5, 31)
    conditions = day_slices("visit_date", first, last, slices)
    assert len(conditions) == min(slices, 92)
    con = duckdb.connect()
    con.execute("CREATE TABLE visits (visit_date TIMESTAMP)")
    days = [None, *(first + timedelta(days=i, hours=0) for i in range(-3, 96))]
    con.executemany("INSERT INTO visits VALUES (?)", [[day] for day in days])
    con.execute("INSERT INTO visits SELECT visit_date + INTERVAL 86399999999 MICROSECOND FROM visits")
    hits = " + ".join(f"coalesce(({c})::INT, 0)" for c in conditions)
    assert con.execute(f"SELECT min({hits}), max({hits}) FROM visits").fetchone() == (1, 1)


def test_tables_are_read_in_slices_without_any_setting(spark, monkeypatch):
    """No database runs here: the two functions that would ask one are replaced."""
    monkeypatch.setattr(inputs, "jdbc_day_range", lambda spark, url, table, column, options: (date(2024, 3, 1), date(2024, 5, 31)))
    monkeypatch.setattr(inputs, "read_jdbc_table", lambda spark, url, table, schema, slices, options: slices)
    slices = inputs.Tables(spark, "jdbc:made-up").leads
    assert len(slices) == inputs.JDBC_SLICES and "created_at" in slices[0]
    monkeypatch.setattr(inputs, "jdbc_day_range", lambda *_: None)
    assert inputs.Tables(spark, "jdbc:made-up").leads is None
