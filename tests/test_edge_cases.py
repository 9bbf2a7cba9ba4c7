"""One test per attribution or reporting rule, on tiny invented inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from adcredit.functions.columns import exact_ratio
from adcredit.operators import attribution, economics, marts, spend, timing, traffic
from adcredit.sources.readers import SchemaMismatchError, read_table
from adcredit.sources.reports import read_report_csv, write_report_csv
from adcredit.sources.schemas import ADS_SCHEMA, ATTRIBUTION_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA
from tests.fixtures import frames, ts


def sessions(spark, rows):
    return spark.createDataFrame(rows, SESSIONS_SCHEMA)


def leads(spark, rows):
    return spark.createDataFrame(rows, LEADS_SCHEMA)


def ads(spark, rows):
    return spark.createDataFrame(rows, ADS_SCHEMA)


def test_same_instant_sessions_break_ties_by_tags(spark):
    s = sessions(spark, [("v", ts(1, 9), "yandex", "cpc", "a", None), ("v", ts(1, 9), "vk", "cpc", "a", None)])
    rows = attribution.last_paid_click(s, leads(spark, [])).collect()
    assert [(r.utm_source, r.lead_id) for r in rows] == [("vk", None)]


def test_undated_session_wins_and_takes_no_lead(spark):
    s = sessions(spark, [("v", ts(1, 9), "vk", "cpc", "a", None), ("v", None, "yandex", "cpc", "b", None)])
    lead_rows = [("L1", "v", ts(2, 9), 10, "won", 142)]
    rows = attribution.last_paid_click(s, leads(spark, lead_rows)).collect()
    assert [(r.utm_source, r.visit_date, r.lead_id) for r in rows] == [("yandex", None, None)]


def test_later_click_removes_the_lead_and_lead_ties_use_the_order(spark):
    s = sessions(
        spark,
        [
            ("a", ts(1, 9), "vk", "cpc", "x", None),
            ("a", ts(3, 9), "vk", "cpc", "y", None),
            ("b", ts(1, 9), "vk", "cpc", "x", None),
        ],
    )
    lead_rows = [
        ("L1", "a", ts(2, 9), 10, "won", 142),
        ("L3", "b", ts(2, 9), 30, "won", 142),
        ("L2", "b", ts(2, 9), 20, None, 143),
        ("L0", "b", ts(1, 8), 5, "early", 142),
    ]
    rows = {r.visitor_id: r for r in attribution.last_paid_click(s, leads(spark, lead_rows)).collect()}
    assert rows["a"].lead_id is None and rows["a"].utm_campaign == "y"
    assert rows["b"].lead_id == "L2" and rows["b"].closing_reason is None


def test_null_visitor_ids_form_one_row_and_count_as_no_visitor(spark):
    s = sessions(spark, [(None, ts(1, 9), "vk", "cpc", "a", None), (None, ts(1, 10), "vk", "cpc", "a", None)])
    attributed = attribution.last_paid_click(s, leads(spark, [("L", None, ts(2, 1), 1, "x", 142)]))
    rows = attributed.collect()
    assert len(rows) == 1 and rows[0].lead_id is None
    funnel = marts.daily_funnel(attributed).collect()
    assert funnel[0].visitors_count == 0


def test_paid_rule_is_exact(spark):
    s = sessions(
        spark,
        [
            ("a", ts(1, 9), "google", "Organic", None, None),
            ("b", ts(1, 9), "yandex", "", None, None),
            ("c", ts(1, 9), "google", "organic", None, None),
            ("d", ts(1, 9), "yandex", None, None, None),
        ],
    )
    got = sorted(r.visitor_id for r in attribution.last_paid_click(s, leads(spark, [])).collect())
    assert got == ["a", "b"]


def test_equal_platform_totals_merge_and_unequal_ones_duplicate(spark):
    ya = ads(spark, [(ts(1, 0), "yandex", "cpc", "a", None, 100)])
    vk_same = ads(spark, [(ts(1, 0), "yandex", "cpc", "a", None, 100)])
    vk_other = ads(spark, [(ts(1, 0), "yandex", "cpc", "a", None, 60)])
    assert [r.total_cost for r in spend.daily_ad_spend(ya, vk_same).collect()] == [100]
    assert [r.total_cost for r in spend.daily_ad_spend(ya, vk_same, combine="sum").collect()] == [200]
    assert sorted(r.total_cost for r in spend.daily_ad_spend(ya, vk_other).collect()) == [60, 100]
    assert [r.total_cost for r in spend.daily_ad_spend(ya, vk_other, combine="sum").collect()] == [160]
    conflicts = spend.spend_platform_conflicts(ya, vk_other).collect()
    assert [(r.ya_cost, r.vk_cost, r.same) for r in conflicts] == [(100, 60, False)]


@pytest.mark.parametrize(
    "n, d, scale, expected",
    [
        (201, 200, 1, "1.01"),
        (183 - 160, 160, 100, "14.38"),
        (137 - 160, 160, 100, "-14.38"),
        (112344951 - 100000000, 100000000, 100, "12.34"),
        (1, 8, 1, "0.13"),
        (-1, 8, 1, "-0.13"),
        (5, 0, 1, None),
        (None, 5, 1, None),
    ],
)
def test_exact_ratio_rounds_half_away_from_zero(spark, n, d, scale, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    value = df.select(exact_ratio("n", "d", scale).alias("r")).collect()[0].r
    assert value == (None if expected is None else Decimal(expected))


def test_source_without_leads_gives_null_ratios_but_scorecard_zero(spark):
    mart = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 2, "vk", "cpc", "a", 100, 0, 0, None)],
        "visit_date date, visitors_count bigint, utm_source string, utm_medium string, utm_campaign string, "
        "total_cost bigint, leads_count bigint, purchases_count bigint, revenue bigint",
    )
    src = economics.unit_economics(mart).collect()[0]
    assert (src.cpu, src.cpl, src.cppu, src.roi) == (Decimal("50.00"), None, None, None)
    totals = economics.campaign_totals(mart)
    empty_p90 = spark.createDataFrame([], "utm_source string, utm_medium string, utm_campaign string, close_leads_90perc bigint")
    card = economics.campaign_scorecard(totals, empty_p90).collect()[0]
    assert (card.cpl, card.cppu, card.roi) == (Decimal("0.00"), Decimal("0.00"), Decimal("-100.00"))
    assert card.close_leads_90perc == 0 and card.middle_90_perc is None


@pytest.mark.parametrize("top, expected", [(10, 9), (11, 10), (5, 5), (1, 1)])
def test_discrete_percentile_position(spark, top, expected):
    lags = spark.createDataFrame(
        [("vk", "cpc", "a", i, 142) for i in range(1, top + 1)],
        "utm_source string, utm_medium string, utm_campaign string, diff_lids_day int, status_id int",
    )
    assert timing.lead_close_percentile(lags).collect()[0].close_leads_90perc == expected


def test_equal_profit_places_follow_tag_order(spark):
    totals = spark.createDataFrame(
        [("vk", "cpc", "b", 1, 1, 1, 10, 20), ("vk", "cpc", "a", 1, 1, 1, 10, 20), ("yandex", "cpc", "a", 1, 1, 1, 5, 100)],
        "utm_source string, utm_medium string, utm_campaign string, visitors_count bigint, leads_count bigint, "
        "purchases_count bigint, total_cost bigint, revenue bigint",
    )
    ranked = economics.with_profit_rank(totals).orderBy("place").collect()
    assert [(r.utm_campaign, r.utm_source, r.place) for r in ranked] == [("a", "yandex", 1), ("a", "vk", 2), ("b", "vk", 3)]


def test_constant_spend_gives_null_correlation(spark):
    s = sessions(spark, [(f"v{i}", ts(i, 9), "google", "organic", None, None) for i in range(1, 5)] + [("w", ts(2, 9), "google", "organic", None, None)])
    ya = ads(spark, [(ts(i, 0), "yandex", "cpc", "a", None, 50) for i in range(1, 5)])
    vk = ads(spark, [])
    row = traffic.spend_organic_correlation(s, ya, vk).collect()[0]
    assert row.days_count == 4 and row.correlation is None


def test_correlation_matches_brute_force(spark):
    import numpy as np

    organic = {1: 3, 2: 5, 4: 2, 6: 7}
    spend_rows = {(1, "yandex"): 10, (3, "yandex"): 40, (4, "vk"): 5, (6, "yandex"): 25, (7, "vk"): 9}
    s = sessions(spark, [(f"v{d}-{k}", ts(d, 9), "google", "organic", None, None) for d, n in organic.items() for k in range(n)])
    ya = ads(spark, [(ts(d, 0), src, "cpc", "a", None, x) for (d, src), x in spend_rows.items() if src == "yandex"])
    vk = ads(spark, [(ts(d, 0), src, "cpc", "a", None, x) for (d, src), x in spend_rows.items() if src == "vk"])
    days = sorted(set(organic) | {d for d, _ in spend_rows})
    got = {r.utm_source: r for r in traffic.lagged_spend_organic_correlation(s, ya, vk).collect()}
    got = {(r.utm_source, r.lag_days): r for r in traffic.lagged_spend_organic_correlation(s, ya, vk).collect()}
    for src in ("yandex", "vk"):
        for k in range(8):
            pairs = [(spend_rows.get((d, src), 0), organic.get(d + k, 0)) for d in days if d + k in days]
            row = got[(src, k)]
            assert row.pairs_count == len(pairs)
            xs = np.array([p[0] for p in pairs], dtype=float)
            ys = np.array([p[1] for p in pairs], dtype=float)
            if len(pairs) < 2 or xs.std() == 0 or ys.std() == 0:
                assert row.correlation is None
            else:
                assert row.correlation == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]), abs=1e-9)


def test_report_csv_round_trip_keeps_values(spark):
    # Made-up attribution rows: a zero-padded id, Cyrillic text with a comma and
    # quotes, trailing blanks, an empty medium, milliseconds and NULLs.
    rows = [
        ("a", dt.datetime(2024, 3, 1, 10, 0, 0, 701000), "yandex", "", "кампания, \"весна\" ", "007", ts(2, 1), None, "Успешная продажа ", 142),
        ("b", None, None, "cpc", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ATTRIBUTION_SCHEMA)
    path = write_report_csv(df, os.path.join(tempfile.mkdtemp(), "report"))
    back = read_report_csv(spark, path, ATTRIBUTION_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_empty_inputs_give_empty_results_with_schemas(spark):
    f = frames(spark, sessions=[], leads=[], ya=[], vk=[])
    attributed = attribution.last_paid_click(f["sessions"], f["leads"])
    assert attributed.count() == 0
    assert attributed.schema == ATTRIBUTION_SCHEMA
    mart = marts.daily_cost_mart(marts.daily_funnel(attributed), spend.daily_ad_spend(f["ya_ads"], f["vk_ads"]))
    assert mart.count() == 0
    assert economics.unit_economics(mart).count() == 0


def test_reader_rejects_a_wrong_column_type(spark):
    folder = tempfile.mkdtemp()
    spark.createDataFrame([("1", "v", "2024-03-01", 5, "x", 142)], "lead_id string, visitor_id string, created_at string, amount bigint, closing_reason string, status_id int").write.parquet(
        os.path.join(folder, "leads.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, folder, "leads")


def test_tables_stored_as_folders_are_read(spark):
    folder = tempfile.mkdtemp()
    f = frames(spark)
    for name, df in f.items():
        df.repartition(3).write.parquet(os.path.join(folder, name))
    sessions = read_table(spark, folder, "sessions")
    assert sessions.count() == f["sessions"].count()
    assert sessions.schema == SESSIONS_SCHEMA
