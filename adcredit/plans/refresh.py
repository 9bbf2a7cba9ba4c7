"""The daily dashboard refresh: every stored table and report from one read of the
raw tables.

Attribution is computed once and stored; the daily mart is built from the stored
attribution and stored; the source dashboard table, the campaign scorecard and the
two report exports read those stored tables.  Each later step therefore starts
from small stored tables instead of recomputing the session shuffle, and a lost
executor only recomputes from the last stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.operators import attribution, economics, marts, timing
from adcredit.plans.inputs import Tables
from adcredit.sources.reports import write_report_csv
from adcredit.sources.storage import new_location, point_view_to, store_table


def build_dashboard_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Store the attribution table, the daily cost mart, the source and campaign
    dashboard tables, and export the attribution and spend reports.  Returns the stored tables by name.

    Each has a view of that name in the catalog.  Once all are stored, the views turn from the last run's tables to these."""
    tables = Tables(spark, tables_dir)
    stored: dict[str, DataFrame] = {}
    locations: dict[str, str] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        locations[name] = new_location(spark, name, out_dir)
        stored[name] = store_table(df, name, locations[name])
        return stored[name]

    attributed = keep("last_paid_click_mart", tables.attributed())
    funnel = marts.daily_funnel(attributed)
    mart = keep("daily_cost_mart", marts.daily_cost_mart(funnel, tables.spend()))
    keep("source_unit_economics", economics.unit_economics(mart))
    totals = economics.campaign_totals(mart)
    p90 = timing.lead_close_percentile(timing.conversion_lag(attributed))
    card = keep("campaign_scorecard", economics.campaign_scorecard(totals, p90, sort=False))
    stored["campaign_scorecard"] = card.orderBy("place")
    for name, top in (
        ("top_attributed_visitors", attribution.top_attributed_visitors(attributed, 10)),
        ("top_daily_campaigns", marts.top_daily_campaigns(mart, 15)),
    ):
        write_report_csv(keep(name, top.coalesce(1)), new_location(spark, name, out_dir), single_file=True)
    for name, location in locations.items():
        point_view_to(spark, name, location, "place" if name == "campaign_scorecard" else None)
    return stored


def marketing_reports_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build all stored reports in one run, and list each one's rows, revenue and cost."""

    def contents(name: str, report: DataFrame) -> DataFrame:
        revenue = next((c for c in ("revenue", "amount") if c in report.columns), None)
        cost = "total_cost" if "total_cost" in report.columns else None
        return report.agg(
            F.lit(name).alias("report_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.sum(revenue) if revenue else F.lit(None)).cast("bigint").alias("revenue"),
            (F.sum(cost) if cost else F.lit(None)).cast("bigint").alias("total_cost"),
        )

    reports = build_dashboard_tables(spark, tables_dir, out_dir)
    return reduce(DataFrame.union, [contents(name, report) for name, report in reports.items()])
