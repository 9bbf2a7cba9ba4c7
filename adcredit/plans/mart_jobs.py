"""Daily funnel, daily ad spend and the daily cost mart, with the checks of what
the mart carries and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import marts, spend
from adcredit.plans.inputs import DashboardFilter, Tables
from adcredit.sources.reports import read_report_csv, write_report_csv
from adcredit.sources.schemas import DAILY_MART_SCHEMA, UTM
from adcredit.sources.storage import new_location, store_table

CONTENT_KEYS = UTM + ("utm_content",)


def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue per visit day and UTM."""
    return Tables(spark, tables_dir).funnel()


def daily_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per day and UTM of both platforms, equal platform totals merged."""
    return Tables(spark, tables_dir).spend("distinct")


def daily_ad_spend_summed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per day and UTM with both platforms added, one row per key."""
    return Tables(spark, tables_dir).spend("sum")


def daily_cost_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily mart: funnel with same-day spend; stored, and the stored table
    returned."""
    mart = Tables(spark, tables_dir).mart()
    return store_table(mart, "daily_cost_mart", new_location(spark, "daily_cost_mart", out_dir))


def top_daily_campaigns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fifteen campaign days with the most revenue, exported as the spend
    report CSV; returns the exported rows in report order."""
    top = marts.top_daily_campaigns(Tables(spark, tables_dir).mart(), 15)
    path = write_report_csv(top, new_location(spark, "top_daily_campaigns", out_dir), single_file=True)
    return marts.top_daily_campaigns(read_report_csv(spark, path, DAILY_MART_SCHEMA), 15)


def daily_cost_mart_summed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart with both platforms' spend added: each funnel row once."""
    return Tables(spark, tables_dir).mart("sum")


def content_cost_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart down to the creative tag."""
    return Tables(spark, tables_dir).mart("distinct", CONTENT_KEYS)


def unmatched_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend rows that no attributed visitor of that day and UTM carries."""
    tables = Tables(spark, tables_dir)
    return marts.unmatched_daily_spend(tables.spend(), tables.funnel())


def spend_platform_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and UTM triples that both platforms report, and whether they agree."""
    tables = Tables(spark, tables_dir)
    return spend.spend_platform_conflicts(tables.ya_ads, tables.vk_ads)


def spend_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's share of all ad spend."""
    tables = Tables(spark, tables_dir)
    return spend.spend_share_by_source(tables.ya_ads, tables.vk_ads)


def filtered_daily_cost_mart(
    spark: SparkSession, tables_dir: str, view: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """The daily mart under the dashboard filters, applied after attribution."""
    return view.apply(Tables(spark, tables_dir).mart())


def daily_cost_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: all spend, the part the mart carries and the part it drops."""
    tables = Tables(spark, tables_dir)
    return marts.daily_cost_reconciliation(tables.spend(), tables.mart())


def campaign_spend_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertised UTM triple: spend days and spend that attributed visitors
    carry."""
    tables = Tables(spark, tables_dir)
    return marts.campaign_spend_coverage(tables.spend(), tables.funnel())
