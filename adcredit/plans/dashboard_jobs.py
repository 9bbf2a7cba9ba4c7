"""Dashboard jobs: unit economics per source, medium, campaign and creative, the
campaign scorecard, payback and their time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.columns import month_start, week_start
from adcredit.operators import economics, timing
from adcredit.plans.inputs import DashboardFilter, Tables
from adcredit.sources.schemas import UTM
from adcredit.sources.storage import new_location, store_table

CONTENT_KEYS = UTM + ("utm_content",)


def zero() -> Column:
    """A bigint 0, for sums where NULL counts as 0."""
    return F.lit(0).cast("bigint")


def _scorecard(
    tables: Tables, combine: str = "distinct", view: DashboardFilter | None = None, sort: bool = True
) -> DataFrame:
    """Scorecard from the mart (spend merged per ``combine``) and the attribution
    table, both optionally under dashboard filters."""
    attributed = tables.attributed()
    mart = tables.mart(combine)
    if view is not None:
        mart = view.apply(mart)
        attributed = view.apply(attributed)
    totals = economics.campaign_totals(mart)
    p90 = timing.lead_close_percentile(timing.conversion_lag(attributed))
    return economics.campaign_scorecard(totals, p90, sort=sort)


def source_unit_economics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """CPU, CPL, CPPU and ROI per ad-platform source; stored as the source
    dashboard table."""
    result = economics.unit_economics(Tables(spark, tables_dir).mart())
    return store_table(result, "source_unit_economics", new_location(spark, "source_unit_economics", out_dir))


def source_unit_economics_summed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source unit economics with both platforms' same-day spend added."""
    return economics.unit_economics(Tables(spark, tables_dir).mart("sum"))


def medium_unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit economics per source and medium of the two ad platforms."""
    return economics.unit_economics(Tables(spark, tables_dir).mart(), by=("utm_source", "utm_medium"))


def source_daily_unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily unit economics per ad-platform source, for the time-series chart."""
    mart = Tables(spark, tables_dir).mart().where(F.col("visit_date").isNotNull())
    return economics.unit_economics(mart, by=("visit_date", "utm_source"), with_cost=True)


def filtered_source_unit_economics(
    spark: SparkSession, tables_dir: str, view: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """Source unit economics on the dashboard-filtered mart."""
    return economics.unit_economics(view.apply(Tables(spark, tables_dir).mart()))


def campaign_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period totals per UTM triple of the ad platforms with positive cost."""
    return economics.campaign_totals(Tables(spark, tables_dir).mart())


def campaign_scorecard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-campaign totals, unit costs, ROI, profit rank and 90th-percentile days to
    purchase; stored as the campaign dashboard table, returned sorted by place."""
    card = _scorecard(Tables(spark, tables_dir), sort=False)
    stored = store_table(card, "campaign_scorecard", new_location(spark, "campaign_scorecard", out_dir))
    return stored.orderBy("place")


def campaign_scorecard_summed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard with both platforms' same-day spend added."""
    return _scorecard(Tables(spark, tables_dir), combine="sum")


def filtered_campaign_scorecard(
    spark: SparkSession, tables_dir: str, view: DashboardFilter = DashboardFilter()
) -> DataFrame:
    """The scorecard on dashboard-filtered data."""
    return _scorecard(Tables(spark, tables_dir), view=view)


def top_profitable_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard's ten most profitable campaigns."""
    return _scorecard(Tables(spark, tables_dir), sort=False).where(F.col("place") <= 10).orderBy("place")


def loss_making_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard campaigns whose revenue falls short of their cost."""
    return _scorecard(Tables(spark, tables_dir), sort=False).where(F.col("net_profit") < 0).orderBy("place")


def mean_close_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard's overall closing time with its counts."""
    tables = Tables(spark, tables_dir)
    totals = economics.campaign_totals(tables.mart())
    p90 = timing.lead_close_percentile(timing.conversion_lag(tables.attributed()))
    return timing.mean_close_time(totals, p90)


def content_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period cost, revenue, profit, rank and unit costs per creative."""
    mart = Tables(spark, tables_dir).mart("distinct", CONTENT_KEYS)
    totals = economics.campaign_totals(mart, keys=CONTENT_KEYS)
    ranked = economics.with_profit_rank(totals, CONTENT_KEYS)
    return ranked.select(
        *CONTENT_KEYS,
        "visitors_count",
        "leads_count",
        "purchases_count",
        "total_cost",
        "revenue",
        "net_profit",
        "place",
        "cpu",
        "cpl",
        "cppu",
        "roi",
    ).orderBy("place")


def channel_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payback of ad spend per source, every source."""
    return economics.payback(Tables(spark, tables_dir).mart(), by=("utm_source",))


def medium_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payback of ad spend per source and medium."""
    return economics.payback(Tables(spark, tables_dir).mart(), by=("utm_source", "utm_medium"))


def campaign_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payback of ad spend per UTM triple."""
    return economics.payback(Tables(spark, tables_dir).mart(), by=UTM)


def source_weekly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly visitors, leads, purchases, revenue and cost per source (ISO weeks)."""
    mart = Tables(spark, tables_dir).mart().where(F.col("visit_date").isNotNull())
    return mart.groupBy(week_start("visit_date").alias("week_start"), "utm_source").agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("revenue").alias("revenue"),
    )


def campaign_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visitors, leads, purchases, cost and revenue per UTM triple."""
    mart = Tables(spark, tables_dir).mart().where(F.col("visit_date").isNotNull())
    return mart.groupBy(month_start("visit_date").alias("month"), *UTM).agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.coalesce(F.sum("total_cost"), zero()).alias("total_cost"),
        F.coalesce(F.sum("revenue"), zero()).alias("revenue"),
    )


def campaign_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-by-day cumulative cost, revenue and profit per UTM triple."""
    return economics.running_totals(Tables(spark, tables_dir).mart())


def campaign_payback_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each campaign's cumulative revenue reaches its cumulative cost."""
    return economics.payback_day(economics.running_totals(Tables(spark, tables_dir).mart()))
