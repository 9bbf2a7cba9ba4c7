"""Raw traffic jobs: channels, organic share, heavy visitors, approximate counts
and the relation between ad spend and organic visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import audiences, traffic
from adcredit.plans.inputs import Tables
from adcredit.sources.storage import store_table


def daily_visits_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct visitors per day, source and medium."""
    return traffic.daily_visits_by_channel(Tables(spark, tables_dir).sessions)


def organic_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's visits that are organic."""
    return traffic.organic_share_by_day(Tables(spark, tables_dir).sessions)


def heavy_visitor_detection(spark: SparkSession, tables_dir: str, threshold: int = 300) -> DataFrame:
    """Visitors with implausibly many visits and their share of traffic."""
    return traffic.heavy_visitor_detection(Tables(spark, tables_dir).sessions, threshold)


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and approximate distinct visitors per day and source."""
    return traffic.approx_daily_visitors(Tables(spark, tables_dir).sessions)


def approx_top_campaigns_by_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most visited campaigns over the period."""
    return traffic.top_campaigns_by_visits(Tables(spark, tables_dir).sessions, 20)


def ad_organic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each ad source's daily spend with daily organic visits."""
    t = Tables(spark, tables_dir)
    return traffic.spend_organic_correlation(t.sessions, t.ya_ads, t.vk_ads)


def ad_organic_lagged_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of spend with organic visits 0 to 7 days later."""
    t = Tables(spark, tables_dir)
    return traffic.lagged_spend_organic_correlation(t.sessions, t.ya_ads, t.vk_ads)


def spend_organic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of organic visits on spend per ad source."""
    t = Tables(spark, tables_dir)
    return traffic.spend_organic_regression(t.sessions, t.ya_ads, t.vk_ads)


def source_audience_overlap(
    spark: SparkSession, tables_dir: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """How many visitors each two sources share between two days, from stored summaries per day and source."""
    summaries = store_table(audiences.daily_audiences(Tables(spark, tables_dir).sessions), "daily_audiences")
    return audiences.audience_overlap(summaries, first, last)
