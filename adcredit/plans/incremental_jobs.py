"""Jobs that keep stored reports current as rows arrive.

The streaming jobs read the given tables with Spark's file source and stop when they have caught up; on a
schedule the same query goes on with new files.  The merging jobs land the tables in several deliveries and
start the query anew after each.  Each job keeps only the state that its report needs, in a folder of its own, and reads
only the tables behind it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.operators.economics import unit_economics
from adcredit.plans.inputs import Tables
from adcredit.sources.storage import output_root
from adcredit.streaming.facts import SOURCES, table_stream
from adcredit.streaming.reports import LiveReports

DELIVERIES = 2
VISITS = ("clicks", "leads")


def _new_root(spark: SparkSession) -> str:
    return f"{output_root(spark)}/incremental/{uuid.uuid4().hex}"


def _tables_of(kinds: tuple[str, ...]) -> set[str]:
    return {table for kind in kinds for table in SOURCES[kind]}


def _streamed(spark: SparkSession, tables_dir: str, *kinds: str) -> LiveReports:
    reports = LiveReports(spark, _new_root(spark), kinds)
    # As a pattern, the path may name a single file as well as a folder of files.
    reports.follow({name: table_stream(spark, f"{tables_dir}/{name}.parquet*", name) for name in _tables_of(kinds)})
    return reports


def _merged(spark: SparkSession, tables_dir: str, *kinds: str) -> LiveReports:
    """Land the tables in deliveries that mix early and late rows, and merge each as it comes."""
    source, root = Tables(spark, tables_dir), _new_root(spark)
    for delivery in range(DELIVERIES):
        part = F.pmod(F.xxhash64(F.struct("*")), F.lit(DELIVERIES)) == delivery
        for name in _tables_of(kinds):
            getattr(source, name).where(part).write.option("compression", "zstd").parquet(f"{root}/landing/{name}/delivery-{delivery}")
        reports = LiveReports(spark, root, kinds)
        reports.follow({name: table_stream(spark, f"{root}/landing/{name}/*", name) for name in _tables_of(kinds)})
    return reports


def attribution_mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution table, merged by visitor from batches of visits and leads."""
    return _merged(spark, tables_dir, *VISITS).table("attribution")


def daily_cost_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart, with only the days rewritten that a batch changes."""
    return _merged(spark, tables_dir, *VISITS, "spend").table("mart")


def streaming_last_paid_click_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution table from streams of visits and leads."""
    return _streamed(spark, tables_dir, *VISITS).table("attribution")


def streaming_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily funnel from streams of visits and leads."""
    return _streamed(spark, tables_dir, *VISITS).table("funnel")


def streaming_daily_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad spend from the two platforms' streams."""
    return _streamed(spark, tables_dir, "spend").spend()


def streaming_daily_cost_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart from streams of all four tables."""
    return _streamed(spark, tables_dir, *VISITS, "spend").table("mart")


def streaming_source_unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit costs and return per source from the streamed mart."""
    return unit_economics(_streamed(spark, tables_dir, *VISITS, "spend").table("mart"))


def streaming_visits_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and visitors per day and channel from the visit stream."""
    return _streamed(spark, tables_dir, "visits").visits_by_channel()


def streaming_heavy_visitor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors with implausibly many visits in one day, each raised once."""
    return _streamed(spark, tables_dir, "visitor_days").heavy_visitors()


def streaming_lead_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every lead from the stream of lead records."""
    return _streamed(spark, tables_dir, "records").table("records")
