"""Attribution jobs: the stored attribution table, its report export and the
analyses of time to purchase built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcredit.functions.columns import is_listed_paid
from adcredit.operators import attribution as attr
from adcredit.operators import quality, timing
from adcredit.plans.inputs import Tables
from adcredit.sources.reports import read_report_csv, write_report_csv
from adcredit.sources.schemas import ATTRIBUTION_SCHEMA
from adcredit.sources.storage import new_location, store_table


def last_paid_click_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit every visitor to their last paid visit with at most one lead created at
    or after it, store the attribution table and return the stored table."""
    tables = Tables(spark, tables_dir)
    location = new_location(spark, "last_paid_click_mart", out_dir)
    return store_table(tables.attributed(), "last_paid_click_mart", location)


def top_attributed_visitors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten attributed visitors with the largest deals, exported as the
    attribution report CSV; returns the table's rows in report order."""
    tables = Tables(spark, tables_dir)
    top = store_table(attr.top_attributed_visitors(tables.attributed(), 10), "top_attributed_rows")
    write_report_csv(top, new_location(spark, "top_attributed_visitors", out_dir), single_file=True)
    return attr.top_attributed_visitors(top, 10)


def attribution_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the whole attribution table as a CSV report folder and read it back
    with the declared schema."""
    tables = Tables(spark, tables_dir)
    path = write_report_csv(tables.attributed(), new_location(spark, "attribution_csv", out_dir))
    return read_report_csv(spark, path, ATTRIBUTION_SCHEMA)


def last_paid_click_listed_mediums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution where only the seven listed paid mediums count as paid."""
    return Tables(spark, tables_dir).attributed(paid=is_listed_paid("medium"))


def content_last_paid_click_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution down to the ad creative tag (``utm_content``)."""
    return Tables(spark, tables_dir).attributed(with_content=True)


def conversion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days from each attributed click of the two ad platforms to its lead."""
    return timing.conversion_lag(Tables(spark, tables_dir).attributed())


def lead_close_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days within which 90% of each campaign's successful leads arrived."""
    lags = timing.conversion_lag(Tables(spark, tables_dir).attributed())
    return timing.lead_close_percentile(lags)


def approx_lead_close_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 90th-percentile days to a successful lead per campaign."""
    lags = timing.conversion_lag(Tables(spark, tables_dir).attributed())
    return timing.approx_lead_close_percentile(lags)


def lead_close_percentiles_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile days to a successful lead per source."""
    return timing.lead_close_percentiles_by_source(Tables(spark, tables_dir).attributed())


def conversion_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed leads per source, outcome and days after the click."""
    return timing.conversion_lag_histogram(Tables(spark, tables_dir).attributed())


def lead_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed leads, visitors and amounts per source, medium and CRM status."""
    return timing.lead_status_breakdown(Tables(spark, tables_dir).attributed())


def visitor_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead and purchase rates of attributed visitors per source and medium."""
    return timing.visitor_conversion_rates(Tables(spark, tables_dir).attributed())


def paid_touches_before_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid visits of each attributed buyer up to their lead."""
    tables = Tables(spark, tables_dir)
    return timing.paid_touches_before_lead(tables.sessions, tables.attributed())


def unattributed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead records the attribution table does not carry, with the reason."""
    tables = Tables(spark, tables_dir)
    return quality.unattributed_leads(tables.sessions, tables.leads, tables.attributed())
