"""Jobs on visitors' paths and on the way from lead to sale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adcredit.operators import browsing, journeys, lead_scoring, lead_states, timing
from adcredit.plans.inputs import Tables

#: Leads created from this time on are scored; closed leads before it are learned from.
SCORED_FROM = datetime(2024, 5, 1)


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per campaign by last-click, first-click and linear attribution."""
    tables = Tables(spark, tables_dir)
    return journeys.attribution_model_comparison(tables.sessions, tables.leads)


def markov_source_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales credited to sources by how many would be lost without each."""
    tables = Tables(spark, tables_dir)
    return journeys.markov_source_attribution(tables.sessions, tables.leads)


def paid_path_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many paid visits buyers made before their lead, per source."""
    tables = Tables(spark, tables_dir)
    return journeys.paid_path_length(timing.paid_touches_before_lead(tables.sessions, tables.attributed()))


def weekly_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return visits and sales of each week's new visitors, week by week."""
    tables = Tables(spark, tables_dir)
    return journeys.weekly_cohort_revenue(tables.sessions, tables.leads)


def lead_to_purchase_funnel_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly leads, purchases and conversion rate per campaign."""
    return timing.lead_to_purchase_funnel_by_week(Tables(spark, tables_dir).attributed())


def campaign_sale_closing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days within which 90% of each campaign's sales were closed, by the CRM's change log."""
    tables = Tables(spark, tables_dir)
    return timing.campaign_sale_closing_time(tables.attributed(), tables.lead_history)


def lead_sale_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of a sale for every lead created since ``SCORED_FROM``."""
    tables = Tables(spark, tables_dir)
    return lead_scoring.lead_sale_scores(tables.sessions, tables.leads, SCORED_FROM)


def lead_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many leads were open, won and lost at the end of each day, by the CRM's change log."""
    return lead_states.lead_status_by_day(Tables(spark, tables_dir).lead_history)


def time_to_sale_with_open_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each source's leads sold within any number of days, with young leads counted fairly."""
    tables = Tables(spark, tables_dir)
    return lead_states.time_to_sale(tables.attributed(), tables.lead_history)


def browsing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits less than 30 minutes apart as one browsing session, with the tags that it began with."""
    return browsing.browsing_sessions(Tables(spark, tables_dir).sessions)
