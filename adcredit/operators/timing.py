"""Time from click to lead: per-visitor lags, exact and approximate percentiles,
histograms, status breakdowns and paid touches before a purchase.

Percentiles use Spark's ``percentile_disc`` aggregate: the value at position
``ceil(p * n)`` of the sorted lags, never interpolated.  It keeps a value -> count
map per group with a map-side partial step, and whole-day lags have few distinct
values, so a large group stays cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import (
    AD_PLATFORM_SOURCES,
    SUCCESS_STATUS,
    calendar_day,
    day_lag,
    is_paid,
    same_key,
    week_start,
)
from adcredit.sources.schemas import UTM

#: CRM statuses of deals that are won, or lost.
CLOSED_STATUSES = (142, 143)
#: Columns of the CRM's change log that say in which order records were written.
WRITTEN = ("updated_at", "change_id")


def percentile_disc(column: str, p: float) -> Column:
    """Exact discrete percentile of ``column`` as ``bigint``."""
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)").cast("bigint")


def conversion_lag(
    attributed: DataFrame, sources: Sequence[str] | None = AD_PLATFORM_SOURCES
) -> DataFrame:
    """Attribution rows plus ``diff_lids_day``: calendar days from the click's date
    to the lead's date (NULL without a lead)."""
    rows = attributed if sources is None else attributed.where(F.col("utm_source").isin(list(sources)))
    return rows.withColumn("diff_lids_day", day_lag("created_at", "visit_date"))


def lead_close_percentile(
    lags: DataFrame,
    p: float = 0.9,
    keys: Sequence[str] = UTM,
    success_status: int = SUCCESS_STATUS,
) -> DataFrame:
    """Days within which a share ``p`` of each group's successful leads arrived."""
    keys = list(keys)
    return (
        lags.where(F.col("status_id") == success_status)
        .groupBy(*keys)
        .agg(percentile_disc("diff_lids_day", p).alias("close_leads_90perc"))
    )


def approx_lead_close_percentile(
    lags: DataFrame,
    p: float = 0.9,
    keys: Sequence[str] = UTM,
    success_status: int = SUCCESS_STATUS,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate ``p`` percentile of successful lags (rank error at most
    ``n / accuracy``), with the exact number of purchases."""
    keys = list(keys)
    return (
        lags.where(F.col("status_id") == success_status)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.percentile_approx("diff_lids_day", p, accuracy).cast("bigint").alias("approx_p90"),
        )
    )


def mean_close_time(totals: DataFrame, close_percentile: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """One row: the sum of the campaigns' percentiles over the number of non-zero
    ones, truncated (NULL if none), with both counts."""
    keys = list(keys)
    joined = totals.select(*keys).join(close_percentile, on=keys, how="left")
    p90 = F.col("close_leads_90perc")
    return joined.agg(
        F.sum(p90).alias("total"),
        F.count(F.lit(1)).alias("campaigns_count"),
        F.count(F.when(p90 != 0, F.lit(1))).alias("nonzero_count"),
    ).select(
        F.call_function("div", F.col("total"), F.nullif(F.col("nonzero_count"), F.lit(0)))
        .cast("bigint")
        .alias("middle_90_perc"),
        "campaigns_count",
        "nonzero_count",
    )


def lead_close_percentiles_by_source(
    attributed: DataFrame, success_status: int = SUCCESS_STATUS
) -> DataFrame:
    """Median, 90th percentile and maximum days to a successful lead per source."""
    lag = day_lag("created_at", "visit_date")
    return (
        attributed.where((F.col("status_id") == success_status) & F.col("lead_id").isNotNull())
        .withColumn("lag", lag)
        .groupBy("utm_source")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            percentile_disc("lag", 0.5).alias("p50"),
            percentile_disc("lag", 0.9).alias("p90"),
            F.max("lag").cast("bigint").alias("max_lag"),
        )
    )


def conversion_lag_histogram(attributed: DataFrame, success_status: int = SUCCESS_STATUS) -> DataFrame:
    """Leads per source, outcome (won = successful sale) and lag in days."""
    won = F.coalesce(F.col("status_id") == success_status, F.lit(False))
    return (
        attributed.where(F.col("lead_id").isNotNull())
        .groupBy("utm_source", won.alias("won"), day_lag("created_at", "visit_date").alias("lag"))
        .agg(F.count(F.lit(1)).alias("leads_count"))
    )


def lead_status_breakdown(attributed: DataFrame) -> DataFrame:
    """Attributed leads, their visitors and amounts per source, medium and status."""
    return (
        attributed.where(F.col("lead_id").isNotNull())
        .groupBy("utm_source", "utm_medium", "status_id")
        .agg(
            F.count_distinct("lead_id").alias("leads_count"),
            F.count("visitor_id").alias("visitors_count"),
            F.sum("amount").alias("amount"),
        )
    )


def visitor_conversion_rates(attributed: DataFrame, success_status: int = SUCCESS_STATUS) -> DataFrame:
    """Share of attributed visitors with a lead and with a purchase per source and
    medium."""
    known = F.col("visitor_id").isNotNull()
    counts = attributed.groupBy("utm_source", "utm_medium").agg(
        F.count(F.when(known, F.lit(1))).alias("visitors"),
        F.count(F.when(known & F.col("lead_id").isNotNull(), F.lit(1))).alias("with_lead"),
        F.count(F.when(known & (F.col("status_id") == success_status), F.lit(1))).alias("buyers"),
    )
    visitors = F.nullif(F.col("visitors"), F.lit(0)).cast("double")
    return counts.select(
        "utm_source",
        "utm_medium",
        "visitors",
        "with_lead",
        "buyers",
        (F.col("with_lead").cast("double") / visitors).alias("lead_rate"),
        (F.col("buyers").cast("double") / visitors).alias("purchase_rate"),
    )


def paid_touches_before_lead(
    sessions: DataFrame,
    attributed: DataFrame,
    paid: Column | None = None,
    success_status: int = SUCCESS_STATUS,
) -> DataFrame:
    """Per attributed buyer: paid visits (repeat rows once) up to the lead's
    creation, and the earliest of them.

    Sessions are first joined to the buyers only, so the distinct step shuffles
    just the buyers' visits, hashed on whole rows (a heavy visitor spreads over
    all partitions)."""
    rule = is_paid() if paid is None else paid
    buyers = attributed.where(
        (F.col("status_id") == success_status) & F.col("visitor_id").isNotNull()
    ).select(
        F.col("visitor_id").alias("buyer_id"),
        F.col("utm_source").alias("winner_source"),
        F.col("created_at").alias("lead_created"),
    )
    touches = (
        sessions.where(rule)
        .join(
            buyers,
            same_key("visitor_id", "buyer_id") & (F.col("visit_date") <= F.col("lead_created")),
            "inner",
        )
        .select(*sessions.columns, "winner_source")
        .distinct()
    )
    return touches.groupBy("visitor_id", F.col("winner_source").alias("utm_source")).agg(
        F.count(F.lit(1)).alias("paid_touches"),
        F.min("visit_date").alias("first_paid_visit"),
    )


def lead_to_purchase_funnel_by_week(attributed: DataFrame, success_status: int = SUCCESS_STATUS) -> DataFrame:
    """Leads, purchases and their ratio per week of the click and tag triple.  A visitor has one row
    in ``attributed``, so buyers are counted without a distinct step."""
    counts = (
        attributed.where(F.col("lead_id").isNotNull())
        .groupBy(week_start(calendar_day("visit_date")).alias("week_start"), *UTM)
        .agg(
            F.count_distinct("lead_id").alias("leads_count"),
            F.count(F.when(F.col("status_id") == success_status, F.lit(1))).alias("purchases_count"),
        )
    )
    return counts.withColumn("conversion_rate", F.col("purchases_count") / F.col("leads_count"))


def current_record_order(*written: str) -> Column:
    """Sorts the records of one lead; the greatest is the current one.

    That is the one written last, by the columns ``written``.  Where these are equal, or records don't say when they were
    written, a closed deal comes after an open one, then the larger amount, the larger status and the later reason."""
    closed = F.coalesce(F.col("status_id").isin(*CLOSED_STATUSES), F.lit(False))
    return F.struct(*written, closed.alias("closed"), "amount", "status_id", "closing_reason")


def sale_closing(lead_history: DataFrame, success_status: int = SUCCESS_STATUS) -> DataFrame:
    """Leads whose current record in the CRM's change log is a sale, with the time they were first sold."""
    return (
        lead_history.groupBy("lead_id")
        .agg(
            F.max_by("status_id", current_record_order(*WRITTEN)).alias("current_status"),
            F.min(F.when(F.col("status_id") == success_status, F.col("updated_at"))).alias("closed_at"),
        )
        .where(F.col("current_status") == success_status)
        .select("lead_id", "closed_at")
    )


def campaign_sale_closing_time(
    attributed: DataFrame, lead_history: DataFrame, p: float = 0.9, sources: Sequence[str] = AD_PLATFORM_SOURCES
) -> DataFrame:
    """Sales per tag triple, and the days from click to sale within which a share ``p`` of them closed."""
    return (
        attributed.where(F.col("utm_source").isin(list(sources)))
        .join(sale_closing(lead_history), "lead_id")
        .withColumn("lag", day_lag("closed_at", "visit_date"))
        .groupBy(*UTM)
        .agg(F.count(F.lit(1)).alias("sales"), percentile_disc("lag", p).alias("close_sales_90perc"))
    )
