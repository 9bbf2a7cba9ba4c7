"""Daily funnel, the daily cost mart and what it leaves out.

The funnel aggregates the attribution table per visit day and tags.  The mart
attaches the same day's spend to each funnel row with a left equi-join on day and
tags.  Both inputs of that join are already aggregated and hash-partitioned on the
same keys, so Spark joins them without another exchange; adaptive execution turns
the join into a broadcast only when the measured spend side is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import SUCCESS_STATUS, calendar_day
from adcredit.sources.schemas import UTM


def daily_funnel(
    attributed: DataFrame, keys: Sequence[str] = UTM, success_status: int = SUCCESS_STATUS
) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue per visit day and ``keys``.

    ``attributed`` holds one row per visitor (the attribution table), so visitors and
    buyers are plain counts of non-NULL ids; leads are counted distinct because one
    lead id may be recorded more than once.  Revenue sums every status."""
    keys = list(keys)
    return (
        attributed.groupBy(calendar_day("visit_date").alias("visit_date"), *keys)
        .agg(
            F.count("visitor_id").alias("visitors_count"),
            F.count_distinct("lead_id").alias("leads_count"),
            F.count(F.when(F.col("status_id") == success_status, F.col("visitor_id"))).alias(
                "purchases_count"
            ),
            F.sum("amount").alias("revenue"),
        )
        .select("visit_date", "visitors_count", *keys, "leads_count", "purchases_count", "revenue")
    )


def daily_cost_mart(funnel: DataFrame, spend: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """Each funnel row once per spend row of the same day and tags (exact match, NULL
    matches nothing), or once with NULL ``total_cost``.  Spend without a funnel row
    is dropped, which understates cost; ``unmatched_daily_spend`` lists it."""
    keys = list(keys)
    spend_by_day = spend.withColumnRenamed("campaign_date", "visit_date")
    return funnel.join(spend_by_day, on=["visit_date", *keys], how="left").select(
        "visit_date",
        "visitors_count",
        *keys,
        "total_cost",
        "leads_count",
        "purchases_count",
        "revenue",
    )


def top_daily_campaigns(mart: DataFrame, n: int = 15, keys: Sequence[str] = UTM) -> DataFrame:
    """The ``n`` mart rows with the most revenue (NULLs last), then earliest day,
    most visitors, tags and cost ascending (NULLs last)."""
    return mart.orderBy(
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("visit_date"),
        F.desc_nulls_last("visitors_count"),
        *[F.asc_nulls_last(k) for k in keys],
        F.asc_nulls_last("total_cost"),
    ).limit(n)


def filter_report(
    df: DataFrame,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    sources: Sequence[str] | None = None,
    mediums: Sequence[str] | None = None,
    campaigns: Sequence[str] | None = None,
    day_column: str = "visit_date",
) -> DataFrame:
    """The dashboard filters: inclusive day range and exact tag lists; ``None``
    means no filter.  Apply it after attribution, never to raw sessions, so a
    visitor last seen outside the filter is not credited to an earlier visit."""
    out = df
    day = calendar_day(day_column)
    if date_from is not None:
        out = out.where(day >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.where(day <= F.lit(date_to).cast("date"))
    for column, values in (("utm_source", sources), ("utm_medium", mediums), ("utm_campaign", campaigns)):
        if values is not None:
            out = out.where(F.col(column).isin(list(values)))
    return out


def unmatched_daily_spend(spend: DataFrame, funnel: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """Spend rows that no funnel row of the same day and tags carries (a row with a
    NULL tag never matches)."""
    keys = list(keys)
    carried = funnel.select(F.col("visit_date").alias("campaign_date"), *keys)
    return spend.join(carried, on=["campaign_date", *keys], how="left_anti")


def daily_cost_reconciliation(spend: DataFrame, mart: DataFrame) -> DataFrame:
    """Per spend day: all spend, the spend the mart carries, and the difference."""
    per_day = spend.groupBy("campaign_date").agg(F.sum("total_cost").alias("ad_spend"))
    carried = mart.groupBy(F.col("visit_date").alias("campaign_date")).agg(
        F.sum("total_cost").alias("mart_cost")
    )
    return per_day.join(carried, on="campaign_date", how="left").select(
        "campaign_date",
        "ad_spend",
        F.coalesce("mart_cost", F.lit(0).cast("bigint")).alias("mart_cost"),
        (F.col("ad_spend") - F.coalesce("mart_cost", F.lit(0).cast("bigint"))).alias("unmatched_cost"),
    )


def campaign_spend_coverage(spend: DataFrame, funnel: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """Per advertised tag triple: spend days, days an attributed visitor carries the
    cost, all spend and carried spend."""
    keys = list(keys)
    carried = funnel.select(F.col("visit_date").alias("campaign_date"), *keys).withColumn(
        "matched", F.lit(True)
    )
    per_day = (
        spend.join(carried, on=["campaign_date", *keys], how="left")
        .groupBy(*keys, "campaign_date")
        .agg(F.sum("total_cost").alias("day_cost"), F.max("matched").alias("matched"))
    )
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return per_day.groupBy(*keys).agg(
        F.count("campaign_date").alias("spend_days"),
        F.count(F.when(matched, F.lit(1))).alias("matched_days"),
        F.sum("day_cost").alias("spend"),
        F.coalesce(F.sum(F.when(matched, F.col("day_cost"))), F.lit(0).cast("bigint")).alias(
            "matched_spend"
        ),
    )
