"""Unit economics, campaign totals, the campaign scorecard and payback.

Money ratios are exact decimal ratios rounded once to 2 places, halves away from
zero (``exact_ratio``).  The profit rank is a window over the per-campaign table,
whose size is the number of campaigns, not the number of visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import (
    AD_PLATFORM_SOURCES,
    exact_ratio,
    zero_guarded_ratio,
)
from adcredit.functions.ranking import global_row_number
from adcredit.sources.schemas import UTM



def zero() -> Column:
    """A bigint 0, for sums where NULL counts as 0."""
    return F.lit(0).cast("bigint")


def _sources(df: DataFrame, sources: Sequence[str] | None) -> DataFrame:
    return df if sources is None else df.where(F.col("utm_source").isin(list(sources)))


def unit_economics(
    mart: DataFrame,
    by: Sequence[str] = ("utm_source",),
    sources: Sequence[str] | None = AD_PLATFORM_SOURCES,
    with_cost: bool = False,
) -> DataFrame:
    """Cost per visitor (cpu), lead (cpl) and purchase (cppu) and ROI in percent per
    ``by`` group: ratios of sums, NULL for a zero or NULL divisor or a NULL term.

    A funnel row that the mart repeats for two platforms counts twice."""
    by = list(by)
    sums = _sources(mart, sources).groupBy(*by).agg(
        F.sum("total_cost").alias("C"),
        F.sum("visitors_count").alias("V"),
        F.sum("leads_count").alias("L"),
        F.sum("purchases_count").alias("P"),
        F.sum("revenue").alias("R"),
    )
    cost = [F.col("C").alias("total_cost")] if with_cost else []
    return sums.select(
        *by,
        *cost,
        exact_ratio("C", "V").alias("cpu"),
        exact_ratio("C", "L").alias("cpl"),
        exact_ratio("C", "P").alias("cppu"),
        exact_ratio(F.col("R") - F.col("C"), "C", 100).alias("roi"),
    )


def campaign_totals(
    mart: DataFrame, sources: Sequence[str] | None = AD_PLATFORM_SOURCES, keys: Sequence[str] = UTM
) -> DataFrame:
    """Whole-period totals per tag group with positive summed cost; NULL cost and
    revenue count as 0."""
    keys = list(keys)
    return (
        _sources(mart, sources)
        .groupBy(*keys)
        .agg(
            F.sum("visitors_count").alias("visitors_count"),
            F.sum("leads_count").alias("leads_count"),
            F.sum("purchases_count").alias("purchases_count"),
            F.coalesce(F.sum("total_cost"), zero()).alias("total_cost"),
            F.coalesce(F.sum("revenue"), zero()).alias("revenue"),
        )
        .where(F.col("total_cost") > 0)
    )


def with_profit_rank(
    totals: DataFrame, keys: Sequence[str] = UTM, overall: dict[str, Column] | None = None
) -> DataFrame:
    """Adds ``net_profit``, ``place`` (1 = most profitable, ties by tags ascending,
    NULLs last) and zero-guarded cpu, cpl, cppu and roi; ``overall`` adds
    whole-table sums or counts under the given names.

    The rank is a distributed global row number, so it does not gather all
    campaigns (or creatives, whose number grows with the data) into one task."""
    keys = list(keys)
    net = F.col("revenue") - F.col("total_cost")
    with_ratios = totals.select(
        "*",
        net.alias("net_profit"),
        zero_guarded_ratio("total_cost", "visitors_count").alias("cpu"),
        zero_guarded_ratio("total_cost", "leads_count").alias("cpl"),
        zero_guarded_ratio("total_cost", "purchases_count").alias("cppu"),
        zero_guarded_ratio(net, "total_cost", 100).alias("roi"),
    )
    return global_row_number(
        with_ratios, [("net_profit", True), *[(k, False) for k in keys]], "place", totals=overall
    )


SCORECARD_COLUMNS = (
    "utm_source", "utm_medium", "utm_campaign", "visitors_count", "leads_count",
    "purchases_count", "total_cost", "revenue", "place", "cpu", "cpl", "cppu", "roi",
    "net_profit", "close_leads_90perc", "middle_90_perc",
)


def campaign_scorecard(
    totals: DataFrame, close_percentile: DataFrame, keys: Sequence[str] = UTM, sort: bool = True
) -> DataFrame:
    """Campaign totals with rank, ratios, the campaign's 90th-percentile days to
    purchase (0 without purchases) and ``middle_90_perc``: the sum of the
    percentiles over the count of non-zero ones, truncated, NULL if none is
    non-zero.  Sorted by ``place`` unless ``sort`` is False (for a result that is
    stored, where file order is not kept anyway).

    ``middle_90_perc`` is summed per partition of the distributed rank and added up
    over the per-partition table, so it needs no pass or window of its own."""
    keys = list(keys)
    p90 = F.col("close_leads_90perc_raw")
    joined = totals.join(
        close_percentile.withColumnRenamed("close_leads_90perc", "close_leads_90perc_raw"),
        on=keys,
        how="left",
    )
    overall = {"p90_total": F.sum(p90), "p90_nonzero": F.count(F.when(p90 != 0, F.lit(1)))}
    ranked = with_profit_rank(joined, keys, overall)
    middle = F.call_function(
        "div", F.col("p90_total"), F.nullif(F.col("p90_nonzero"), F.lit(0))
    ).cast("bigint")
    card = ranked.select(
        *[c for c in SCORECARD_COLUMNS if c not in ("close_leads_90perc", "middle_90_perc")],
        F.coalesce(p90, zero()).cast("bigint").alias("close_leads_90perc"),
        middle.alias("middle_90_perc"),
    )
    return card.orderBy("place") if sort else card


def payback(
    mart: DataFrame, by: Sequence[str] = ("utm_source",), sources: Sequence[str] | None = None
) -> DataFrame:
    """Cost, revenue, profit, ROI and ``pays_back`` (revenue >= cost) per ``by``
    group with positive cost; NULL cost and revenue count as 0."""
    by = list(by)
    totals = (
        _sources(mart, sources)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("total_cost"), zero()).alias("total_cost"),
            F.coalesce(F.sum("revenue"), zero()).alias("revenue"),
        )
        .where(F.col("total_cost") > 0)
    )
    net = F.col("revenue") - F.col("total_cost")
    return totals.select(
        *by,
        "total_cost",
        "revenue",
        net.alias("net_profit"),
        exact_ratio(net, "total_cost", 100).alias("roi"),
        (F.col("revenue") >= F.col("total_cost")).alias("pays_back"),
    )


def running_totals(mart: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """Per dated (day, tags): that day's cost and revenue (NULL as 0) and their
    cumulative sums and profit up to and including the day.

    The window is partitioned by tags, so a partition holds one row per day of one
    campaign, bounded by the length of the period."""
    keys = list(keys)
    daily = (
        mart.where(F.col("visit_date").isNotNull())
        .groupBy("visit_date", *keys)
        .agg(
            F.coalesce(F.sum("total_cost"), zero()).alias("day_cost"),
            F.coalesce(F.sum("revenue"), zero()).alias("day_revenue"),
        )
    )
    to_date = Window.partitionBy(*keys).orderBy("visit_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "visit_date",
        *keys,
        "day_cost",
        "day_revenue",
        F.sum("day_cost").over(to_date).alias("cum_cost"),
        F.sum("day_revenue").over(to_date).alias("cum_revenue"),
        F.sum(F.col("day_revenue") - F.col("day_cost")).over(to_date).alias("cum_profit"),
    )


def payback_day(running: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """First day on which a campaign's cumulative revenue reaches its positive
    cumulative cost, for campaigns whose final cumulative cost is positive."""
    keys = list(keys)
    reached = (F.col("cum_cost") > 0) & (F.col("cum_revenue") >= F.col("cum_cost"))
    per_campaign = running.groupBy(*keys).agg(
        F.min("visit_date").alias("first_day"),
        F.min(F.when(reached, F.col("visit_date"))).alias("payback_day"),
        F.max_by("cum_cost", "visit_date").alias("final_cost"),
    )
    return per_campaign.where(F.col("final_cost") > 0).select(
        *keys,
        "first_day",
        "payback_day",
        F.datediff("payback_day", "first_day").alias("days_to_payback"),
    )
