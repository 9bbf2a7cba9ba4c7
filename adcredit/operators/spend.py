"""Daily ad spend per day and UTM tags, from several ad platforms.

Each platform's spend is summed per calendar day and tags.  The platforms are then
combined either as the reports do (``combine="distinct"``: a key reported by two
platforms with equal totals appears once, with different totals twice) or added
(``combine="sum"``: one row per key).

Both modes run as one aggregation over the union of the platforms, grouped by day
and tags with one partial sum per platform, so there is a single shuffle with a
map-side combine; the per-platform rows are then unfolded without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import calendar_day
from adcredit.sources.schemas import UTM


def _platform_totals(platforms: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Per (day, keys): for each platform i, ``cost_i`` (its sum) and ``rows_i``."""
    tagged = None
    for i, ads in enumerate(platforms):
        part = ads.select(
            calendar_day("campaign_date").alias("campaign_date"),
            *keys,
            "daily_spent",
            F.lit(i).alias("platform"),
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = []
    for i in range(len(platforms)):
        mine = F.col("platform") == i
        aggs.append(F.sum(F.when(mine, F.col("daily_spent"))).alias(f"cost_{i}"))
        aggs.append(F.count(F.when(mine, F.lit(1))).alias(f"rows_{i}"))
    return tagged.groupBy("campaign_date", *keys).agg(*aggs)


def daily_ad_spend(
    *platforms: DataFrame, keys: Sequence[str] = UTM, combine: str = "distinct"
) -> DataFrame:
    """Spend per calendar day of ``campaign_date`` and ``keys`` (NULLs group
    together), with ``total_cost`` the sum of ``daily_spent`` (repeats and negative
    corrections included).

    ``combine="distinct"`` keeps one copy of equal (day, keys, total) rows across
    platforms; ``combine="sum"`` adds the platforms into one row per key."""
    keys = list(keys)
    if combine == "sum":
        union = None
        for ads in platforms:
            part = ads.select(calendar_day("campaign_date").alias("campaign_date"), *keys, "daily_spent")
            union = part if union is None else union.unionByName(part)
        return union.groupBy("campaign_date", *keys).agg(F.sum("daily_spent").alias("total_cost"))
    if combine != "distinct":
        raise ValueError(f"combine must be 'distinct' or 'sum', not {combine!r}")
    totals = _platform_totals(platforms, keys)
    present_costs = F.filter(
        F.array(
            *[
                F.struct((F.col(f"rows_{i}") > 0).alias("present"), F.col(f"cost_{i}").alias("cost"))
                for i in range(len(platforms))
            ]
        ),
        lambda p: p["present"],
    )
    costs = F.array_distinct(F.transform(present_costs, lambda p: p["cost"]))
    return totals.select(
        "campaign_date", *keys, F.explode(costs).alias("total_cost")
    )


def combine_platforms(totals: DataFrame, keys: Sequence[str] = UTM) -> DataFrame:
    """``daily_ad_spend`` from stored totals: one row per ``platform``, ``campaign_date`` and ``keys``."""
    costs = F.collect_list(F.struct("total_cost"))
    grouped = totals.groupBy("campaign_date", *keys).agg(F.array_distinct(costs).alias("costs"))
    return grouped.select("campaign_date", *keys, F.explode("costs.total_cost").alias("total_cost"))


def spend_platform_conflicts(
    first: DataFrame, second: DataFrame, names: tuple[str, str] = ("ya", "vk"), keys: Sequence[str] = UTM
) -> DataFrame:
    """Days and tags that both platforms report, with both totals and whether they
    agree (``same``)."""
    keys = list(keys)
    totals = _platform_totals([first, second], keys)
    a, b = names
    return totals.where((F.col("rows_0") > 0) & (F.col("rows_1") > 0)).select(
        "campaign_date",
        *keys,
        F.col("cost_0").alias(f"{a}_cost"),
        F.col("cost_1").alias(f"{b}_cost"),
        F.col("cost_0").eqNullSafe(F.col("cost_1")).alias("same"),
    )


def spend_share_by_source(*platforms: DataFrame) -> DataFrame:
    """Each ``utm_source``'s share of all spend (NULL source its own row).

    The grand total is a scalar subquery over the per-source sums, so no step
    gathers rows into one task."""
    union = None
    for ads in platforms:
        part = ads.select("utm_source", "daily_spent")
        union = part if union is None else union.unionByName(part)
    per_source = union.groupBy("utm_source").agg(F.sum("daily_spent").alias("total_cost"))
    overall = per_source.select(F.sum("total_cost")).scalar()
    return per_source.select(
        "utm_source",
        "total_cost",
        F.try_divide(F.col("total_cost").cast("double"), F.nullif(overall, F.lit(0)).cast("double")).alias(
            "share"
        ),
    )
