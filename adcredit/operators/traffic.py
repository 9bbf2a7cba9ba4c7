"""Raw traffic: visits by channel, organic share, heavy visitors, approximate
counts and the relation between ad spend and organic traffic.

Spend-organic statistics never build a day x source grid.  With missing values
counted as 0, a source contributes to the sums over x only on its spend days, and
the sums over y depend on the day set alone.  So per (source, lag) the job
aggregates the spend days joined to organic counts, per lag it aggregates the day
set, and a small window over the per-(source, lag) rows combines both.  The exact
integer sums are kept as ``decimal(38,0)`` until the final ratio, so there is no
cancellation error in ``n*Sxx - Sx*Sx``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import calendar_day, is_organic, is_paid

DEC = "decimal(38,0)"


def daily_visits_by_channel(sessions: DataFrame) -> DataFrame:
    """Visits and distinct visitors per day, source and medium, with the paid flag."""
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("visit_date"), "source", "medium")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"))
        .withColumn("paid", is_paid("medium"))
    )


def organic_share_by_day(sessions: DataFrame) -> DataFrame:
    """Visits, organic visits and their share per calendar day."""
    counts = (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("visit_date"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(is_organic("medium"), F.lit(1))).alias("organic_visits"),
        )
    )
    return counts.withColumn(
        "organic_share", F.col("organic_visits").cast("double") / F.col("visits").cast("double")
    )


def heavy_visitor_detection(sessions: DataFrame, threshold: int = 300) -> DataFrame:
    """Visitors with at least ``threshold`` visits, their share of all visits, paid
    visits, active days and first and last visit."""
    all_rows = sessions.select(F.count(F.lit(1))).scalar()
    per_visitor = (
        sessions.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"),
            F.count_distinct(calendar_day("visit_date")).alias("active_days"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
        )
        .where(F.col("visits") >= threshold)
    )
    return per_visitor.select(
        "visitor_id",
        "visits",
        (F.col("visits").cast("double") / all_rows.cast("double")).alias("share"),
        "paid_visits",
        "active_days",
        "first_visit",
        "last_visit",
    )


def approx_daily_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact visits and HyperLogLog++ distinct visitors per day and source."""
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("visit_date"), "source")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.approx_count_distinct("visitor_id", rsd).alias("approx_visitors"),
        )
    )


def top_campaigns_by_visits(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most visited campaigns.  Counting is one pass with a map-side
    combine per campaign; the top ``n`` is taken without a global sort."""
    return (
        sessions.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("approx_visits"))
        .orderBy(F.desc("approx_visits"), F.asc("campaign"))
        .limit(n)
    )


def daily_organic_visits(sessions: DataFrame) -> DataFrame:
    """Organic visits per calendar day (dated rows, repeats counted)."""
    return (
        sessions.where(is_organic("medium") & F.col("visit_date").isNotNull())
        .groupBy(calendar_day("visit_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("y"))
    )


def daily_source_spend(*platforms: DataFrame) -> DataFrame:
    """Spend per calendar day and non-NULL ``utm_source`` over all platforms."""
    union = None
    for ads in platforms:
        part = ads.select(calendar_day("campaign_date").alias("day"), "utm_source", "daily_spent")
        union = part if union is None else union.unionByName(part)
    return (
        union.where(F.col("utm_source").isNotNull())
        .groupBy("day", "utm_source")
        .agg(F.sum("daily_spent").alias("x"))
    )


def spend_days(*platforms: DataFrame) -> DataFrame:
    """Calendar days with any ad row."""
    union = None
    for ads in platforms:
        part = ads.select(calendar_day("campaign_date").alias("day"))
        union = part if union is None else union.unionByName(part)
    return union


def _pair_sums(
    sessions: DataFrame, platforms: Sequence[DataFrame], lags: Sequence[int]
) -> DataFrame:
    """Per (source, lag): pair count n and exact sums Sx, Sy, Sxx, Syy, Sxy over
    pairs (x on day d, y on day d + lag) for every d in the day set with d + lag
    also in it; missing values are 0."""
    organic = daily_organic_visits(sessions)
    days = organic.select("day").unionByName(spend_days(*platforms)).distinct()
    lag_values = F.array(*[F.lit(int(k)) for k in lags])
    # Day pairs (d, d + lag) that are both in the day set: at most len(lags) rows per day.
    pairs = (
        days.select("day", F.explode(lag_values).alias("lag_days"))
        .withColumn("later", F.date_add("day", F.col("lag_days")))
        .join(days.select(F.col("day").alias("later")), on="later", how="inner")
    )
    pair_y = pairs.join(organic.select(F.col("day").alias("later"), F.col("y")), on="later", how="left").select(
        "day", "lag_days", F.coalesce("y", F.lit(0)).cast(DEC).alias("y")
    )
    per_lag = pair_y.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("Sy"),
        F.sum(F.col("y") * F.col("y")).alias("Syy"),
    )
    spend = daily_source_spend(*platforms).withColumn("x", F.col("x").cast(DEC))
    per_source = (
        spend.join(pair_y, on="day", how="inner")
        .groupBy("utm_source", "lag_days")
        .agg(
            F.sum("x").alias("Sx"),
            F.sum(F.col("x") * F.col("x")).alias("Sxx"),
            F.sum(F.col("x") * F.col("y")).alias("Sxy"),
        )
    )
    sources = spend.select("utm_source").distinct()
    # Every source appears for every lag, even with no spend on any pair day.
    source_lags = sources.select("utm_source", F.explode(lag_values).alias("lag_days"))
    combined = (
        source_lags.join(per_lag, on="lag_days", how="left")
        .join(per_source, on=["utm_source", "lag_days"], how="left")
    )
    zero = F.lit(0).cast(DEC)
    return combined.select(
        "utm_source",
        F.col("lag_days").cast("int").alias("lag_days"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.coalesce(c, zero).alias(c) for c in ("Sx", "Sy", "Sxx", "Syy", "Sxy")],
    )


def _centered(n: Column, s_ab: str, s_a: str, s_b: str) -> Column:
    """n * S_ab - S_a * S_b, exact."""
    return n.cast(DEC) * F.col(s_ab) - F.col(s_a) * F.col(s_b)


def _pearson(n: Column) -> tuple[Column, Column, Column]:
    cov = _centered(n, "Sxy", "Sx", "Sy")
    var_x = _centered(n, "Sxx", "Sx", "Sx")
    var_y = _centered(n, "Syy", "Sy", "Sy")
    return cov, var_x, var_y


def lagged_spend_organic_correlation(
    sessions: DataFrame, *platforms: DataFrame, lags: Sequence[int] = tuple(range(8))
) -> DataFrame:
    """Pearson correlation of each source's daily spend with organic visits
    ``lag_days`` later; NULL for fewer than 2 pairs or a constant side."""
    sums = _pair_sums(sessions, platforms, lags)
    cov, var_x, var_y = _pearson(F.col("n"))
    valid = (F.col("n") >= 2) & (var_x > 0) & (var_y > 0)
    corr = cov.cast("double") / F.sqrt(var_x.cast("double") * var_y.cast("double"))
    return sums.select(
        "utm_source",
        "lag_days",
        F.col("n").alias("pairs_count"),
        F.when(valid, corr).alias("correlation"),
    )


def spend_organic_correlation(sessions: DataFrame, *platforms: DataFrame) -> DataFrame:
    """Same-day Pearson correlation of each source's spend with organic visits over
    every day with organic visits or any spend."""
    return lagged_spend_organic_correlation(sessions, *platforms, lags=(0,)).select(
        "utm_source", F.col("pairs_count").alias("days_count"), "correlation"
    )


def spend_organic_regression(sessions: DataFrame, *platforms: DataFrame) -> DataFrame:
    """Least-squares line organic = intercept + slope * spend per source, with
    r_squared; NULL when spend is constant (r_squared also when organic is)."""
    sums = _pair_sums(sessions, platforms, (0,))
    n = F.col("n")
    cov, var_x, var_y = _pearson(n)
    slope = F.when(var_x > 0, cov.cast("double") / var_x.cast("double"))
    intercept = F.when(
        var_x > 0, (F.col("Sy").cast("double") - slope * F.col("Sx").cast("double")) / n.cast("double")
    )
    r_squared = F.when(
        (var_x > 0) & (var_y > 0),
        (cov.cast("double") * cov.cast("double")) / (var_x.cast("double") * var_y.cast("double")),
    )
    return sums.select(
        "utm_source",
        n.alias("days_count"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r_squared.alias("r_squared"),
    )
