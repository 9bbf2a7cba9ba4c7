"""Visitors that traffic sources share, from small stored summaries.

A summary is a theta sketch of the visitor ids of one day and source.  Summaries of several days merge into one that counts
everybody once, and two sources' summaries intersect.  With ``2 ** SKETCH_SIZE`` kept hashes, counts are exact up to as many
visitors, and beyond that off by about 0.8% (one standard deviation)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import calendar_day

SKETCH_SIZE = 14


def daily_audiences(sessions: DataFrame) -> DataFrame:
    """One summary per calendar day and source: ``visit_day``, ``source``, ``audience``."""
    known = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL AND source IS NOT NULL")
    audience = F.theta_sketch_agg("visitor_id", SKETCH_SIZE).alias("audience")
    return known.groupBy(calendar_day("visit_date").alias("visit_day"), "source").agg(audience)


def audience_overlap(audiences: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Every two sources with visitors from ``first`` to ``last`` (both included; by default all days), with the
    visitors of each and those who came from both."""
    for limit, inside in ((first, F.col("visit_day") >= F.lit(first)), (last, F.col("visit_day") <= F.lit(last))):
        audiences = audiences.where(inside) if limit else audiences
    merged = audiences.groupBy("source").agg(F.theta_union_agg("audience", SKETCH_SIZE).alias("audience"))
    a, b = (merged.select(F.col("source").alias(f"source_{side}"), F.col("audience").alias(f"audience_{side}")) for side in "ab")
    shared = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    # The result has a row for every two sources, so all pairs of these few rows are needed.
    return a.join(b, F.col("source_a") < F.col("source_b")).select(
        "source_a", "source_b",
        F.theta_sketch_estimate("audience_a").alias("visitors_a"),
        F.theta_sketch_estimate("audience_b").alias("visitors_b"),
        shared.alias("shared_visitors"),
    )
