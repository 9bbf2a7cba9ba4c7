"""Visits that follow closely on each other, put together into browsing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import calendar_day
from adcredit.operators.attribution import nulls_last_key

LANDING = ("source", "medium", "campaign")


def browsing_sessions(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Browsing sessions of each visitor: a visit ``gap_minutes`` (at least 1) or more after the one before begins a new one.
    Each has the tags of its first visit, of several at that moment the smallest, NULLs last.

    Visits within one minute never part, so each minute is summed up first.  What is then put in order is
    one row for each of a visitor's minutes, however many visits a crawler makes."""
    visits = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").distinct()
    minute = F.hour("visit_date") * 60 + F.minute("visit_date")
    first = F.min(F.struct("visit_date", nulls_last_key(*LANDING).alias("tags"))).alias("landing")
    minutes = visits.groupBy("visitor_id", calendar_day("visit_date").alias("day"), minute.alias("minute")).agg(
        F.min("visit_date").alias("begin"), F.max("visit_date").alias("end"), F.count(F.lit(1)).alias("visits"), first
    )
    in_order = Window.partitionBy("visitor_id").orderBy("begin")
    waited = F.col("begin") >= F.lag("end").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = minutes.withColumn("starts", waited.cast("int")).withColumn("number", F.coalesce(F.sum("starts").over(in_order), F.lit(0)))
    found = numbered.groupBy("visitor_id", "number").agg(
        F.min("begin").alias("session_start"), F.max("end").alias("session_end"), F.sum("visits").alias("visits"), F.min("landing").alias("landing")
    )
    return found.select("visitor_id", "session_start", "session_end", "visits", *[F.col(f"landing.tags.{tag}").alias(f"landing_{tag}") for tag in LANDING])
