"""How likely a new lead is to become a sale, from the fate of earlier leads.

A lead's score is the share of sales among earlier leads whose visitors first came from the same source, drawn towards
the overall share where such leads are few.  A visitor's first source is one aggregate per visitor, so
heavy visitors shrink before the shuffle, and visits after a lead can't change its score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import SUCCESS_STATUS, same_key
from adcredit.operators.attribution import nulls_last_key

#: CRM status of a lead that was closed and lost.
LOST_STATUS = 143
#: Weight of the overall share of sales, in leads.
PRIOR_LEADS = 50


def lead_outcomes(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per lead id: ``created_at``, ``origin`` (a struct: whether a visit came before the lead, and the source
    of the visitor's first one) and ``sold`` (1, 0, or NULL while open)."""
    arrivals = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy(F.col("visitor_id").alias("visitor"))
        .agg(F.min(F.struct("visit_date", nulls_last_key("source").alias("order"), "source")).alias("first"))
    )
    status = F.col("status_id")
    per_lead = leads.groupBy("lead_id").agg(
        F.min(F.struct("created_at", nulls_last_key("visitor_id").alias("order"), "visitor_id")).alias("lead"),
        F.max(F.when(status == SUCCESS_STATUS, 1).when(status == LOST_STATUS, 0)).alias("sold"),
    ).select("lead_id", "lead.created_at", "lead.visitor_id", "sold")
    before = F.coalesce(F.col("first.visit_date") <= F.col("created_at"), F.lit(False))
    origin = F.struct(before.alias("visited"), F.when(before, F.col("first.source")).alias("source"))
    return per_lead.join(arrivals, same_key("visitor_id", "visitor"), "left").select(
        "lead_id", "created_at", "sold", origin.alias("origin")
    )


def lead_sale_scores(sessions: DataFrame, leads: DataFrame, learn_before: datetime) -> DataFrame:
    """(lead_id, score) of the leads created from ``learn_before`` on, learned from the closed leads before it.
    Without any closed lead, every score is one half."""
    outcomes = lead_outcomes(sessions, leads)
    limit = F.lit(learn_before.isoformat(sep=" ")).cast("timestamp_ntz")
    known = outcomes.where((F.col("created_at") < limit) & F.col("sold").isNotNull())
    per_origin = known.groupBy("origin").agg(F.sum("sold").alias("won"), F.count(F.lit(1)).alias("closed"))
    overall = known.agg(((F.sum("sold") + 0.5) / (F.count(F.lit(1)) + 1)).alias("share")).select(F.coalesce("share", F.lit(0.5)))
    learned = per_origin.withColumnRenamed("origin", "known_origin")
    won, closed = F.coalesce("won", F.lit(0)), F.coalesce("closed", F.lit(0))
    scored = (
        outcomes.where(F.col("created_at") >= limit)
        .join(learned, F.col("origin").eqNullSafe(F.col("known_origin")), "left")
        .withColumn("overall", overall.scalar())
    )
    return scored.select("lead_id", ((won + PRIOR_LEADS * F.col("overall")) / (closed + PRIOR_LEADS)).alias("score"))
