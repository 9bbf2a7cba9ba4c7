"""Last paid click attribution.

Every visitor is credited to their latest paid visit.  The lead attached to that
visit is the earliest lead of the same visitor created at or after it; earlier
visits never supply a lead, so a later click removes a lead an earlier click had.

Plan shape:

1. Paid sessions are ranked per visitor, newest first, and only
   rank 1 is kept.  Spark runs the rank-1 limit before and after the shuffle
   (``WindowGroupLimit``), so a crawler with millions of visits ships one row per
   input partition.  Sessions with a NULL visitor id are ranked as one more visitor.
2. Leads are joined to the winning visit only (not to every visit), on
   ``visitor_id`` with ``created_at >= visit_date``.  The join output is at most one
   row per lead, and adaptive execution can split it where one visitor has very many leads.
3. The earliest eligible lead per visitor is a ``min`` over an ordered struct, an
   aggregate with a map-side partial step, so a visitor with very many leads is
   reduced before any exchange.
4. Winners are left-joined to their chosen lead; both sides are already
   partitioned by ``visitor_id``, so this join adds no exchange, and the sessions'
   shuffle from step 1 is reused rather than repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import is_paid

SESSION_TAGS = (("source", "utm_source"), ("medium", "utm_medium"), ("campaign", "utm_campaign"))
CONTENT_TAG = ("content", "utm_content")
LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")
# Lead columns in the order the attribution table holds them.
ATTRIBUTION_LEAD_ORDER = ("lead_id", "created_at", "amount", "closing_reason", "status_id")
LEAD_TYPES = {
    "lead_id": "string",
    "created_at": "timestamp_ntz",
    "amount": "bigint",
    "closing_reason": "string",
    "status_id": "int",
}
# Order in which lead ties are broken: earliest, then smallest id, amount, status, reason.
LEAD_TIE_ORDER = ("created_at", "lead_id", "amount", "status_id", "closing_reason")


def _tags(with_content: bool) -> tuple[tuple[str, str], ...]:
    return SESSION_TAGS + ((CONTENT_TAG,) if with_content else ())


def nulls_last_key(*columns: str) -> Column:
    """A struct whose natural ascending order is ``columns`` ascending, NULLs last."""
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"{c}_missing"))
        parts.append(F.col(c))
    return F.struct(*parts)


def _paid_tagged(sessions: DataFrame, paid: Column | None, with_content: bool) -> DataFrame:
    tags = _tags(with_content)
    rule = is_paid() if paid is None else paid
    return sessions.where(rule).select(
        "visitor_id", "visit_date", *[F.col(src).alias(dst) for src, dst in tags]
    )


def _newest_first(with_content: bool) -> list[Column]:
    return [F.desc_nulls_first("visit_date"), *[F.asc_nulls_last(dst) for _, dst in _tags(with_content)]]


def winning_sessions(
    sessions: DataFrame, paid: Column | None = None, with_content: bool = False
) -> DataFrame:
    """One row per ``visitor_id`` among paid sessions: the latest visit, a NULL ``visit_date``
    counting as latest, ties to the smallest tags in binary order with NULLs last.  Tags are
    renamed ``utm_*``.  Sessions with a NULL id form one group; like a crawler's, it is
    cut to one row per input partition before the shuffle."""
    tags = [dst for _, dst in _tags(with_content)]
    paid_sessions = _paid_tagged(sessions, paid, with_content)
    newest_first = Window.partitionBy("visitor_id").orderBy(*_newest_first(with_content))
    ranked = paid_sessions.select("*", F.row_number().over(newest_first).alias("click_rank"))
    return ranked.where(F.col("click_rank") == 1).select("visitor_id", "visit_date", *tags)


def chosen_leads(winners: DataFrame, leads: DataFrame) -> DataFrame:
    """Per visitor, the smallest eligible lead by ``LEAD_TIE_ORDER`` (NULLs last).

    A lead is eligible when it has the winner's ``visitor_id`` (NULL never matches)
    and ``created_at`` at or after the winner's ``visit_date`` (none if NULL)."""
    clicks = winners.select(
        F.col("visitor_id").alias("click_visitor_id"), F.col("visit_date").alias("click_date")
    )
    # A plain equality would send "visitor_id IS NOT NULL" below the ranking on this side alone, and the ranked visits
    # would be read and shuffled twice.  As leads without a visitor are left out, this one finds the same pairs.
    candidates = leads.select("visitor_id", *LEAD_COLUMNS).where("visitor_id IS NOT NULL").join(
        clicks,
        F.col("visitor_id").eqNullSafe(F.col("click_visitor_id"))
        & (F.col("created_at") >= F.col("click_date")),
        "inner",
    )
    best = candidates.groupBy("visitor_id").agg(
        F.min(F.struct(nulls_last_key(*LEAD_TIE_ORDER).alias("rank_key"), *LEAD_COLUMNS)).alias(
            "lead"
        )
    )
    return best.select("visitor_id", *[F.col(f"lead.{c}").alias(c) for c in LEAD_COLUMNS])


def with_first_leads(winners: DataFrame, leads: DataFrame) -> DataFrame:
    """``winners`` (one visit per visitor) with the first lead at or after each, if there is one."""
    return winners.join(chosen_leads(winners, leads), on="visitor_id", how="left").select(*winners.columns, *ATTRIBUTION_LEAD_ORDER)


def last_paid_click(
    sessions: DataFrame,
    leads: DataFrame,
    paid: Column | None = None,
    with_content: bool = False,
) -> DataFrame:
    """The attribution table: one row per paid visitor with the winning visit's day
    and tags and the attached lead (lead columns NULL without one).  Paid sessions
    with a NULL ``visitor_id`` together form one row, which never has a lead.

    ``paid`` overrides the paid rule (default: medium present and not ``organic``);
    ``with_content`` adds the creative tag ``utm_content`` to the winner's tags and
    to the tie order.

    Visitors are ranked once: both uses of ``winning_sessions`` below have the
    same plan, so Spark reuses its shuffle instead of running it twice.
    """
    return with_first_leads(winning_sessions(sessions, paid, with_content), leads)


def top_attributed_visitors(attributed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` attributed visitors with the largest deals: amount descending NULLs
    last, then visit day and tags ascending NULLs last, then visitor id."""
    return attributed.orderBy(
        F.desc_nulls_last("amount"),
        F.asc_nulls_last("visit_date"),
        F.asc_nulls_last("utm_source"),
        F.asc_nulls_last("utm_medium"),
        F.asc_nulls_last("utm_campaign"),
        F.asc_nulls_last("visitor_id"),
    ).limit(n)
