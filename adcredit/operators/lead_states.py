"""The CRM's change log as states over time: leads open, won and lost on each day, and the share sold after a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import SUCCESS_STATUS, calendar_day, day_lag
from adcredit.operators.timing import WRITTEN, current_record_order

LOST_STATUS = 143


def lead_state_intervals(lead_history: DataFrame) -> DataFrame:
    """The state of every lead at the end of each day with a write, from ``from_day`` up to but not including
    ``until_day`` (NULL: until now).

    Writes are reduced to one a day before they are put in order, so a lead that is written all the time stays small."""
    last_of_day = F.max_by(F.struct("status_id", "amount"), current_record_order(*WRITTEN))
    states = lead_history.groupBy("lead_id", calendar_day("updated_at").alias("from_day")).agg(last_of_day.alias("state"))
    until = F.lead("from_day").over(Window.partitionBy("lead_id").orderBy("from_day"))
    return states.select("lead_id", "from_day", until.alias("until_day"), "state.*")


def lead_status_by_day(lead_history: DataFrame) -> DataFrame:
    """Leads that are open, won and lost at the end of each day, and the amount won.

    An interval adds to the counts on its first day and takes off again when it ends.  So a day's counts are running totals
    of these changes, over one row for each day."""
    begin, end = F.struct(F.col("from_day").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until_day").alias("day"), F.lit(-1).alias("sign"))
    changes = lead_state_intervals(lead_history).select("status_id", "amount", F.inline(F.array(begin, end))).where("day IS NOT NULL")
    won, lost = (F.coalesce(F.col("status_id") == status, F.lit(False)) for status in (SUCCESS_STATUS, LOST_STATUS))
    sums = {
        "open_leads": F.when(~won & ~lost, F.col("sign")),
        "won_leads": F.when(won, F.col("sign")),
        "lost_leads": F.when(lost, F.col("sign")),
        "won_amount": F.when(won, F.col("sign") * F.col("amount")),
    }
    per_day = changes.groupBy("day").agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])
    written = lead_history.agg(F.min(calendar_day("updated_at")).alias("first"), F.max(calendar_day("updated_at")).alias("last"))
    days = written.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("status_day"))
    up_to_day = Window.orderBy("status_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(name).over(up_to_day), F.lit(0)).cast("bigint").alias(name) for name in sums]
    return days.join(per_day, F.col("status_day") == F.col("day"), "left").select("status_day", *totals)


def time_to_sale(attributed: DataFrame, lead_history: DataFrame) -> DataFrame:
    """Per source and number of days after the click: the share of leads sold by then (Kaplan-Meier estimate).

    A lead that isn't sold counts as watched up to the log's last write, and not as a failure.  Leads are summed up by
    source and days first, so the running products go over one row a day."""
    sold_at = F.min(F.when(F.col("status_id") == SUCCESS_STATUS, F.col("updated_at")))
    leads = lead_history.groupBy("lead_id").agg(sold_at.alias("sold_at"))
    last_write = lead_history.select(F.max("updated_at")).scalar()
    days = F.greatest(F.lit(0), day_lag(F.coalesce("sold_at", last_write), "visit_date"))
    ended = (
        attributed.join(leads, "lead_id")
        .groupBy("utm_source", days.cast("bigint").alias("days"))
        .agg(F.count("sold_at").alias("sales"), F.count(F.lit(1)).alias("ended"))
    )
    by_source = Window.partitionBy("utm_source").orderBy("days")
    at_least = by_source.rowsBetween(0, Window.unboundedFollowing)
    up_to = by_source.rowsBetween(Window.unboundedPreceding, 0)
    watched = ended.withColumn("leads_watched", F.sum("ended").over(at_least))
    unsold = F.product(1 - F.col("sales") / F.col("leads_watched")).over(up_to)
    shares = watched.withColumn("sold_share", 1 - unsold).where("sales > 0")
    return shares.select("utm_source", "days", "sales", "leads_watched", "sold_share")
