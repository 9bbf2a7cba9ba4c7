"""Visitors' whole paths: how attribution models share out sales, how sources work together,
and how visitors of one week come back and buy later.

A crawler or a reseller may hold a large share of all visits.  Running totals along a path are
therefore built per visitor and day, and only the day totals run over the whole path."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import SUCCESS_STATUS, calendar_day, is_paid, same_key, week_start
from adcredit.operators.attribution import SESSION_TAGS, nulls_last_key
from adcredit.sources.schemas import UTM
from adcredit.sources.storage import store_table

#: Removal effects and credits below this are rounding errors.
SMALLEST_CREDIT = 1e-9


def _sales(leads: DataFrame) -> DataFrame:
    """Distinct records of successful sales."""
    return leads.where(F.col("status_id") == SUCCESS_STATUS).distinct()


def _latest(column: str) -> Column:
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("at")))


def _running(events: DataFrame, totals: dict[str, tuple], backwards: bool = False) -> DataFrame:
    """``events`` plus a column for each of ``totals``, which maps its name to ``(value, running, daily)``.  It holds a pair:
    ``running(value)`` within the day up to this event's time (equal times included), and the same over all earlier
    days, from each day's ``daily(value)``.  ``backwards`` looks at later events and days instead."""
    time, day = (F.desc("at"), F.desc("day")) if backwards else (F.asc("at"), F.asc("day"))
    within = Window.partitionBy("visitor_id", "day").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("visitor_id").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    valued = events.select("*", *[value.alias(f"_{name}") for name, (value, _, _) in totals.items()])
    days = valued.groupBy("visitor_id", "day").agg(*[daily(f"_{name}").alias(f"_{name}") for name, (_, _, daily) in totals.items()])
    earlier = days.select("visitor_id", "day", *[running(f"_{name}").over(before).alias(f"_earlier_{name}") for name, (_, running, _) in totals.items()])
    found = valued.select("*", *[running(f"_{name}").over(within).alias(f"_within_{name}") for name, (_, running, _) in totals.items()])
    return found.join(earlier, ["visitor_id", "day"]).select(
        *events.columns, *[F.array(f"_within_{name}", f"_earlier_{name}").alias(name) for name in totals]
    )


def _added(column: str) -> Column:
    return F.coalesce(F.col(column)[0], F.lit(0)) + F.coalesce(F.col(column)[1], F.lit(0))


def attribution_model_comparison(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Sales and revenue per tag triple by last click, first click and equal parts.

    A sale's touches are its visitor's distinct paid visits up to the sale.  No visit is paired with
    a sale: running counts give each sale its number of touches, and running sums in the other
    direction give each touch its parts of all later sales."""
    sales = (
        _sales(leads).where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id", F.col("created_at").alias("at"))
        .agg(F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
    )
    buyers = sales.groupBy("visitor_id").agg(F.max("at").alias("last_sale")).withColumnRenamed("visitor_id", "buyer")
    touches = (
        sessions.where(is_paid())
        .join(buyers, same_key("visitor_id", "buyer") & (F.col("visit_date") <= F.col("last_sale")))
        .select(*sessions.columns).distinct()
        .groupBy("visitor_id", F.col("visit_date").alias("at"), *[F.col(tag).alias(utm) for tag, utm in SESSION_TAGS])
        .agg(F.count(F.lit(1)).alias("touches"))
    )
    first_of_time = Window.partitionBy("visitor_id", "at").orderBy(*[F.asc_nulls_last(tag) for tag in UTM])
    touches = touches.withColumn("tags", F.struct(*UTM)).withColumn(
        "leading", F.when(F.row_number().over(first_of_time) == 1, F.col("tags"))
    )
    # Stored, so that the visits are read and shuffled once, however many of the steps below need them.
    events = store_table(touches.unionByName(sales, allowMissingColumns=True).withColumn("day", calendar_day("at")), "buyers_paths")
    events = _running(events, {
        "seen": (F.col("touches"), F.sum, F.sum),
        "latest": (F.col("leading"), lambda c: F.last(c, ignorenulls=True), _latest),
    })
    events = events.withColumn("n_touches", _added("seen")).withColumn(
        "latest", F.coalesce(F.col("latest")[0], F.col("latest")[1])
    )
    events = store_table(events.drop("seen", "leading"), "buyers_running_paths")
    credited = (F.col("n_touches") > 0) & F.col("sales").isNotNull()
    parts_of_sales = {f"later_{value}": (F.when(credited, F.col(value) / F.col("n_touches")), F.sum, F.sum) for value in ("sales", "revenue")}
    first = events.groupBy("visitor_id").agg(
        F.min(F.when(F.col("touches").isNotNull(), F.struct("at", nulls_last_key(*UTM).alias("order"), "tags"))).alias("first"),
        F.sum(F.when(credited, F.col("sales"))).alias("sales"),
        F.sum(F.when(credited, F.col("revenue"))).alias("revenue"),
    )
    linear = _running(events, parts_of_sales, backwards=True).where(F.col("touches").isNotNull() & (_added("later_sales") > 0))
    parts = [
        events.where(credited).select(
            F.col("latest").alias("tags"), F.col("sales").alias("last_sales"), F.col("revenue").alias("last_revenue")
        ),
        first.where(F.col("sales") > 0).select(
            F.col("first.tags").alias("tags"), F.col("sales").alias("first_sales"), F.col("revenue").alias("first_revenue")
        ),
        linear.select(
            "tags",
            (F.col("touches") * _added("later_sales")).alias("linear_sales"),
            (F.col("touches") * _added("later_revenue")).alias("linear_revenue"),
        ),
    ]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    credits = {
        f"{model}_{value}": "double" if model == "linear" else "bigint"
        for value in ("sales", "revenue") for model in ("last", "first", "linear")
    }
    return every.groupBy(*[F.col(f"tags.{tag}").alias(tag) for tag in UTM]).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in credits.items()]
    )


def paid_path_length(touches: DataFrame) -> DataFrame:
    """Buyers per source and number of paid visits, from ``timing.paid_touches_before_lead``."""
    lengths = touches.groupBy("utm_source", F.col("paid_touches").alias("paid_visits")).agg(F.count(F.lit(1)).alias("buyers"))
    share = F.col("buyers") / F.sum("buyers").over(Window.partitionBy("utm_source"))
    return lengths.select("utm_source", "paid_visits", "buyers", share.alias("share"))


def weekly_cohort_revenue(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per week in which visitors first came, and per week after it: how many came back, and what
    they bought.  Everything is first summed up per visitor and week."""
    visits = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("visitor_id", week_start(calendar_day("visit_date")).alias("week")).distinct()
        .withColumn("active", F.lit(1))
    )
    bought = (
        _sales(leads).where(F.col("visitor_id").isNotNull())
        .select("visitor_id", week_start(calendar_day("created_at")).alias("week"), F.lit(1).alias("sales"), F.col("amount").alias("revenue"))
    )
    weeks = visits.unionByName(bought, allowMissingColumns=True).groupBy("visitor_id", "week").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("active", "sales", "revenue")]
    )
    first_week = F.min(F.when(F.col("active") > 0, F.col("week"))).over(Window.partitionBy("visitor_id"))
    cohorts = (
        weeks.withColumn("cohort_week", first_week).where(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.sum("active").alias("active_visitors"), F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
    )
    # All visitors of a cohort are active in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_week"))
    return cohorts.select("cohort_week", "weeks_later", size.alias("cohort_visitors"), "active_visitors", "sales", "revenue")


def path_steps(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """How often a step occurs on the visitors' paid paths: (came_from, went_to, steps).  Both ends are
    structs of ``kind`` ('start', 'source', 'sale' or 'none') and ``source``.  A path ends with the visitor's first
    sale at or after their first touch, or with 'none'."""
    dated = sessions.where(is_paid() & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    begun = dated.groupBy("visitor_id").agg(F.min("visit_date").alias("first_touch"))
    won = leads.where(F.col("status_id") == SUCCESS_STATUS).withColumnRenamed("visitor_id", "buyer")
    sales = (
        won.join(begun, same_key("buyer", "visitor_id") & (F.col("created_at") >= F.col("first_touch")))
        .groupBy("buyer").agg(F.min("created_at").alias("sold_at"))
    )
    touches = (
        dated.distinct().join(sales, same_key("visitor_id", "buyer"), "left")
        .where(F.col("sold_at").isNull() | (F.col("visit_date") <= F.col("sold_at")))
        .select("visitor_id", "visit_date", "source", F.col("sold_at").isNotNull().alias("sold"), calendar_day("visit_date").alias("day"))
    )
    in_day = Window.partitionBy("visitor_id", "day").orderBy("visit_date", F.asc_nulls_last("source"))
    # Stored, so that the visits are joined and sorted once for the steps within days and those between them.
    touches = store_table(
        touches.select(
            "visitor_id", "day", "source", "sold", F.lag("source").over(in_day).alias("previous"),
            F.lag("day").over(in_day).isNull().alias("begins_day"), F.lead("day").over(in_day).isNull().alias("ends_day"),
        ),
        "paid_touches",
    )

    def state(kind: str | Column, source: str | None = None) -> Column:
        named = F.lit(None).cast("string") if source is None else F.col(source)
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), named.alias("source"))

    def step(came_from: Column, went_to: Column) -> Column:
        return F.struct(came_from.alias("came_from"), went_to.alias("went_to"))

    within = touches.where("NOT begins_day").select(step(state("source", "previous"), state("source", "source")).alias("step"))
    # Of each day, the path needs only the first and the last touch.
    path = Window.partitionBy("visitor_id").orderBy("day", "ends_day")
    linked = touches.where("begins_day OR ends_day").select(
        "*", F.lag("day").over(path).alias("day_before"), F.lag("source").over(path).alias("source_before"), F.lead("day").over(path).alias("next_day")
    )
    came_from = F.when(F.col("day_before").isNull(), state("start")).otherwise(state("source", "source_before"))
    outcome = state(F.when(F.col("sold"), F.lit("sale")).otherwise(F.lit("none")))
    between = F.when(F.col("begins_day"), step(came_from, state("source", "source")))
    final = F.when(F.col("next_day").isNull(), step(state("source", "source"), outcome))
    steps = within.union(linked.select(F.explode(F.array_compact(F.array(between, final))).alias("step")))
    return steps.groupBy("step.came_from", "step.went_to").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: list[tuple[tuple, tuple, int]]) -> list[tuple[str | None, float, float]]:
    """(source, removal effect, credited sales) from counted steps between (kind, source) states.

    With N the expected visits to each state and B the chance of a sale from it, a path from the start meets source s with
    chance N[start, s] / N[s, s], so removing s loses that chance times B[s]."""
    states = sorted({a for a, _, _ in steps}, key=lambda s: (s[0] != "start", s[1] is None, s[1] or ""))
    place = {state: i for i, state in enumerate(states)}
    moves, sale = np.zeros((len(states), len(states))), np.zeros(len(states))
    leaving, sales = np.zeros(len(states)), 0
    for a, b, n in steps:
        leaving[place[a]] += n
        if b in place:
            moves[place[a], place[b]] += n
        elif b[0] == "sale":
            sale[place[a]] += n
            sales += n
    if not sales:
        return []
    visits = np.linalg.inv(np.eye(len(states)) - moves / leaving[:, None])
    bought = visits @ (sale / leaving)
    effect = (visits[0] * bought / np.diag(visits) / bought[0])[1:]
    effect[effect < SMALLEST_CREDIT] = 0.0
    credit = sales * effect / effect.sum()
    credit[credit < SMALLEST_CREDIT] = 0.0
    return [(state[1], float(e), float(c)) for state, e, c in zip(states[1:], effect, credit)]


def markov_source_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Sales shared out by how many would be lost without each source.  Only the counted steps between
    sources reach the driver: at most one row per pair of sources."""
    counted = path_steps(sessions, leads).collect()
    rows = removal_effects([(tuple(r.came_from), tuple(r.went_to), r.steps) for r in counted])
    return sessions.sparkSession.createDataFrame(rows, "utm_source string, removal_effect double, credited_sales double")
