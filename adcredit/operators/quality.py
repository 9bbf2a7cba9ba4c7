"""Data quality checks on the raw tables and on what attribution leaves out.

Column profiles stack a table into (column, value) pairs and count each pair with
a map-side combine; NULL, blank and distinct counts of every column then come from
that single aggregation, and repeated values collapse before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adcredit.functions.columns import is_paid, same_key

# Java regex: leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_blanks(c: Column) -> Column:
    """``c`` without leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: NULL rows, empty or blank text rows (0 for non-text columns) and
    distinct non-NULL values, over every row."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.name in text).alias("is_text"),
                F.col(f.name).cast("string").alias("value"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    per_value = (
        df.select(F.explode(cells).alias("cell"))
        .select("cell.*")
        .groupBy("position", "column_name", "is_text", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Every column has its row, also in an empty table.
    names = [(i, f.name, f.name in text, None, 0) for i, f in enumerate(df.schema.fields)]
    per_value = per_value.union(df.sparkSession.createDataFrame(names, per_value.schema))
    blank = F.col("is_text") & F.col("value").isNotNull() & (strip_blanks(F.col("value")) == "")
    return (
        per_value.groupBy("position", "column_name")
        .agg(
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("empty_rows"),
            F.count("value").alias("distinct_values"),
        )
        .orderBy("position")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.col("null_rows").cast("bigint").alias("null_rows"),
            F.col("empty_rows").cast("bigint").alias("empty_rows"),
            F.col("distinct_values").cast("bigint").alias("distinct_values"),
        )
    )


def ads_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Per ad table: rows, repeated rows, rows with a NULL tag, zero and negative
    spend, spend not at midnight, and first and last day.

    One shuffle: rows are grouped by table and whole row (which also yields the
    repeats), then a tiny aggregation per table."""
    union = None
    for name, ads in tables.items():
        part = ads.select(F.lit(name).alias("table_name"), *ads.columns)
        union = part if union is None else union.unionByName(part)
    cols = [c for c in union.columns if c != "table_name"]
    per_row = union.groupBy("table_name", *cols).agg(F.count(F.lit(1)).alias("n"))
    null_tag = F.col("utm_source").isNull() | F.col("utm_medium").isNull() | F.col("utm_campaign").isNull()
    midnight = F.col("campaign_date") == F.to_timestamp_ntz(F.to_date("campaign_date"))
    # Every platform has its row, also without spend.
    names = [(name, *[None] * len(cols), 0) for name in tables]
    per_row = per_row.union(union.sparkSession.createDataFrame(names, StructType([StructField(f.name, f.dataType) for f in per_row.schema])))
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    return per_row.groupBy("table_name").agg(
        F.sum(n).cast("bigint").alias("rows"),
        (F.sum(n) - F.count(F.when(n > 0, n))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(null_tag, n)), zero).cast("bigint").alias("null_tag_rows"),
        F.coalesce(F.sum(F.when(F.col("daily_spent") == 0, n)), zero).cast("bigint").alias("zero_spend_rows"),
        F.coalesce(F.sum(F.when(F.col("daily_spent") < 0, n)), zero).cast("bigint").alias("negative_spend_rows"),
        F.coalesce(F.sum(F.when(~midnight, n)), zero).cast("bigint").alias("off_midnight_rows"),
        F.min(F.to_date("campaign_date")).alias("first_day"),
        F.max(F.to_date("campaign_date")).alias("last_day"),
    )


def tag_spelling_variants(sessions: DataFrame, *platforms: DataFrame) -> DataFrame:
    """Tag values that collapse to the same trimmed lower-case form but are spelled
    differently, with the rows holding each spelling across all tables."""
    pairs = [("source", "utm_source"), ("medium", "utm_medium"), ("campaign", "utm_campaign")]

    def stacked(df: DataFrame, names: Sequence[str]) -> DataFrame:
        cells = F.array(
            *[F.struct(F.lit(tag).alias("tag_name"), F.col(col).alias("raw_value")) for tag, col in zip(
                [t for t, _ in pairs], names
            )]
        )
        return df.select(F.explode(cells).alias("cell")).select("cell.*")

    union = stacked(sessions, [s for s, _ in pairs])
    for ads in platforms:
        union = union.unionByName(stacked(ads, [a for _, a in pairs]))
    per_value = (
        union.where(F.col("raw_value").isNotNull())
        .groupBy("tag_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.lower(strip_blanks(F.col("raw_value"))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("tag_name", "normalized"))
    return (
        per_value.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("tag_name", "normalized", "raw_value", "rows")
    )


def lead_record_conflicts(leads: DataFrame) -> DataFrame:
    """Lead ids with at least two distinct records: records, rows, sorted distinct
    statuses and the largest amount."""
    per_record = leads.groupBy(*leads.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_record.groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("n").cast("bigint").alias("rows"),
            F.array_sort(F.collect_set("status_id")).alias("statuses"),
            F.max("amount").alias("max_amount"),
        )
        .where(F.col("records") >= 2)
    )


def leads_without_prior_visit(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct leads whose visitor has no dated visit at or before the lead, with
    ``never_seen`` when the visitor has no visit at all."""
    per_visitor = (
        sessions.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.min("visit_date").alias("first_visit"))
        .withColumn("seen", F.lit(True))
    )
    return (
        leads.where(F.col("visitor_id").isNotNull())
        .distinct()
        .join(per_visitor, on="visitor_id", how="left")
        .where(F.col("first_visit").isNull() | (F.col("first_visit") > F.col("created_at")))
        .select(
            "lead_id",
            "visitor_id",
            "created_at",
            "amount",
            "closing_reason",
            "status_id",
            F.col("seen").isNull().alias("never_seen"),
        )
    )


def visitor_id_case_conflicts(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitor ids spelled in more than one letter case across both tables."""
    ids = sessions.select("visitor_id", F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        leads.select("visitor_id", F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    per_spelling = (
        ids.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.sum("s").alias("session_rows"), F.sum("l").alias("lead_rows"))
    )
    return (
        per_spelling.groupBy(F.lower("visitor_id").alias("normalized"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("session_rows").cast("bigint").alias("session_rows"),
            F.sum("lead_rows").cast("bigint").alias("lead_rows"),
        )
        .where(F.col("spellings") >= 2)
    )


LEAD_FIELDS = ("lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id")


def unattributed_leads(sessions: DataFrame, leads: DataFrame, attributed: DataFrame, paid: Column | None = None) -> DataFrame:
    """Distinct lead rows that the attribution table does not carry, with the first
    reason that applies: ``no_visitor`` (NULL visitor id), ``no_paid_visit``,
    ``lead_before_click`` (every dated paid visit is after the lead),
    ``later_click`` (the winning visit is after the lead or undated) or
    ``tie_loser`` (eligible, but another lead was chosen)."""
    rule = is_paid() if paid is None else paid
    paid_visits = (
        sessions.where(rule & F.col("visitor_id").isNotNull())
        .groupBy(F.col("visitor_id").alias("paid_visitor"))
        .agg(
            F.min("visit_date").alias("first_paid_dated"),
            F.max("visit_date").alias("last_paid_dated"),
            F.max(F.col("visit_date").isNull()).alias("has_undated"),
        )
        .withColumn("has_paid", F.lit(True))
    )
    chosen = attributed.where(F.col("lead_id").isNotNull()).select(
        *[F.col(c).alias(f"chosen_{c}") for c in LEAD_FIELDS]
    )
    same_row = None
    for c in LEAD_FIELDS:
        cond = F.col(c).eqNullSafe(F.col(f"chosen_{c}"))
        same_row = cond if same_row is None else same_row & cond
    missing = leads.select(*LEAD_FIELDS).distinct().join(chosen, same_row, "left_anti")
    created = F.col("created_at")
    winner_after = F.col("has_undated") | (F.col("last_paid_dated") > created)
    reason = (
        F.when(F.col("visitor_id").isNull(), F.lit("no_visitor"))
        .when(F.col("has_paid").isNull(), F.lit("no_paid_visit"))
        .when(
            F.col("first_paid_dated").isNull() | (F.col("first_paid_dated") > created),
            F.lit("lead_before_click"),
        )
        .when(winner_after, F.lit("later_click"))
        .otherwise(F.lit("tie_loser"))
    )
    return missing.join(paid_visits, same_key("visitor_id", "paid_visitor"), "left").select(
        "lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id", reason.alias("reason")
    )
