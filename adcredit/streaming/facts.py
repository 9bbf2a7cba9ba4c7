"""What the reports need of each raw row, and how the rows of one key merge.

A fact is a key with a value that merges in any order: a visitor's paid click (the latest wins), a lead of a
visitor, spend of a day, visits of a day, or a record of a lead (the current one wins).  The facts of all
tables form one stream.  Each batch is merged with what earlier batches stored of the same keys, so
rows may arrive any number of days late.

Each kind is merged by itself, over its own columns only: its rows stay small where Spark sorts them, and sums need no sort.
Rows are merged before their shuffle, so a visitor with a third of all visits sends one row per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.columns import calendar_day, is_paid
from adcredit.operators.attribution import SESSION_TAGS, nulls_last_key
from adcredit.operators.timing import current_record_order
from adcredit.sources.schemas import LEADS_SCHEMA, TABLE_SCHEMAS, UTM

#: Kind of fact -> its key.
KEYS = {
    "clicks": ("id",),
    "leads": ("lead",),
    "records": ("id",),
    "spend": ("platform", "day", *UTM),
    "visits": ("day", "utm_source", "utm_medium", "id"),
    "visitor_days": ("day", "id"),
}
#: Kind of fact -> its values, each with the function that merges it.
MERGED = {
    "clicks": {"click": F.min, "has_leads": F.max},
    "leads": {},
    "records": {"record": F.max},
    "spend": {"spent": F.sum},
    "visits": {"visits": F.sum},
    "visitor_days": {"visits": F.sum},
}
#: Later than any visit; the time left until then falls as visits get newer, and a NULL stays first.
FAR = "TIMESTAMP_NTZ'9999-12-31 00:00:00'"


def newest_first() -> Column:
    """A click as a struct of which the smallest is the latest visit, ties going to the smallest tags."""
    return F.struct(F.expr(f"{FAR} - visit_date").alias("left"), nulls_last_key(*UTM).alias("tags"))


def _clicks(sessions: DataFrame) -> DataFrame:
    tagged = sessions.where(is_paid("medium")).select("visitor_id", "visit_date", *[F.col(a).alias(b) for a, b in SESSION_TAGS])
    return tagged.select(F.col("visitor_id").alias("id"), newest_first().alias("click"))


def _leads(leads: DataFrame) -> DataFrame:
    return leads.where("visitor_id IS NOT NULL").select(F.struct(*LEADS_SCHEMA.fieldNames()).alias("lead"))


def _visitors_with_leads(leads: DataFrame) -> DataFrame:
    """Joins the visitor's clicks, so that a batch with a new lead also brings the visitor's latest click."""
    return leads.where("visitor_id IS NOT NULL").select(F.col("visitor_id").alias("id"), F.lit(True).alias("has_leads"))


def lead_records(leads: DataFrame) -> DataFrame:
    record = F.struct(current_record_order().alias("rank"), F.struct(*LEADS_SCHEMA.fieldNames()).alias("lead"))
    return leads.where("lead_id IS NOT NULL").select(F.col("lead_id").alias("id"), record.alias("record"))


def _spend(platform: str) -> Callable[[DataFrame], DataFrame]:
    return lambda ads: ads.select(F.lit(platform).alias("platform"), calendar_day("campaign_date").alias("day"), *UTM, F.col("daily_spent").alias("spent"))


def _visits(sessions: DataFrame) -> DataFrame:
    day = calendar_day("visit_date").alias("day")
    return sessions.where("visit_date IS NOT NULL").select(
        day, F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("visitor_id").alias("id"), F.lit(1).cast("long").alias("visits")
    )


def _visitor_days(sessions: DataFrame) -> DataFrame:
    return _visits(sessions.where("visitor_id IS NOT NULL")).select("day", "id", "visits")


#: Kind of fact -> the tables it comes from, each with the function that finds it there.
SOURCES = {
    "clicks": {"sessions": _clicks, "leads": _visitors_with_leads},
    "leads": {"leads": _leads},
    "records": {"leads": lead_records},
    "spend": {"ya_ads": _spend("ya_ads"), "vk_ads": _spend("vk_ads")},
    "visits": {"sessions": _visits},
    "visitor_days": {"sessions": _visitor_days},
}


def table_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1_000) -> DataFrame:
    """New Parquet files of ``table`` arriving in ``folder``, read with the declared schema."""
    return spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def found_facts(tables: dict[str, DataFrame], kinds: Sequence[str]) -> DataFrame:
    """The facts of the wanted kinds, one row for each that a raw row holds."""
    parts = [find(tables[table]).withColumn("kind", F.lit(kind)) for kind in kinds for table, find in SOURCES[kind].items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def merged_facts(kind: str, new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """One row for each key among the ``new`` facts of a kind, merged with the ``earlier`` facts of that key."""
    facts = new.select(*KEYS[kind], *MERGED[kind]).withColumn("new", F.lit(True))
    if earlier is not None:
        facts = facts.unionByName(earlier, allowMissingColumns=True)
    merged = [merge(column).alias(column) for column, merge in MERGED[kind].items()]
    return facts.groupBy(*KEYS[kind]).agg(*merged, F.max("new").alias("new")).where("new")
