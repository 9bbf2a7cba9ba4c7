"""Stored reports that follow the raw tables as files arrive.

``LiveReports.follow`` runs a streaming query, whose checkpoint knows which files were read, and before it one for leads
where visits are attributed to them.  Every batch is merged with what earlier ones stored, and appends what it changed to
plain Parquet tables, partitioned by batch number:

* tables by key (clicks, spend, visits, lead records, attribution) get the new row of each changed key;
* tables by day (funnel, mart) get all rows of each changed day, and one row with only the day, which keeps
  days that have become empty.

Of a key or day the newest batch counts.  So a batch that Spark runs again after a stop adds rows equal to those there,
and nothing changes; nor is anything ever overwritten.  One query at a time may write to a folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from adcredit.functions.columns import calendar_day, is_paid
from adcredit.operators.attribution import with_first_leads
from adcredit.operators.marts import daily_cost_mart, daily_funnel
from adcredit.operators.spend import combine_platforms
from adcredit.sources.schemas import ATTRIBUTION_SCHEMA, DAILY_MART_SCHEMA, LEADS_SCHEMA, UTM, table_schema
from adcredit.streaming.facts import FAR, KEYS, found_facts, lead_records, merged_facts, newest_first, table_stream

TAGS = "utm_source string, utm_medium string, utm_campaign string"
SCHEMAS = {
    "clicks": StructType([*table_schema(f"visitor_id string, visit_date timestamp_ntz, {TAGS}").fields, StructField("has_leads", BooleanType())]),
    "leads": LEADS_SCHEMA,
    "records": LEADS_SCHEMA,
    "spend": table_schema(f"platform string, campaign_date date, {TAGS}, total_cost bigint"),
    "visits": table_schema("visit_date date, source string, medium string, visitor_id string, visits bigint"),
    "visitor_days": table_schema("visit_date date, visitor_id string, visits bigint"),
    "attribution": ATTRIBUTION_SCHEMA,
    "funnel": StructType([field for field in DAILY_MART_SCHEMA.fields if field.name != "total_cost"]),
    "mart": DAILY_MART_SCHEMA,
    "alerts": table_schema("visit_date date, visitor_id string"),
}
BATCH = StructField("batch", LongType())
#: Table -> where its columns are among the merged facts.
FACT_COLUMNS = {
    "clicks": ["id", f"{FAR} - click.left", *[f"click.tags.{tag}" for tag in UTM], "has_leads"],
    "leads": ["lead.*"],
    "records": ["record.lead.*"],
    "spend": ["platform", "day", *UTM, "spent"],
    "visits": ["day", "utm_source", "utm_medium", "id", "visits"],
    "visitor_days": ["day", "id", "visits"],
}


def newest_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """The newest batch's row of each key."""
    values = [column for column in rows.columns if column not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row")).select(*keys, "row.*")


def newest_days(rows: DataFrame) -> DataFrame:
    """The newest batch's rows of each day."""
    newest = rows.groupBy(F.col("visit_date").alias("day")).agg(F.max("batch").alias("newest"))
    found = rows.join(F.broadcast(newest), F.col("visit_date").eqNullSafe(F.col("day")) & (F.col("batch") == F.col("newest")))
    return found.where("visitors_count IS NOT NULL").drop("day", "newest", "batch").distinct()


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The days whose rows differ between two tables by day, neither of which holds a row twice."""
    rows = before.unionByName(after)
    return rows.groupBy(*rows.columns).count().where("count = 1").select("visit_date").distinct()


def on_days(rows: DataFrame, column: str, days: DataFrame) -> DataFrame:
    """The rows whose ``column`` is one of ``days``; NULL matches NULL.  Days are few, so every task gets them all and the rows stay where they are."""
    return rows.join(F.broadcast(days.toDF("wanted")), F.col(column).eqNullSafe(F.col("wanted")), "left_semi")


class LiveReports:
    """Reports under ``root``, of the wanted ``kinds`` of facts.  Clicks and leads together give attribution and the
    daily funnel, and with spend the daily mart."""

    def __init__(self, spark: SparkSession, root: str, kinds: Sequence[str], heavy_threshold: int = 50):
        self.spark, self.root, self.kinds, self.heavy_threshold = spark, root, tuple(kinds), heavy_threshold
        self.attributes = {"clicks", "leads"} <= set(kinds)

    def follow(self, streams: dict[str, DataFrame]) -> None:
        """Process all files that the streams have now, then stop.  A later call goes on with new files."""
        if not self.attributes:
            return self._run(found_facts(streams, self.kinds), self._publish, "checkpoint")
        # A query reads all its files again for each kind of fact.  Leads have a query of their own, which needs no visits.
        # Clicks then learn from the stored leads who left one, so no visitor is attributed before the lead is there.
        self._run(found_facts(streams, ["leads"]), partial(self._merge, "leads"), "checkpoint-leads")
        stored = streams | {"leads": table_stream(self.spark, f"{self.root}/leads/batch=*", "leads")}
        facts = found_facts(stored, ["clicks"])
        if others := [kind for kind in self.kinds if kind not in ("clicks", "leads")]:
            facts = facts.unionByName(found_facts(streams, others), allowMissingColumns=True)
        self._run(facts, self._publish, "checkpoint")

    def _run(self, facts: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
        writer = facts.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{self.root}/{checkpoint}")
        writer.trigger(availableNow=True).start().awaitTermination()

    # -- stored tables ---------------------------------------------------------------

    def _append(self, name: str, rows: DataFrame, batch: int) -> None:
        # Straight into the batch's folder: ``partitionBy`` would first sort all rows by their one batch number.
        rows.write.mode("append").option("compression", "zstd").parquet(f"{self.root}/{name}/batch={batch}")

    def _stored(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(StructType([*SCHEMAS[name].fields, BATCH]))
        try:
            return reader.parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return reader.parquet()  # no batch has stored any rows yet

    # -- one batch -------------------------------------------------------------------

    def _merge(self, kind: str, changes: DataFrame, batch: int) -> None:
        merged = merged_facts(kind, changes.where(F.col("kind") == kind), self._earlier(kind, batch))
        self._append(kind, merged.selectExpr(*FACT_COLUMNS[kind]).toDF(*SCHEMAS[kind].names), batch)

    def _publish(self, changes: DataFrame, batch: int) -> None:
        for kind in self.kinds:
            if not (self.attributes and kind == "leads"):
                self._merge(kind, changes, batch)
        if self.attributes:
            self._attribute(batch)
            if "spend" in self.kinds:
                self._refresh_mart(batch)
        if "visitor_days" in self.kinds:
            self._raise_alerts(batch)

    def _earlier(self, kind: str, batch: int) -> DataFrame | None:
        """What the batches before this one stored of a kind, as facts again; None where a new fact changes no earlier one."""
        if kind == "leads":
            return None
        stored = self._stored(kind).where(F.col("batch") < batch)
        # The latest click and the current record stay the same however often older ones are merged with them.
        if kind == "clicks":
            return stored.select(F.col("visitor_id").alias("id"), F.when(is_paid("utm_medium"), newest_first()).alias("click"), "has_leads")
        if kind == "records":
            return lead_records(stored)
        keys = SCHEMAS[kind].names[:-1]
        return newest_rows(stored, *keys).toDF(*KEYS[kind], FACT_COLUMNS[kind][-1])

    def _attribute(self, batch: int) -> None:
        """Attribute the visitors with a new click or lead, and rebuild the funnel of the days that this changes.

        The batch holds the latest click of each of them.  Only those who ever left a lead take part in the join with leads."""
        now = F.col("batch") == batch
        clicks = self._stored("clicks").where(now & is_paid("utm_medium")).drop("batch")
        with_leads = with_first_leads(clicks.where("has_leads").drop("has_leads"), self._stored("leads"))
        self._append("attribution", with_leads.unionByName(clicks.where("has_leads IS NULL").drop("has_leads"), allowMissingColumns=True), batch)

        # Each batch holds a visitor once, so merging before the shuffle would only sort the rows once more.
        counted = [column for column in ATTRIBUTION_SCHEMA.names if column not in ("created_at", "closing_reason")]
        attributed = self._stored("attribution").select(*counted, "batch").withColumn("visit_date", calendar_day("visit_date"))
        funnel = daily_funnel(newest_rows(attributed.repartition("visitor_id"), "visitor_id")).persist()
        before = newest_days(self._stored("funnel").where(F.col("batch") < batch))
        # Used twice below, and comparing all rows of the funnel takes a shuffle.  Days are few, so one partition holds them.
        days = changed_days(before, funnel).coalesce(1).persist()
        try:
            self._append("funnel", on_days(funnel, "visit_date", days).unionByName(days, allowMissingColumns=True), batch)
        finally:
            days.unpersist()
            funnel.unpersist()

    def _refresh_mart(self, batch: int) -> None:
        """Rebuild the mart of the days whose funnel or spend changed."""
        now = F.col("batch") == batch
        days = self._stored("funnel").where(now).select("visit_date").union(self._stored("spend").where(now).select("campaign_date")).distinct()
        mart = daily_cost_mart(on_days(self.table("funnel"), "visit_date", days), on_days(self.spend(), "campaign_date", days))
        self._append("mart", mart.unionByName(days, allowMissingColumns=True), batch)

    def _raise_alerts(self, batch: int) -> None:
        """Store the visitors who reached the threshold of a day in this batch, unless an earlier one did so."""
        heavy = self._stored("visitor_days").where((F.col("batch") == batch) & (F.col("visits") >= self.heavy_threshold))
        raised = self._stored("alerts").where(F.col("batch") < batch)
        self._append("alerts", heavy.select("visit_date", "visitor_id").distinct().join(raised, ["visit_date", "visitor_id"], "left_anti"), batch)

    # -- reports ---------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """The current rows of ``attribution``, ``records``, ``funnel`` or ``mart``."""
        key = {"attribution": "visitor_id", "records": "lead_id"}.get(name)
        current = newest_rows(self._stored(name), key) if key else newest_days(self._stored(name))
        return current.select(*SCHEMAS[name].names)

    def spend(self) -> DataFrame:
        """Spend per day and tags, with equal totals of both platforms merged."""
        return combine_platforms(newest_rows(self._stored("spend"), "platform", "campaign_date", *UTM))

    def visits_by_channel(self) -> DataFrame:
        """Visits and distinct visitors per day, source and medium."""
        visits = newest_rows(self._stored("visits"), "visit_date", "source", "medium", "visitor_id")
        counts = visits.groupBy("visit_date", "source", "medium").agg(F.sum("visits").alias("visits"), F.count("visitor_id").alias("visitors"))
        return counts.withColumn("paid", is_paid("medium"))

    def heavy_visitors(self) -> DataFrame:
        """The visitors and days for which an alert was raised, with their visits up to now."""
        raised = self._stored("alerts").select("visit_date", "visitor_id").distinct()
        return newest_rows(self._stored("visitor_days"), "visit_date", "visitor_id").join(raised, ["visit_date", "visitor_id"])
