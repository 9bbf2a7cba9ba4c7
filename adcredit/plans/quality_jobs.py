"""Data quality jobs over the raw tables, and the ingest of the raw tables into
storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.operators import quality
from adcredit.plans.inputs import Tables
from adcredit.sources.schemas import DAY_COLUMNS, KEY_COLUMNS, TABLE_SCHEMAS
from adcredit.sources.storage import new_location, store_table


def sessions_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and cardinality per column of the visits table."""
    return quality.column_profile(Tables(spark, tables_dir).sessions, "sessions")


def leads_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and cardinality per column of the leads table."""
    return quality.column_profile(Tables(spark, tables_dir).leads, "leads")


def ads_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, NULL tags and suspicious spend in both ad tables."""
    t = Tables(spark, tables_dir)
    return quality.ads_quality({"ya_ads": t.ya_ads, "vk_ads": t.vk_ads})


def tag_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTM values that differ only in case or surrounding blanks."""
    t = Tables(spark, tables_dir)
    return quality.tag_spelling_variants(t.sessions, t.ya_ads, t.vk_ads)


def lead_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead ids recorded more than once with different contents."""
    return quality.lead_record_conflicts(Tables(spark, tables_dir).leads)


def leads_without_prior_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads whose visitor has no visit at or before the lead."""
    t = Tables(spark, tables_dir)
    return quality.leads_without_prior_visit(t.sessions, t.leads)


def visitor_id_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor ids spelled in more than one letter case."""
    t = Tables(spark, tables_dir)
    return quality.visitor_id_case_conflicts(t.sessions, t.leads)


def ingest_tables(
    tables: dict[str, DataFrame], out_dir: str | None = None
) -> DataFrame:
    """Store each raw table unchanged and report rows, distinct rows and rows with a
    NULL key column, one row per table."""
    reports = None
    for name, df in tables.items():
        spark = df.sparkSession
        stored = store_table(df, name, new_location(spark, f"ingest/{name}", out_dir))
        null_key = None
        for c in KEY_COLUMNS[name]:
            cond = F.col(c).isNull()
            null_key = cond if null_key is None else null_key | cond
        per_row = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("n"))
        report = per_row.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "null_key_rows")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def marketing_tables_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the four raw tables, from files or from a ``jdbc:`` location, with their declared
    schemas (failing on a type mismatch), store them unchanged and report counts."""
    source = Tables(spark, tables_dir)
    return ingest_tables({name: getattr(source, name) for name in TABLE_SCHEMAS}, out_dir)


def database_load_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the raw tables unchanged and count the rows of each calendar day.  From a ``jdbc:`` location the
    tables are read in ranges of days side by side."""
    source = Tables(spark, tables_dir)
    slices = []
    for name in TABLE_SCHEMAS:
        column = DAY_COLUMNS[name]
        stored = store_table(getattr(source, name), name, new_location(spark, f"loaded_{name}", out_dir))
        slices.append(
            stored.groupBy(F.lit(name).alias("table_name"), F.to_date(column).alias("load_day"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
    return reduce(DataFrame.union, slices)
