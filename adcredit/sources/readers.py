"""Readers for the raw marketing tables.

Every reader applies the declared schema instead of inferring one, and checks the
stored column types against it first, so a table exported with a wrong type fails
loudly instead of being silently cast.  Files and JDBC databases are supported;
with JDBC the scan is split into parallel range reads on a numeric or date column.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adcredit.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA, TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared column names and types."""


def check_schema(actual: StructType, declared: StructType, table: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``actual`` has every declared column
    with exactly the declared type (extra stored columns are allowed and ignored)."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {table}: " + "; ".join(problems))


def _location(base: str, table: str, fmt: str) -> str:
    """A table is either ``<base>/<table>.<fmt>`` (file or folder) or ``<base>/<table>``."""
    candidate = f"{base.rstrip('/')}/{table}.{fmt}"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base.rstrip('/')}/{table}"


def read_table(
    spark: SparkSession,
    location: str,
    table: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table stored under ``location`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[table]
    path = _location(location, table, fmt)
    # One listing; the stored schema comes from file footers, no data is scanned.
    stored = spark.read.format(fmt).load(path)
    check_schema(stored.schema, schema, table)
    return stored.select(*schema.fieldNames())


def read_sessions(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Site visits: one row per tracked visit."""
    return read_table(spark, location, "sessions", SESSIONS_SCHEMA, fmt)


def read_leads(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """CRM lead records."""
    return read_table(spark, location, "leads", LEADS_SCHEMA, fmt)


def read_ads(spark: SparkSession, location: str, platform: str, fmt: str = "parquet") -> DataFrame:
    """Daily spend of one ad platform (``ya_ads`` or ``vk_ads``)."""
    return read_table(spark, location, platform, ADS_SCHEMA, fmt)


def read_marketing_tables(
    spark: SparkSession, location: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """All four raw tables, keyed by table name."""
    return {name: read_table(spark, location, name, schema, fmt) for name, schema in TABLE_SCHEMAS.items()}


def day_slices(column: str, first: date, last: date, slices: int) -> list[str]:
    """SQL conditions that cut a table into ``slices`` ranges of days of ``column``.  Each row meets exactly
    one: the first also takes earlier rows and those without a day, the last all later ones."""
    days = (last - first).days + 1
    slices = max(1, min(slices, days))
    starts = [first + timedelta(days=days * i // slices) for i in range(1, slices)]
    if not starts:
        return ["1 = 1"]
    between = [f"{column} >= '{low}' AND {column} < '{high}'" for low, high in zip(starts, starts[1:])]
    return [f"({column} < '{starts[0]}' OR {column} IS NULL)", *between, f"{column} >= '{starts[-1]}'"]


def jdbc_day_range(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None) -> tuple[date, date] | None:
    """The first and last calendar day of ``column``, asked of the database; None for a table without days."""
    query = f"(SELECT MIN({column}) AS first_day, MAX({column}) AS last_day FROM {table}) days"
    first, last = spark.read.jdbc(url, query, properties=properties or {}).select(F.to_date("first_day"), F.to_date("last_day")).first()
    return (first, last) if first else None


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType | None = None,
    slices: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a raw marketing table from a database over JDBC.

    ``slices`` holds SQL conditions that each row meets exactly once (see ``day_slices``); Spark runs one query
    per condition, side by side.  The declared schema gives the column types and is then checked."""
    schema = schema or TABLE_SCHEMAS[table]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    options = {**(properties or {}), "customSchema": types}
    df = spark.read.jdbc(url, table, predicates=slices or ["1 = 1"], properties=options)
    lowered = {f.name.lower(): f.name for f in df.schema.fields}
    df = df.select(*[df[lowered.get(f.name.lower(), f.name)].alias(f.name) for f in schema.fields])
    check_schema(df.schema, schema, table)
    return df
