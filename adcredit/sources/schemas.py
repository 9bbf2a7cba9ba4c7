"""Declared schemas of the four raw marketing tables and of the stored results.

Timestamps carry no time zone (``TIMESTAMP_NTZ``) so that calendar days never move
with the session time zone.  Money is whole roubles in ``BIGINT``.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "date": DateType(),
}


def table_schema(columns: str) -> StructType:
    """A nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        data_type: DataType = _TYPES[type_name]
        fields.append(StructField(name, data_type, True))
    return StructType(fields)


SESSIONS_SCHEMA = table_schema(
    "visitor_id string, visit_date timestamp_ntz, source string, medium string, "
    "campaign string, content string"
)

LEADS_SCHEMA = table_schema(
    "lead_id string, visitor_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id int"
)

ADS_SCHEMA = table_schema(
    "campaign_date timestamp_ntz, utm_source string, utm_medium string, "
    "utm_campaign string, utm_content string, daily_spent bigint"
)

# The CRM's change log: the whole lead record after each write.
LEAD_HISTORY_SCHEMA = table_schema(
    "change_id bigint, lead_id string, updated_at timestamp_ntz, visitor_id string, "
    "created_at timestamp_ntz, amount bigint, closing_reason string, status_id int"
)

ATTRIBUTION_SCHEMA = table_schema(
    "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, "
    "utm_campaign string, lead_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id int"
)

DAILY_MART_SCHEMA = table_schema(
    "visit_date date, visitors_count bigint, utm_source string, utm_medium string, "
    "utm_campaign string, total_cost bigint, leads_count bigint, purchases_count bigint, "
    "revenue bigint"
)

TABLE_SCHEMAS = {
    "sessions": SESSIONS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "ya_ads": ADS_SCHEMA,
    "vk_ads": ADS_SCHEMA,
}

# The column whose calendar day cuts a table into slices.
DAY_COLUMNS = {
    "sessions": "visit_date",
    "leads": "created_at",
    "ya_ads": "campaign_date",
    "vk_ads": "campaign_date",
    "lead_history": "updated_at",
}

# Columns whose NULL makes a row unusable as a key, per raw table.
KEY_COLUMNS = {
    "sessions": ("visitor_id", "visit_date"),
    "leads": ("lead_id", "visitor_id", "created_at"),
    "ya_ads": ("campaign_date", "utm_source", "daily_spent"),
    "vk_ads": ("campaign_date", "utm_source", "daily_spent"),
}

# The UTM triple that reports group and join on.
UTM = ("utm_source", "utm_medium", "utm_campaign")
