"""Schemas, readers, writers and stored-table helpers."""

from adcredit.sources.schemas import (
    ADS_SCHEMA,
    ATTRIBUTION_SCHEMA,
    LEADS_SCHEMA,
    SESSIONS_SCHEMA,
    TABLE_SCHEMAS,
)
from adcredit.sources.readers import (
    read_ads,
    read_jdbc_table,
    read_leads,
    read_sessions,
    read_table,
    read_marketing_tables,
)
from adcredit.sources.reports import read_report_csv, write_report_csv
from adcredit.sources.storage import output_root, store_table

__all__ = [
    "ADS_SCHEMA",
    "ATTRIBUTION_SCHEMA",
    "LEADS_SCHEMA",
    "SESSIONS_SCHEMA",
    "TABLE_SCHEMAS",
    "read_ads",
    "read_jdbc_table",
    "read_leads",
    "read_sessions",
    "read_table",
    "read_marketing_tables",
    "read_report_csv",
    "write_report_csv",
    "output_root",
    "store_table",
]
