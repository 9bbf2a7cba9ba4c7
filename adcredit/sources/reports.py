"""Report export as CSV and lossless read-back.

Reports are UTF-8 CSV with a header row, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``,
dates as ``yyyy-MM-dd`` and NULL as an empty field.  An empty string is written as a
quoted ``""`` so that it stays distinct from NULL; values holding commas, quotes or
line breaks are quoted, and leading or trailing blanks are kept.  Reading back maps
only an unquoted empty field to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {**_COMMON_OPTIONS, "nullValue": "", "emptyValue": '""'}

# On read, an unquoted empty field is NULL and a quoted one is the empty string; the
# NUL marker keeps Spark from also mapping the empty string to NULL.
_READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_report_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a CSV report folder at ``path`` and return the path.

    ``single_file`` coalesces to one part file; use it only for reports of bounded
    size such as a top-k list, never for a whole table.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report folder written by ``write_report_csv`` with a declared schema."""
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
