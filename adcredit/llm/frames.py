"""Small helpers for DataFrames that pass through Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def schema_with(df: DataFrame, added: str) -> StructType:
    """The columns of ``df`` followed by those of the DDL string ``added``."""
    return StructType(df.schema.fields + StructType.fromDDL(added).fields)


def free_names(df: DataFrame, *names: str) -> tuple[str, ...]:
    """``names`` with underscores behind those that ``df`` has already."""
    taken, free = {column.lower() for column in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return tuple(free)
