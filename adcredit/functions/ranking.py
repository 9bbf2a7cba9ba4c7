"""Global row numbers without funnelling all rows into one task.

``row_number().over(Window.orderBy(...))`` sorts the whole table in a single
partition.  ``global_row_number`` instead range-partitions the rows by the order
keys (a distributed sort) and stores them with the number of their slice.  Numbering
and counting both read the stored rows, so they see the same slices however Spark
plans either one; a row's number is its place in its slice plus the number of rows
in all earlier slices.  The per-partition counts have one row
per partition, a size fixed by the partition count, so they are broadcast safely.
The keys must give a total order (no two rows equal on all keys) for the
numbering to be deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.sources.storage import store_table


def global_row_number(
    df: DataFrame,
    keys: Sequence[tuple[str | Column, bool]],
    name: str = "row_number",
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``df`` plus a ``bigint`` column ``name`` numbering the rows 1, 2, ... by
    ``keys``: (expression, descending) pairs, NULLs last in both directions.

    ``totals`` maps column names to additive aggregates (sums or counts) over the
    whole table; each is computed per partition alongside the row counts, added up
    over the small per-partition table and attached to every row, so whole-table
    totals cost no extra pass over the data."""
    totals = dict(totals or {})
    keyed = df.select(
        "*", *[(F.col(k) if isinstance(k, str) else k).alias(f"_key{i}") for i, (k, _) in enumerate(keys)]
    )
    order = [
        F.col(f"_key{i}").desc_nulls_last() if desc else F.col(f"_key{i}").asc_nulls_last()
        for i, (_, desc) in enumerate(keys)
    ]
    spread = store_table(
        keyed.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "ranked_slices"
    )
    numbered = spread.withColumn("_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    sizes = spread.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("_rows"), *[agg.alias(total) for total, agg in totals.items()]
    )
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        *[F.sum(total).over(every).alias(total) for total in totals],
    )
    joined = numbered.join(F.broadcast(offsets), on="_slice", how="inner")
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name), *totals
    )
