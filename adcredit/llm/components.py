"""Connected components of a link table, by joins alone.

Each pass points every node's links at the smallest node next to it (first from larger to smaller
neighbours, then among the smaller ones), which halves the depth of each component, until all
nodes of a component link to its smallest one.  Links, nodes and labels stay in stored tables; the driver only sees
a checksum.  The smallest neighbours are stored before the join, so adaptive execution can split
a node that has very many links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.sources.storage import store_table


def _smallest(pairs: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours ``b``."""
    return store_table(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "link_minima")


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of the same orderable type, ``a`` and ``b``.  Returns one row
    per linked node: ``node`` and ``component``, the smallest node that it reaches."""
    current = store_table(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := _checksum(current)) != before:
        before = now
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = store_table(
            both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(),
            "links",
        )
        smaller = larger.join(_smallest(larger), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = larger.groupBy("a").agg(F.min("b").alias("b"))
        current = store_table(smaller.union(own).where("a != b").distinct(), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
