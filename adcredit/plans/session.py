"""A SparkSession builder with the settings these jobs are planned around.

Jobs never change session settings themselves; build the session with these (or
the cluster's equivalents) before running them."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at stage boundaries: coalesce small shuffle partitions, turn joins into
    # broadcasts only when the measured side is small, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even where that costs another exchange afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # No broadcast from plan-time size estimates (they come from file sizes and can
    # be far off); adaptive execution broadcasts a join side only after measuring
    # its shuffle output, below this bound.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
}


def tuned_builder(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """``SparkSession.builder`` with ``RECOMMENDED_CONF``.  ``shuffle_partitions``
    should make the largest shuffle's partitions fit executor memory (about
    128 MB each); AQE coalesces the smaller shuffles."""
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
