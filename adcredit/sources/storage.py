"""Where stored tables live, and how a job stores one.

Stored tables go under a shared folder: the session setting ``adcredit.output.dir``
when present, else ``<spark.checkpoint.dir>/adcredit``.  Writing a table and reading
it back also cuts the lineage, so a result that later steps read twice is computed
once and a lost executor only recomputes from the stored files.

On a local master with neither setting, a fresh local folder is created and named
as the session's checkpoint folder; on a cluster that case is an error, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "adcredit.output.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally only when unset."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; on a cluster it must name a shared folder"
        )
    local = tempfile.mkdtemp(prefix="adcredit-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder under which stored tables are written."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/adcredit"


def new_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run's copy of table ``name``; never reused."""
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{name}/run-{uuid.uuid4().hex}"


def store_table(
    df: DataFrame,
    name: str,
    location: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Write ``df`` as a Parquet table and return the stored table.

    ``location`` defaults to a new run folder under ``output_root``.  The returned
    DataFrame reads the written files, so downstream steps do not recompute ``df``.
    """
    spark = df.sparkSession
    path = location or new_location(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        stored = stored.select(*df.columns)
    return stored


def point_view_to(spark: SparkSession, name: str, location: str, order_by: str | None = None) -> None:
    """Let the catalog's view ``name`` show the stored table at ``location`` from now on.  Readers
    who use the name see either the table before or this one whole; earlier files stay."""
    order = f" ORDER BY {order_by}" if order_by else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`{order}")
