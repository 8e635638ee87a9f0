"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job needs:
# - UTC session zone: event times in payloads are UTC and output timestamps
#   must not shift with the machine's zone.
# - Duplicate keys inside nested JSON objects keep their last value instead of
#   failing the whole record (top-level duplicates are resolved explicitly).
# - AQE re-plans joins and coalesces shuffle partitions from runtime sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset, a local master gets a temporary folder; on a cluster the
    executors would not share one, so the job stops.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        base = tempfile.mkdtemp(prefix="txnflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's sink output,
    stream checkpoints and snapshots."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    folder and read it back.

    Used where a job reads an intermediate result more than once: the
    expensive work runs once, the lineage is cut, a lost executor costs a
    re-read instead of a recomputation, and each later read scans only the
    columns and rows it needs.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_clustered(df: DataFrame, columns: list[str], name: str = "stage") -> DataFrame:
    """Like ``materialize``, but written as a table bucketed by ``columns``.

    Reading it back keeps the hash partitioning by those columns, so later
    windows, aggregates and joins clustered by them need no shuffle. The
    table lives in a fresh folder under the shared folder and is registered
    in the session catalog under a unique name.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *columns).option("path", path).saveAsTable(table)
    return spark.table(table)
