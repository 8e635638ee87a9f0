"""Lookup of merchant-division status rows by Id.

The lookup file may repeat an Id; the first row in file order wins, so the
table is de-duplicated once into a snapshot with one row per Id, and every
join against it keeps the probe side's row count. The snapshot is small
relative to the topic but grows with the data, so it is broadcast only
after its measured size is checked; beyond the limit the join shuffles and
AQE splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import work_dir

SNAPSHOT_COLUMNS = ["Id", "Status", "Description", "file_path", "line_no", "rows"]
# Largest snapshot, in bytes of text, that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 << 20


def snapshot(rows: DataFrame) -> DataFrame:
    """One row per distinct Id (compared exactly): the first row in
    (file_path, line_no) order, and how many rows carry the Id."""
    first = F.min_by(
        F.struct("Status", "Description", "file_path", "line_no"), F.struct("file_path", "line_no")
    )
    return rows.groupBy("Id").agg(first.alias("__first"), F.count(F.lit(1)).alias("rows")).select(
        "Id",
        F.col("__first.Status").alias("Status"),
        F.col("__first.Description").alias("Description"),
        F.col("__first.file_path").alias("file_path"),
        F.col("__first.line_no").alias("line_no"),
        "rows",
    )


def write_snapshot(spark: SparkSession, rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the snapshot as a Parquet table and return it read back.

    Stream jobs read this table once at start, so the dimension stays fixed
    for the whole run.
    """
    path = path or work_dir(spark, "lookup-snapshot")
    snapshot(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def text_bytes(df: DataFrame, columns: list[str]) -> int:
    """Total UTF-8 bytes of ``columns`` over ``df`` (one aggregate pass)."""
    total = df.agg(F.sum(sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in columns), F.lit(0)))).first()[0]
    return int(total or 0)


def enrich(
    probes: DataFrame,
    dim: DataFrame,
    id_col: str = "Id",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join ``Status``, ``Description`` and a ``matched`` flag by Id.

    ``dim`` must hold one row per Id (see ``snapshot``), so the row count of
    ``probes`` is kept.
    """
    side = dim.select(
        F.col("Id").alias("__lookup_id"), "Status", "Description", F.lit(True).alias("matched")
    )
    if text_bytes(side, ["__lookup_id", "Status", "Description"]) <= broadcast_limit:
        side = F.broadcast(side)
    joined = probes.join(side, F.col(id_col) == F.col("__lookup_id"), "left")
    return joined.drop("__lookup_id").withColumn("matched", F.coalesce("matched", F.lit(False)))
