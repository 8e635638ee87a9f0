"""Rules that follow a partition's offset order, for records that land in any
order.

A record's stream time depends on all records at lower offsets of its
partition, and one of those may land later. The narrow records are therefore
kept, in buckets of offsets, with the highest time of every bucket. A
micro-batch brings up to date the buckets that it adds to, and later ones only
if a time before them has changed, which happens when a record arrives behind
its successors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, materialize, work_dir
from txnflow.operators import lateness, validate
from txnflow.sources import topic
from txnflow.streaming.tables import PART, PartTable, batch_folder, run, values_of, write_batch

# Offsets per bucket; the newest bucket of each partition is rewritten by every
# micro-batch.
BUCKET_OFFSETS = 1 << 16
MARKS_SCHEMA = f"topic string, partition int, {lateness.BUCKET} long, __bucket_max long"
BUCKET_KEY = [*lateness.PARTITION_COLS, lateness.BUCKET]


class OrderedRecords:
    """The records of a stream with their stream times. ``schema`` holds topic,
    partition, offset and ``time_col``, the time that a record counts with."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, time_col: str, bucket_offsets: int = BUCKET_OFFSETS):
        self.spark, self.folder, self.time_col, self.bucket_offsets = spark, folder, time_col, bucket_offsets
        self.table = PartTable(spark, f"{folder}/records", schema)

    def update(self, batch_id: int, records: DataFrame, inclusive: bool = True) -> tuple[DataFrame, list[int]]:
        """Add a micro-batch; copies count once, whenever they land. Returns all
        records of the buckets whose stream times are new or may have changed,
        with ``stream_time`` (see ``lateness.with_stream_time``), and the numbers
        of these buckets."""
        new = records.withColumn(PART, F.floor(F.col("offset") / self.bucket_offsets))
        touched = values_of(new, F.col(PART))
        self.table.write(batch_id, self.table.read(batch_id, touched).unionByName(new).distinct(), touched)

        held = self.table.read(batch_id + 1, touched).withColumn(lateness.BUCKET, F.col(PART))
        tops = held.groupBy(*BUCKET_KEY).agg(F.max(F.unix_millis(self.time_col)).alias("__bucket_max"))
        before = self.spark.createDataFrame([], MARKS_SCHEMA)
        if batch_id:
            before = self.spark.read.schema(MARKS_SCHEMA).parquet(batch_folder(f"{self.folder}/marks", batch_id - 1))
        write_batch(before.where(~F.col(lateness.BUCKET).isin(touched)).unionByName(tops), f"{self.folder}/marks", batch_id)
        marks = self.spark.read.schema(MARKS_SCHEMA).parquet(batch_folder(f"{self.folder}/marks", batch_id))

        earlier = lateness.earlier_bucket_max(marks)
        known = lateness.earlier_bucket_max(before).withColumnRenamed("__before_bucket", "__known")
        moved = earlier.join(known, BUCKET_KEY).where(~F.col("__before_bucket").eqNullSafe(F.col("__known")))
        changed = sorted({*touched, *values_of(moved, F.col(lateness.BUCKET))})
        rows = self.table.read(batch_id + 1, changed).withColumn(lateness.BUCKET, F.col(PART))
        return lateness.with_stream_time(rows, self.time_col, inclusive=inclusive, earlier=earlier), changed


def event_time_fallback_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: DataFrame | None = None, trigger: dict | None = None,
    bucket_offsets: int = BUCKET_OFFSETS,
) -> DataFrame:
    """An event time for every record of the running topic: its own, else its
    partition's time so far, by offset order across all micro-batches. Times
    already given are corrected when a record lands behind its successors.
    Records without a time are kept in ``<out>/rejects`` until they get one."""
    configure(spark)
    out = out_dir or work_dir(spark, "event-time-stream")
    schema = "topic string, partition int, offset long"
    ordered = OrderedRecords(spark, f"{out}/ordered", f"{schema}, own_time timestamp", "own_time", bucket_offsets)
    times = PartTable(spark, f"{out}/times", f"{schema}, event_time timestamp, fallback boolean")
    rejects = PartTable(spark, f"{out}/rejects", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = validate.with_time_field(validate.with_document(batch, fenced=False), out_col="own_time")
        parsed = parsed.select(*topic.RECORD_ID, "own_time").persist()
        try:
            rows, changed = ordered.update(batch_id, parsed, inclusive=False)
            rows = materialize(rows.select(
                *topic.RECORD_ID, PART, F.coalesce("own_time", "stream_time").alias("event_time"), F.col("own_time").isNull().alias("fallback")
            ))
            times.write(batch_id, rows.where("event_time is not null"), changed)
            rejects.write(batch_id, rows.where("event_time is null").select(*topic.RECORD_ID, PART), changed)
        finally:
            parsed.unpersist()

    run(source or topic.read_topic_stream(spark, tables_dir), handle, f"{out}/checkpoint", trigger)
    return times.current().drop(PART)
