"""Two jobs in a chain: one publishes the lines of transaction files to a topic
as they land, the other follows that topic and keeps statistics by lookup
status. They share nothing but the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow import configure, materialize, work_dir
from txnflow.operators import lateness, lookup, sinks, validate, windows
from txnflow.operators.order import with_sums_before
from txnflow.plans import lookups
from txnflow.plans.replay import INGEST_TOPIC, LINE_SLICE_BYTES, without_bom, without_return
from txnflow.sources import topic
from txnflow.streaming.offsets import new_records
from txnflow.streaming.tables import PART, PartTable, read_batches, start, values_of, write_batch

LINES_SCHEMA = "file_path string, byte_offset long, line string"
WAITING_SCHEMA = f"{LINES_SCHEMA}, timestamp timestamp"
# Files are kept in so many parts, by a hash of their path.
FILE_PARTS = 64
TOPIC_PARTITIONS = 12


def start_publishing(source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish lines (``file_path``, ``byte_offset``, ``line``) to the topic in
    ``<out>/topic``, keyed by their line number in the file.

    Lines may land in any order. A line waits until all lines before it in its
    file have landed: then the bytes before it add up to its own offset, and its
    number is certain. Record offsets follow from the lines and from what was
    published before, so a repeated micro-batch writes the same records again.
    """
    spark = source.sparkSession
    waiting = PartTable(spark, f"{out_dir}/waiting", WAITING_SCHEMA)
    progress = PartTable(spark, f"{out_dir}/progress", "file_path string, next_byte long, next_line long")
    ends = PartTable(spark, f"{out_dir}/ends", "partition int, next_offset long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = F.pmod(F.xxhash64("file_path"), F.lit(FILE_PARTS)).alias(PART)
        new = batch.select("*", part)
        touched = values_of(new, F.col(PART))
        done = progress.read(batch_id, touched)
        lines = new.unionByName(waiting.read(batch_id, touched)).dropDuplicates(["file_path", "byte_offset"])
        lines = lines.join(done.drop(PART), "file_path", "left").withColumns(
            {"next_byte": F.coalesce("next_byte", F.lit(0)), "next_line": F.coalesce("next_line", F.lit(1))}
        )
        lines = lines.where("byte_offset >= next_byte").withColumn("slice", F.floor(F.col("byte_offset") / LINE_SLICE_BYTES))
        size = F.octet_length("line").cast("long") + 1
        lines = with_sums_before(lines, ["file_path"], "slice", "byte_offset", {"lines_before": F.lit(1), "bytes_before": size})
        lines = materialize(lines.withColumn("ready", F.col("next_byte") + F.col("bytes_before") == F.col("byte_offset")), "lines")
        waiting.write(batch_id, lines.where("not ready").select(*batch.columns, PART), touched)

        ready = lines.where("ready").withColumn("line_no", F.col("next_line") + F.col("lines_before"))
        moved = ready.groupBy("file_path", PART).agg(F.max(F.col("byte_offset") + size).alias("next_byte"), (F.max("line_no") + 1).alias("next_line"))
        progress.write(batch_id, done.join(moved, "file_path", "left_anti").unionByName(moved), touched)

        keyed = sinks.with_default_partition(ready.withColumn("key", F.col("line_no").cast("string")), TOPIC_PARTITIONS)
        keyed = keyed.withColumn("place", F.struct("file_path", "slice"))
        placed = with_sums_before(keyed, ["partition"], "place", "line_no", {"before": F.lit(1)})
        placed = placed.join(ends.read(batch_id).drop(PART), "partition", "left").withColumn("offset", F.coalesce("next_offset", F.lit(0)) + F.col("before"))
        records = placed.select("key", without_return(F.col("line")).alias("value"), F.lit(INGEST_TOPIC).alias("topic"), "partition", "offset", "timestamp")
        write_batch(records, f"{out_dir}/topic", batch_id)
        written = read_batches(spark, f"{out_dir}/topic", topic.ENVELOPE_SCHEMA).where(F.col("batch_id") == batch_id)
        latest = written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).withColumn(PART, F.col("partition").cast("long"))
        ends.write(batch_id, latest, values_of(latest, F.col(PART)))

    # The time of arrival is part of the stream, so that a repeated batch has the same.
    stamped = source.select("file_path", "byte_offset", "line", F.current_timestamp().alias("timestamp"))
    return start(stamped, handle, f"{out_dir}/checkpoint", trigger)


STATS_SCHEMA = "key string, window_start timestamp, Status string, records long, top double, total double"


def start_following(source: DataFrame, dim: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep counts and response times per key, five-minute window and lookup
    status of the records of a topic, in ``<out>/stats``; rejected records go
    with their reason to ``<out>/quarantine``. ``dim`` is a lookup snapshot."""
    spark = source.sparkSession
    stats = PartTable(spark, f"{out_dir}/stats", STATS_SCHEMA)
    columns = [*topic.RECORD_ID, "key", "reason", "composite_key", "MERCHANT_NO", "DIV", "measure", "event_time"]

    def combined(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("key", "window_start", "Status").agg(F.sum("records").alias("records"), F.max("top").alias("top"), F.sum("total").alias("total"))
        return found.withColumn(PART, F.unix_date(F.to_date("window_start")).cast("long"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = new_records(spark, batch, f"{out_dir}/seen", batch_id).withColumn("value", without_bom(F.col("value")))
        judged = materialize(validate.transactions(records, columns=columns), "judged")
        write_batch(judged.where("reason is not null").select(*topic.RECORD_ID, "key", "reason"), f"{out_dir}/quarantine", batch_id)
        accepted = judged.where("reason is null").withColumn("Id", lookups.merchant_div_id())
        rows = lookup.enrich(accepted, dim).select(
            F.col("composite_key").alias("key"), lateness.window_start(F.col("event_time"), windows.FIVE_MINUTES_MS).alias("window_start"), "Status",
            F.lit(1).alias("records"), F.col("measure").alias("top"), F.col("measure").alias("total"),
        )
        new = materialize(combined(rows), "window-parts")
        days = values_of(new, F.col(PART))
        stats.write(batch_id, combined(stats.read(batch_id, days).unionByName(new)), days)

    return start(source, handle, f"{out_dir}/checkpoint", trigger)


def status_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics that ``start_following`` keeps in ``out_dir``."""
    found = PartTable(spark, f"{out_dir}/stats", STATS_SCHEMA).current()
    return found.select(
        "key", "window_start", "Status", "records", F.greatest(F.lit(0.0), "top").alias("max"), (F.col("total") / F.col("records")).alias("avg")
    )


def published_topic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The topic that ``start_publishing`` writes, as a stream."""
    return spark.readStream.schema(topic.ENVELOPE_SCHEMA).parquet(f"{out_dir}/topic/batch_id=*")


def live_replay_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Publish the waiting lines to the topic while a second job follows it, until
    all lines are used up; returns the statistics per key, window and status.
    Run again on the same folder, both jobs go on where they stopped."""
    configure(spark)
    out = out_dir or work_dir(spark, "live-replay")
    lines = source if source is not None else spark.readStream.schema(LINES_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/feed_lines.parque[t]")
    dim = lookups.fixed_snapshot(spark, tables_dir, f"{out}/lookup-snapshot")
    publisher = start_publishing(lines, f"{out}/publisher")
    ended = False
    while not ended:
        # What the publisher wrote before it ended is read once more after it.
        ended = not publisher.isActive
        start_following(published_topic(spark, f"{out}/publisher"), dim, f"{out}/follower").awaitTermination()
    publisher.awaitTermination()
    return status_statistics(spark, f"{out}/follower")
