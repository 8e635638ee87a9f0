"""Event-time jobs: the late-data rule and tumbling-window statistics.

The accepted transactions are prepared once per job: records are judged as they
are read, so that no JSON text is shuffled, and the narrow results are
hash-partitioned by (topic, partition, offset bucket), where copies are dropped.
They are written as a table bucketed the same way, because the stream-time
computation reads them more than once (per-bucket maxima and the in-bucket
running maximum); reading the bucketed table back needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, materialize, work_dir
from txnflow.session import materialize_clustered
from txnflow.operators import lateness, sinks, validate, windows
from txnflow.sources import topic

ID = ["topic", "partition", "offset"]
WINDOWED_TOPIC = "streams-test-3"
ACCEPTED_COLUMNS = ID + [
    "key", "timestamp", "composite_key", "MERCHANT_NO", "DIV", "COUNTRY", "measure", "event_time",
]


def judge_by_bucket(
    records: DataFrame, time_field: str | None = validate.TIME, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Records judged and narrowed, then dealt by (topic, partition, offset
    bucket), each once."""
    judged = validate.transactions(records, time_field=time_field, fenced=False, columns=[*ACCEPTED_COLUMNS, "valid", "reason"])
    return lateness.co_partition_by_bucket(judged, bucket_offsets)


def judged_transactions(
    spark: SparkSession,
    tables_dir: str,
    time_field: str | None = validate.TIME,
    bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS,
) -> DataFrame:
    """Every record judged, written once to the shared folder. The filter on
    validity comes after the write, so the parse is neither repeated nor moved."""
    configure(spark)
    judged = judge_by_bucket(topic.read_topic(spark, tables_dir), time_field, bucket_offsets)
    return materialize_clustered(judged, lateness.PARTITION_COLS + [lateness.BUCKET], "judged")


def accepted_transactions(
    spark: SparkSession,
    tables_dir: str,
    time_field: str | None = validate.TIME,
    bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS,
) -> DataFrame:
    """Accepted transactions, narrow, with their offset bucket."""
    judged = judged_transactions(spark, tables_dir, time_field, bucket_offsets)
    return judged.filter(F.col("valid")).drop("valid", "reason")


def _write_quarantine(judged: DataFrame, out_dir: str) -> None:
    judged.filter(~F.col("valid")).select(*ID, "key", "reason").write.mode("append").parquet(f"{out_dir}/quarantine")


def run_window_stats(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    size_ms: int = windows.FIVE_MINUTES_MS,
    grace_ms: int = windows.GRACE_MS,
) -> str:
    """The window-statistics job: rejected records go with their reason to
    ``<out>/quarantine``, and the statistics to the windowed topic
    ``<out>/topics/topic=streams-test-3`` keyed by key and window start.
    Returns the output folder."""
    out_dir = out_dir or work_dir(spark, "window-stats")
    judged = judged_transactions(spark, tables_dir)
    _write_quarantine(judged, out_dir)
    accepted = judged.filter(F.col("valid")).drop("valid", "reason")
    stats = windows.window_stats(accepted, size_ms, grace_ms).select(*windows.STATS_COLUMNS)
    value = F.to_json(F.struct("MERCHANT_NO", "DIV", "COUNTRY", "count", "max", "avg"))
    records = stats.select(
        F.lit(WINDOWED_TOPIC).alias("topic"), "key", "window_start",
        sinks.windowed_key(F.col("key"), F.col("window_start")).alias("key_bytes"), value.alias("value"),
    )
    records.write.mode("append").partitionBy("topic").parquet(f"{out_dir}/topics")
    return out_dir


def late_data_filter(
    spark: SparkSession,
    tables_dir: str,
    size_ms: int = windows.MINUTE_MS,
    grace_ms: int = windows.GRACE_MS,
    bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS,
) -> DataFrame:
    """Every accepted transaction marked kept or dropped by the grace rule."""
    accepted = accepted_transactions(spark, tables_dir, bucket_offsets=bucket_offsets)
    marked = lateness.mark_late(accepted, size_ms, grace_ms)
    return marked.select(*ID, "event_time", "window_start", "stream_time", "kept")


def late_data_report(
    spark: SparkSession,
    tables_dir: str,
    size_ms: int = windows.MINUTE_MS,
    grace_ms: int = windows.GRACE_MS,
    bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS,
) -> DataFrame:
    """Kept and dropped counts per topic partition and window."""
    marked = late_data_filter(spark, tables_dir, size_ms, grace_ms, bucket_offsets)
    lag = F.unix_millis("stream_time") - F.unix_millis("event_time")
    return marked.groupBy("topic", "partition", "window_start").agg(
        F.count(F.when(F.col("kept"), 1)).alias("kept"),
        F.count(F.when(~F.col("kept"), 1)).alias("dropped"),
        F.max(F.when(~F.col("kept"), lag)).alias("max_lag_ms"),
    )


def out_of_order_records(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Accepted transactions timed before an earlier-offset one of their partition."""
    accepted = accepted_transactions(spark, tables_dir, bucket_offsets=bucket_offsets)
    prior = lateness.with_stream_time(accepted, out_col="prior_max", inclusive=False)
    late = prior.filter(F.col("event_time") < F.col("prior_max"))
    return late.select(
        *ID, "event_time", "prior_max",
        (F.unix_millis("prior_max") - F.unix_millis("event_time")).alias("lag_ms"),
    )


def event_time_fallback(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS, out_dir: str | None = None
) -> DataFrame:
    """An event time for every record: its own, else its partition's time so far.

    A record that needs the fallback before any earlier record of its
    partition had a time is set aside in ``out_dir``.
    """
    configure(spark)
    docs = validate.with_time_field(validate.with_document(topic.read_topic(spark, tables_dir), fenced=False), out_col="own_time")
    timed = lateness.co_partition_by_bucket(docs.select(*ID, "own_time"), bucket_offsets)
    timed = materialize_clustered(timed, lateness.PARTITION_COLS + [lateness.BUCKET], "timed")
    with_prior = lateness.with_stream_time(timed, time_col="own_time", out_col="partition_time", inclusive=False)
    event_time = F.coalesce("own_time", "partition_time")
    rows = with_prior.select(
        *ID, event_time.alias("event_time"), F.col("own_time").isNull().alias("fallback"),
        F.when(event_time.isNull(), F.lit("no_time")).alias("reason"),
    )
    return sinks.write_judged(rows, out_dir or work_dir(spark, "event-times"))


def _stats(accepted: DataFrame, size_ms: int, grace_ms: int | None, more: dict[str, Column] | None = None, **kw) -> DataFrame:
    return windows.window_stats(accepted, size_ms, grace_ms, more=more, **kw).select(*windows.STATS_COLUMNS, *(more or {}))


def window_stats_five_min(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS, out_dir: str | None = None,
    where: Column | None = None, more: dict[str, Column] | None = None,
) -> DataFrame:
    """Per merchant, division and country: count, max and mean response time in
    five-minute windows, late records dropped after 10 seconds of grace. Rejected
    records are written with their reason to ``<out>/quarantine``.

    ``where`` selects the transactions to count and ``more`` names further
    aggregates; both may use the columns in ``ACCEPTED_COLUMNS``."""
    judged = judged_transactions(spark, tables_dir, bucket_offsets=bucket_offsets)
    _write_quarantine(judged, out_dir or work_dir(spark, "window-stats"))
    return _stats(judged.filter(F.col("valid")), windows.FIVE_MINUTES_MS, windows.GRACE_MS, where=where, more=more)


def window_stats_one_min(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """The same statistics over one-minute windows with 10 seconds of grace."""
    accepted = accepted_transactions(spark, tables_dir, bucket_offsets=bucket_offsets)
    return _stats(accepted, windows.MINUTE_MS, windows.GRACE_MS)


def window_stats_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute statistics counting every accepted record, late or not."""
    configure(spark)
    judged = validate.transactions(topic.read_topic(spark, tables_dir), columns=[*ACCEPTED_COLUMNS, "valid"])
    return _stats(judged.filter(F.col("valid")).distinct(), windows.FIVE_MINUTES_MS, None)


def window_stats_record_time(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Five-minute statistics timed by each record's topic timestamp."""
    accepted = accepted_transactions(spark, tables_dir, time_field=None, bucket_offsets=bucket_offsets)
    return _stats(accepted.withColumn("event_time", F.col("timestamp")), windows.FIVE_MINUTES_MS, windows.GRACE_MS)


def window_stats_original_key(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """One-minute statistics grouped by the record's original topic key,
    carrying the attributes of the latest kept record."""
    accepted = accepted_transactions(spark, tables_dir, bucket_offsets=bucket_offsets)
    marked = lateness.mark_late(accepted, windows.MINUTE_MS, windows.GRACE_MS)
    kept = marked.filter(F.col("kept") & F.col("key").isNotNull())
    return windows.aggregate_windows(kept, windows.MINUTE_MS, key_col="key", attrs="latest").select(
        *windows.STATS_COLUMNS
    )


__all__ = [
    "accepted_transactions",
    "event_time_fallback",
    "late_data_filter",
    "late_data_report",
    "out_of_order_records",
    "window_changelog",
    "window_stats_all_rows",
    "window_stats_five_min",
    "window_stats_one_min",
    "window_stats_original_key",
    "window_stats_record_time",
]


def window_changelog(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Every revision of each key and five-minute window's statistics, one per
    kept record in arrival order (record timestamp, then partition and
    offset), as a changelog table emits them. The last revision of each key
    and window equals its row in ``window_stats_five_min``."""
    accepted = accepted_transactions(spark, tables_dir, bucket_offsets=bucket_offsets)
    kept = lateness.mark_late(accepted, windows.FIVE_MINUTES_MS, windows.GRACE_MS).filter("kept")
    running = windows.running_stats(
        kept.withColumn("key", F.col("composite_key")),
        ["key", "window_start"],
        ["timestamp", "partition", "offset"],
    )
    return running.select(
        "key",
        "window_start",
        F.timestamp_millis(F.unix_millis("window_start") + F.lit(windows.FIVE_MINUTES_MS)).alias("window_end"),
        "MERCHANT_NO", "DIV", "COUNTRY",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("__count").alias("revision"),
        F.greatest(F.lit(0.0), F.col("__max")).alias("max"),
        (F.col("__sum") / F.col("__count")).alias("avg"),
        F.col("__count").alias("count"),
    )
