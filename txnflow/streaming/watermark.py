"""How Spark's global watermark and the per-partition late rule differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, work_dir
from txnflow.operators import lateness, windows
from txnflow.plans import timing
from txnflow.sources import topic
from txnflow.streaming.jobs import within_watermark
from txnflow.streaming.tables import read_batches, run, write_batch


def window_stats_watermark_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: DataFrame | None = None, trigger: dict | None = None
) -> DataFrame:
    """Per five-minute window, how many accepted transactions the global
    watermark of 10 seconds keeps though the per-partition rule drops them
    (``only_watermark``), how many only the rule keeps (``only_partition_rule``),
    and how many both keep or drop.

    ``only_watermark + both_keep`` is what ``window_stats_watermark`` counts, and
    ``only_partition_rule + both_keep`` what ``window_stats_five_min`` counts. What
    the watermark keeps depends on how records land in micro-batches; ``source``
    may be another stream of the same topic table, such as one with fewer files
    in each.
    """
    configure(spark)
    out = out_dir or work_dir(spark, "watermark-report")
    size = windows.FIVE_MINUTES_MS
    start = lateness.window_start(F.col("event_time"), size).alias("window_start")
    stream = within_watermark(source or topic.read_topic_stream(spark, tables_dir)).select(*topic.RECORD_ID, start)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/kept", batch_id)

    run(stream, handle, f"{out}/checkpoint", trigger)
    by_watermark = read_batches(spark, f"{out}/kept", "topic string, partition int, offset long, window_start timestamp")
    by_rule = lateness.mark_late(timing.accepted_transactions(spark, tables_dir), size, windows.GRACE_MS)

    # Only the few records that the rule drops are looked up among those that the
    # watermark keeps; the rest follows from the totals of each window.
    late = by_rule.where(~F.col("kept")).select(*topic.RECORD_ID)
    found = by_watermark.join(late, topic.RECORD_ID).groupBy("window_start").agg(F.count("*").alias("only_watermark"))
    watermark = by_watermark.groupBy("window_start").agg(F.count("*").alias("by_watermark"))
    rule = by_rule.groupBy("window_start").agg(F.count_if("kept").alias("by_rule"), F.count_if(~F.col("kept")).alias("late"))
    counts = rule.join(watermark, "window_start", "left").join(found, "window_start", "left").na.fill(0)
    both = F.col("by_watermark") - F.col("only_watermark")
    return counts.select(
        "window_start", F.timestamp_millis(F.unix_millis("window_start") + F.lit(size)).alias("window_end"), "only_watermark",
        (F.col("by_rule") - both).alias("only_partition_rule"), both.alias("both_keep"),
        (F.col("late") - F.col("only_watermark")).alias("both_drop"),
    )
