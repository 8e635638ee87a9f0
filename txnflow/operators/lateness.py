"""Per-partition stream time and the grace rule for late records.

The stream time of a record is the highest event time seen so far in its
topic partition, in offset order. A window-based job drops a record exactly
when ``window_start + size + grace <= stream_time``.

A running maximum over a whole topic partition would put the partition in a
single task. Instead, offsets are cut into fixed-size buckets: the maximum
of each earlier bucket is prefixed over a small per-bucket table (itself in
blocks of buckets) and joined back, and the running maximum inside a bucket
is a window over that bucket only. Each task then holds at most one bucket,
whatever the partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.sources.topic import RECORD_ID

PARTITION_COLS = ["topic", "partition"]
BUCKET = "offset_bucket"
# Offsets per bucket; one bucket is the most a task sorts at once.
DEFAULT_BUCKET_OFFSETS = 1 << 16
# Buckets per block in the prefix over buckets.
BUCKETS_PER_BLOCK = 4096


def with_offset_bucket(records: DataFrame, bucket_offsets: int = DEFAULT_BUCKET_OFFSETS) -> DataFrame:
    return records.withColumn(BUCKET, F.floor(F.col("offset") / F.lit(bucket_offsets)).cast("long"))


def co_partition_by_bucket(records: DataFrame, bucket_offsets: int = DEFAULT_BUCKET_OFFSETS) -> DataFrame:
    """Hash-partition records by (topic, partition, bucket) and drop copies.

    Every later step (copy removal, the in-bucket window, the per-bucket
    maximum and the join back) is clustered by these columns, so this is the
    only shuffle of the records. Jobs that don't need the values leave them out
    before.
    """
    bucketed = with_offset_bucket(records, bucket_offsets)
    clustered = bucketed.repartition(*[F.col(c) for c in PARTITION_COLS], F.col(BUCKET))
    return clustered.distinct()


def with_stream_time(
    df: DataFrame,
    time_col: str = "event_time",
    out_col: str = "stream_time",
    inclusive: bool = True,
    counts: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add the highest ``time_col`` among rows of the same topic partition at
    lower offsets (and the row itself when ``inclusive``).

    ``counts`` selects which rows raise the stream time (default: rows with a
    non-NULL time). ``df`` must carry ``offset_bucket`` and have unique
    record ids. When it lacks some buckets, ``earlier`` holds what
    ``earlier_bucket_max`` gives for all.
    """
    raising = F.col(time_col) if counts is None else F.when(counts, F.col(time_col))
    millis = F.unix_millis(raising)
    df = df.withColumn("__t", millis)
    prefix = earlier
    if prefix is None:
        prefix = earlier_bucket_max(df.groupBy(*PARTITION_COLS, BUCKET).agg(F.max("__t").alias("__bucket_max")))
    upper = 0 if inclusive else -1
    in_bucket = (
        Window.partitionBy(*PARTITION_COLS, BUCKET).orderBy("offset").rowsBetween(Window.unboundedPreceding, upper)
    )
    joined = df.join(prefix, PARTITION_COLS + [BUCKET], "left")
    stream_ms = F.greatest(F.col("__before_bucket"), F.max("__t").over(in_bucket))
    return joined.withColumn(out_col, F.timestamp_millis(stream_ms)).drop("__t", "__before_bucket")


def earlier_bucket_max(per_bucket: DataFrame) -> DataFrame:
    """For each (topic, partition, bucket), the maximum over all earlier
    buckets of that partition (``__before_bucket``).

    A prefix in two levels, so that no task orders more than
    ``BUCKETS_PER_BLOCK`` rows however many buckets a partition has: the
    maxima of earlier blocks of buckets, then of earlier buckets in the same
    block.
    """
    blocks = per_bucket.withColumn("__block", F.floor(F.col(BUCKET) / F.lit(BUCKETS_PER_BLOCK)).cast("long"))
    earlier_blocks = Window.partitionBy(*PARTITION_COLS).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = (
        blocks.groupBy(*PARTITION_COLS, "__block")
        .agg(F.max("__bucket_max").alias("__block_max"))
        .select(*PARTITION_COLS, "__block", F.max("__block_max").over(earlier_blocks).alias("__before_block"))
    )
    earlier_in_block = (
        Window.partitionBy(*PARTITION_COLS, "__block").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_prefix = blocks.select(
        *PARTITION_COLS, BUCKET, "__block", F.max("__bucket_max").over(earlier_in_block).alias("__before_in_block")
    )
    return bucket_prefix.join(block_prefix, PARTITION_COLS + ["__block"], "left").select(
        *PARTITION_COLS, BUCKET, F.greatest("__before_block", "__before_in_block").alias("__before_bucket")
    )


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of length ``size_ms`` holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(F.floor(ms / F.lit(size_ms)).cast("long") * F.lit(size_ms))


def is_kept(window_start_col: Column, stream_time_col: Column, size_ms: int, grace_ms: int) -> Column:
    """False exactly when the window closed (end plus grace) at or before stream time."""
    close_ms = F.unix_millis(window_start_col) + F.lit(size_ms + grace_ms)
    return ~(close_ms <= F.unix_millis(stream_time_col))


def mark_late(
    accepted: DataFrame,
    size_ms: int,
    grace_ms: int,
    time_col: str = "event_time",
) -> DataFrame:
    """Add ``window_start``, ``stream_time`` and ``kept`` to accepted records."""
    df = with_stream_time(accepted, time_col=time_col)
    df = df.withColumn("window_start", window_start(F.col(time_col), size_ms))
    return df.withColumn("kept", is_kept(F.col("window_start"), F.col("stream_time"), size_ms, grace_ms))


__all__ = [
    "BUCKET",
    "DEFAULT_BUCKET_OFFSETS",
    "RECORD_ID",
    "co_partition_by_bucket",
    "earlier_bucket_max",
    "is_kept",
    "mark_late",
    "window_start",
    "with_offset_bucket",
    "with_stream_time",
]
