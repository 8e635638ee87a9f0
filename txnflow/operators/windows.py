"""Tumbling event-time window statistics.

Per key and epoch-aligned window: the number of records, the greatest of 0
and their measures, and the mean measure (sum over count). All three are
mergeable, so Spark aggregates partially before the shuffle and a hot key
costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators import lateness

MINUTE_MS = 60_000
FIVE_MINUTES_MS = 5 * MINUTE_MS
GRACE_MS = 10_000

STATS_COLUMNS = [
    "key", "window_start", "window_end", "MERCHANT_NO", "DIV", "COUNTRY", "count", "max", "avg",
]


def aggregate_windows(
    kept: DataFrame,
    size_ms: int,
    key_col: str = "composite_key",
    window_col: str = "window_start",
    attrs: str = "parts",
    more: dict[str, Column] | None = None,
) -> DataFrame:
    """Statistics per ``key_col`` and window over rows that already carry
    ``window_col``, ``measure`` and the key field texts.

    ``attrs="parts"`` takes MERCHANT_NO, DIV and COUNTRY as the parts of the
    composite key; ``attrs="latest"`` takes them from the record with the
    highest (partition, offset), as a changelog fold over arrival would.
    ``more`` names further aggregates, which become columns of the result.
    """
    added = [column.alias(name) for name, column in (more or {}).items()]
    if attrs == "latest":
        carried = F.max_by(F.struct("MERCHANT_NO", "DIV", "COUNTRY"), F.struct("partition", "offset"))
        stats = kept.groupBy(F.col(key_col).alias("key"), F.col(window_col).alias("window_start")).agg(
            F.count(F.lit(1)).alias("count"),
            F.max("measure").alias("__max"),
            F.sum("measure").alias("__sum"),
            carried.alias("__attrs"),
            *added,
        )
        merchant, div, country = (F.col(f"__attrs.{c}") for c in ("MERCHANT_NO", "DIV", "COUNTRY"))
    else:
        # The key is MERCHANT_NO:DIV:COUNTRY, so the lengths of the first two
        # parts locate all three inside it. Packing both lengths into one
        # number keeps every aggregate fixed-width, so Spark hash-aggregates
        # instead of sorting, and the lengths come from one record.
        lengths = F.length("MERCHANT_NO").cast("long") * F.lit(1 << 32) + F.length("DIV").cast("long")
        stats = kept.groupBy(F.col(key_col).alias("key"), F.col(window_col).alias("window_start")).agg(
            F.count(F.lit(1)).alias("count"),
            F.max("measure").alias("__max"),
            F.sum("measure").alias("__sum"),
            F.min(lengths).alias("__lengths"),
            *added,
        )
        merchant_len = F.shiftright(F.col("__lengths"), 32).cast("int")
        div_len = F.col("__lengths").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        merchant = F.substring(F.col("key"), F.lit(1), merchant_len)
        div = F.substring(F.col("key"), merchant_len + 2, div_len)
        country = F.substring(F.col("key"), merchant_len + div_len + 3, F.length("key"))
    return stats.select(
        "key",
        "window_start",
        F.timestamp_millis(F.unix_millis("window_start") + F.lit(size_ms)).alias("window_end"),
        merchant.alias("MERCHANT_NO"),
        div.alias("DIV"),
        country.alias("COUNTRY"),
        "count",
        F.greatest(F.lit(0.0), F.col("__max")).alias("max"),
        (F.col("__sum") / F.col("count")).alias("avg"),
        *(more or {}),
    )


def window_stats(
    accepted: DataFrame,
    size_ms: int,
    grace_ms: int | None,
    key_col: str = "composite_key",
    time_col: str = "event_time",
    attrs: str = "parts",
    where: Column | None = None,
    more: dict[str, Column] | None = None,
) -> DataFrame:
    """Window statistics over accepted records.

    ``where`` selects the records to count; those left out still move the stream
    time. ``more`` names further aggregates (see ``aggregate_windows``).

    With ``grace_ms`` set, records are first marked by the per-partition
    late rule and only kept ones count; with None every record counts.
    ``accepted`` must carry ``offset_bucket`` when a grace is given.
    """
    if grace_ms is None:
        kept = accepted.withColumn("window_start", lateness.window_start(F.col(time_col), size_ms))
    else:
        kept = lateness.mark_late(accepted, size_ms, grace_ms, time_col=time_col).filter("kept")
    if where is not None:
        kept = kept.filter(where)
    return aggregate_windows(kept, size_ms, key_col=key_col, attrs=attrs, more=more)


# Arrival-time slice for running statistics; one slice of one key and window
# is the most a task orders at once.
ARRIVAL_SLICE_MS = 1000


def running_stats(
    kept: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    time_col: str = "timestamp",
    slice_ms: int = ARRIVAL_SLICE_MS,
) -> DataFrame:
    """Add the running ``__count``, ``__max`` and ``__sum`` of ``measure`` per
    group, in ``order_cols`` order (which must start with ``time_col``).

    Rows are cut into arrival slices of ``slice_ms``: totals of earlier slices
    come from a small per-slice table, and only the rows of one slice are
    ordered together, so a hot key spreads over many tasks.
    """
    slice_col = "__slice"
    sliced = kept.withColumn(slice_col, F.floor(F.unix_millis(time_col) / F.lit(slice_ms)).cast("long"))
    per_slice = sliced.groupBy(*group_cols, slice_col).agg(
        F.count(F.lit(1)).alias("__slice_count"),
        F.max("measure").alias("__slice_max"),
        F.sum("measure").alias("__slice_sum"),
    )
    earlier = Window.partitionBy(*group_cols).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_slice.select(
        *group_cols,
        slice_col,
        F.sum("__slice_count").over(earlier).alias("__count_before"),
        F.max("__slice_max").over(earlier).alias("__max_before"),
        F.sum("__slice_sum").over(earlier).alias("__sum_before"),
    )
    within = (
        Window.partitionBy(*group_cols, slice_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = sliced.join(prefix, group_cols + [slice_col], "left")
    return joined.select(
        *[c for c in sliced.columns if c != slice_col],
        (F.coalesce("__count_before", F.lit(0)) + F.count(F.lit(1)).over(within)).alias("__count"),
        F.greatest("__max_before", F.max("measure").over(within)).alias("__max"),
        (F.coalesce("__sum_before", F.lit(0.0)) + F.sum("measure").over(within)).alias("__sum"),
    )
