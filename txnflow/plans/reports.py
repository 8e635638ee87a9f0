"""Reports on response times, corrections of published statistics, and the
topic without producer retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow import configure, materialize
from txnflow.operators import lateness, windows
from txnflow.plans import timing
from txnflow.sources import topic

HOUR_SECONDS = 3600
LEVEL_FIELDS = ["COUNTRY", "MERCHANT_NO", "DIV"]
PERCENTS = (50, 95, 99)


def window_corrections(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Five-minute statistics that lost late records: for each such key and
    window the published figures (``window_stats_five_min``) and the complete
    ones (``window_stats_all_rows``). A window that was never published has a
    published count of 0 and no other published figures."""
    accepted = timing.accepted_transactions(spark, tables_dir, bucket_offsets=bucket_offsets)
    marked = lateness.mark_late(accepted, windows.FIVE_MINUTES_MS, windows.GRACE_MS)
    in_time = F.when(F.col("kept"), F.col("measure"))
    stats = windows.aggregate_windows(
        marked, windows.FIVE_MINUTES_MS,
        more={"published_count": F.count(in_time), "__kept_max": F.max(in_time), "__kept_sum": F.sum(in_time)},
    )
    published_max = F.when(F.col("published_count") > 0, F.greatest(F.lit(0.0), F.col("__kept_max")))
    published_avg = F.when(F.col("published_count") > 0, F.col("__kept_sum") / F.col("published_count"))
    return stats.filter("count > published_count").select(
        "key", "window_start", "MERCHANT_NO", "DIV", "COUNTRY", "published_count",
        published_max.alias("published_max"), published_avg.alias("published_avg"), "count", "max", "avg",
    )


def response_time_trend(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Each key's five-minute mean response time beside the mean over all
    records of its preceding hour. Windows whose mean is NaN are left out of
    the hour."""
    stats = timing.window_stats_five_min(spark, tables_dir, bucket_offsets)
    hour = Window.partitionBy("key").orderBy(F.unix_seconds("window_start")).rangeBetween(-HOUR_SECONDS, -1)
    usable = ~F.isnan("avg")
    hour_count = F.coalesce(F.sum(F.when(usable, F.col("count"))).over(hour), F.lit(0))
    hour_sum = F.sum(F.when(usable, F.col("avg") * F.col("count"))).over(hour)
    with_hour = stats.select("key", "window_start", "count", "avg", hour_count.alias("hour_count"), hour_sum.alias("__sum"))
    hour_avg = F.when(F.col("hour_count") > 0, F.col("__sum") / F.col("hour_count"))
    return with_hour.withColumn("hour_avg", hour_avg).drop("__sum")


def daily_report(
    accepted: DataFrame, where: Column | None = None, more: dict[str, Column] | None = None, percents: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Transactions, mean and percentiles of ``measure`` per UTC day (level 0),
    then also per COUNTRY (1), MERCHANT_NO (2) and DIV (3).

    ``where`` selects other records, and ``more`` names further aggregates over
    the distinct values ``measure`` of a group and how often each occurs,
    ``n``. A percentile is the smallest measure that at least so many percent
    of the group's measures don't exceed; NaN ranks above every number.

    Equal measures are counted before anything is ordered, and a group's values
    are ordered in ranges of about a thousandth of their size, so that no task
    holds a whole day.
    """
    rows = accepted if where is None else accepted.filter(where)
    finest = rows.groupBy(F.to_date("event_time").alias("day"), *LEVEL_FIELDS, "measure").agg(F.count(F.lit(1)).alias("n"))
    # Fields beyond a level are empty until the end: joins don't match NULLs.
    levels = F.array(*[
        F.struct(F.lit(k).alias("level"), *[(F.col(c) if i < k else F.lit("")).alias(c) for i, c in enumerate(LEVEL_FIELDS)])
        for k in range(len(LEVEL_FIELDS) + 1)
    ])
    group = ["day", "level", *LEVEL_FIELDS]
    values = finest.select("day", F.explode(levels).alias("l"), "measure", "n").select("day", "l.*", "measure", "n")
    values = values.groupBy(*group, "measure").agg(F.sum("n").alias("n"))
    size = F.signum("measure") * F.log1p(F.abs("measure"))
    values = materialize(values.withColumn("range", F.round(size, 3)), "measures")

    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*group, "range").agg(F.sum("n").alias("__in_range"))
    before = ranges.select(
        *group, "range", F.coalesce(F.sum("__in_range").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__in_range").over(Window.partitionBy(*group)).alias("__total"),
    )
    within = Window.partitionBy(*group, "range").orderBy("measure").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.withColumn("__within", F.sum("n").over(within)).join(before, [*group, "range"])
    reached = (F.col("__before") + F.col("__within")) * 100
    found = ranked.groupBy(*group).agg(
        F.sum("n").alias("transactions"),
        (F.sum(F.col("measure") * F.col("n")) / F.sum("n")).alias("avg"),
        *[F.min(F.when(reached >= F.col("__total") * p, F.col("measure"))).alias(f"p{p}") for p in percents],
        *[column.alias(name) for name, column in (more or {}).items()],
    )
    fields = [F.when(F.col("level") > i, F.col(c)).alias(c) for i, c in enumerate(LEVEL_FIELDS)]
    return found.select("day", "level", *fields, *[c for c in found.columns if c not in group])


def response_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report over all accepted transactions."""
    return daily_report(timing.accepted_transactions(spark, tables_dir))


def remove_retries(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """The topic without records whose key and value equal those of the record
    before them in their partition; of a run of equal neighbours the first
    stays. NULL equals NULL.

    Neighbours are compared within buckets of offsets; the first record of a
    bucket is compared with the last one of the bucket before.
    """
    configure(spark)
    records = lateness.co_partition_by_bucket(topic.read_topic(spark, tables_dir), bucket_offsets)
    # The key's length keeps key and value apart.
    content = F.concat(
        F.coalesce(F.length("key").cast("string"), F.lit("-")), F.when(F.col("value").isNull(), "-").otherwise(":"),
        F.coalesce("key", F.lit("")), F.coalesce("value", F.lit("")),
    )
    place = [*lateness.PARTITION_COLS, lateness.BUCKET]
    records = records.withColumn("__content", F.sha2(content, 256))
    last = records.groupBy(*place).agg(F.max(F.struct("offset", "__content"))["__content"].alias("__last"))
    by_bucket = Window.partitionBy(*lateness.PARTITION_COLS).orderBy(lateness.BUCKET)
    last = last.select(*place, F.lag("__last").over(by_bucket).alias("__bucket_before"))
    previous = F.lag("__content").over(Window.partitionBy(*place).orderBy("offset"))
    compared = records.withColumn("__previous", previous).join(last, place)
    retry = F.col("__content") == F.coalesce("__previous", "__bucket_before")
    return compared.filter(~F.coalesce(retry, F.lit(False))).select("topic", "partition", "offset", "key", "value", "timestamp")


__all__ = ["daily_report", "remove_retries", "response_time_report", "response_time_trend", "window_corrections"]
