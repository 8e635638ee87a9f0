"""Lookup jobs: reading the status CSV, its snapshot, and enrichment of
transactions and window statistics by merchant-division Id."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, work_dir
from txnflow.operators import lateness, lookup, sinks, validate, windows
from txnflow.plans import timing
from txnflow.sources import lookup as lookup_source
from txnflow.sources import topic

ID = ["topic", "partition", "offset"]


def _lookup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return lookup_source.lookup_rows(lookup_source.read_lookup_lines(spark, tables_dir))


def lookup_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The status CSV as all-text rows in file order. Lines without exactly three
    fields are set aside (see ``sinks.read_rejects``)."""
    configure(spark)
    judged = lookup_source.judged_rows(lookup_source.read_lookup_lines(spark, tables_dir))
    return sinks.write_judged(judged, out_dir or work_dir(spark, "lookup-rows")).drop("text")


def lookup_snapshot(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The de-duplicated lookup, one row per Id, written as a table."""
    return lookup.write_snapshot(spark, _lookup_rows(spark, tables_dir), path).select(*lookup.SNAPSHOT_COLUMNS)


def fixed_snapshot(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """The lookup snapshot of a query's first start, which later starts reuse."""
    try:
        return spark.read.parquet(path).select(*lookup.SNAPSHOT_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return lookup_snapshot(spark, tables_dir, path)


def merchant_div_id() -> F.Column:
    """Id of a transaction: MERCHANT_NO text directly followed by DIV text."""
    return F.concat(F.col("MERCHANT_NO"), F.col("DIV"))


def accepted_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions (narrow) with their Id. Records are judged before
    copies are removed, so that no values are shuffled."""
    columns = [*ID, "MERCHANT_NO", "DIV", "measure", "event_time"]
    judged = validate.transactions(topic.read_topic(spark, tables_dir), columns=[*columns, "valid"])
    accepted = judged.filter(F.col("valid")).select(*columns).distinct()
    return accepted.select(*ID, merchant_div_id().alias("Id"), "measure", "event_time")


def lookup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each Id seen in accepted transactions, its first lookup row or NULLs."""
    dim = lookup_snapshot(spark, tables_dir)
    probes = accepted_with_ids(spark, tables_dir).select("Id").distinct()
    return lookup.enrich(probes, dim).select("Id", "Status", "Description")


def lookup_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and Description attached to every accepted transaction."""
    dim = lookup_snapshot(spark, tables_dir)
    enriched = lookup.enrich(accepted_with_ids(spark, tables_dir), dim)
    return enriched.select(*ID, "Id", "Status", "Description")


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of accepted transactions with no lookup row: how often, since when."""
    dim = lookup_snapshot(spark, tables_dir)
    narrow = accepted_with_ids(spark, tables_dir).select("Id", "event_time")
    misses = lookup.enrich(narrow, dim).filter(~F.col("matched"))
    return misses.groupBy("Id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def window_stats_enriched(
    spark: SparkSession, tables_dir: str, bucket_offsets: int = lateness.DEFAULT_BUCKET_OFFSETS
) -> DataFrame:
    """Five-minute window statistics with the merchant-division status attached."""
    stats = timing.window_stats_five_min(spark, tables_dir, bucket_offsets)
    dim = lookup_snapshot(spark, tables_dir)
    with_id = stats.withColumn("Id", merchant_div_id())
    return lookup.enrich(with_id, dim).select(*windows.STATS_COLUMNS, "Id", "Status", "Description")


def status_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and mean response time per five-minute window and status."""
    dim = lookup_snapshot(spark, tables_dir)
    narrow = accepted_with_ids(spark, tables_dir).select("Id", "event_time", "measure")
    enriched = lookup.enrich(narrow, dim)
    windowed = enriched.withColumn(
        "window_start", lateness.window_start(F.col("event_time"), windows.FIVE_MINUTES_MS)
    )
    return windowed.groupBy("window_start", "Status").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("measure") / F.count(F.lit(1))).alias("avg"),
    )
