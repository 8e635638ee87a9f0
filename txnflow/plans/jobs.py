"""End-to-end jobs: the timestamp-fix fan-out, the re-key job, the message
job, the enrichment job, and their sinks.

Jobs that write take an output folder (a fresh one under the shared
checkpoint folder by default), write their topics there, and return what a
reader of those topics sees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, materialize, work_dir
from txnflow.functions import jsondoc, timefmt
from txnflow.operators import lookup, sinks, validate
from txnflow.operators import records as ops
from txnflow.plans import lookups, timing
from txnflow.sources import topic

TIME = validate.TIME
TIMESTAMP_FIX_TOPICS = ("streams-test-2", "stream-out")
REKEY_TOPIC = "streams-test-2"
MESSAGE_TOPIC = "streams-test-2"
WINDOWED_TOPIC = "streams-test-3"
ENRICHED_TOPIC = "txn-enriched"
MISSING_TIME = ops.MISSING_TIME


# ---------------------------------------------------------------------------
# Timestamp-fix job: TRANSACTION_TIME suffixed once and twice, two topics.


def suffix_fanout_rows(records: DataFrame, field: str = TIME, suffix: str = "TEST") -> DataFrame:
    """Rows for both topics from parsed records (``reason``/``doc`` present).

    Both values come from one parse of each record: the first topic gets the
    field text followed by the suffix once, the second twice.
    """
    return fan_out_edited(suffix_twice(suffix_fanout_objects(records, field), field, suffix))


def suffix_fanout_objects(records: DataFrame, field: str = TIME) -> DataFrame:
    """The parsed records that the timestamp-fix job edits and writes."""
    return records.filter(F.col("reason").isNull() & jsondoc.holds(records, field))


def suffix_twice(objects: DataFrame, field: str = TIME, suffix: str = "TEST") -> DataFrame:
    """Add ``once`` and ``twice``, the values for the two topics."""
    once = ops.suffix_field(objects, field, suffix, times=1, out_col="once")
    return ops.suffix_field(once, field, suffix, times=2, out_col="twice")


def fan_out_edited(edited: DataFrame) -> DataFrame:
    """One row per topic for every record of ``suffix_twice``."""
    fanned = ops.fan_out(edited, TIMESTAMP_FIX_TOPICS, ("once", "twice"))
    return fanned.select(
        F.col("out_topic").alias("topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "key",
        F.col("out_value").alias("value"),
    )


def suffix_fanout_outcomes(records: DataFrame, field: str = TIME) -> DataFrame:
    """What the timestamp-fix job makes of every parsed record: ``reason`` and
    the source ``value`` of those it skips, ``once`` and ``twice`` of the others."""
    edited = suffix_twice(records.withColumn("reason", _suffix_reason(records, field)), field)
    written = F.col("reason").isNull()
    return edited.select(
        "topic", "partition", "offset", "key", "reason", F.when(~written, F.col("value")).alias("value"),
        F.when(written, F.col("once")).alias("once"), F.when(written, F.col("twice")).alias("twice"),
    )


def _suffix_reason(records: DataFrame, field: str) -> Column:
    return F.coalesce(F.col("reason"), F.when(~jsondoc.holds(records, field), F.lit(MISSING_TIME)))


def suffix_fanout_rejects(records: DataFrame, field: str = TIME, more: list[str] | None = None) -> DataFrame:
    """Records the timestamp-fix job skips, with the reason, and ``more`` of
    their columns."""
    return records.withColumn("reason", _suffix_reason(records, field)).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reason", *(more or [])
    )


def _parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return jsondoc.with_plain(topic.read_records(spark, tables_dir))


def suffix_fanout(
    spark: SparkSession, tables_dir: str, write_limit: int = sinks.RAISED_LIMIT_BYTES
) -> DataFrame:
    """The timestamp-fix job's output rows under a write limit.

    Evaluating the result stops with an error naming the first row over
    ``write_limit``. The topic's own 1 MiB limit is the default of the
    writing job (``run_suffix_fanout``), which therefore stops on the
    oversized records the data holds; this view of the rows, like the
    streaming query, defaults to the raised 4 MiB limit.
    """
    rows = suffix_fanout_rows(_parsed_records(spark, tables_dir))
    checked = sinks.fail_on_oversized(rows, write_limit, ["topic", "src_partition", "src_offset"])
    return checked.select("topic", "key", "value")


def sink_fail_fast(spark: SparkSession, tables_dir: str, write_limit: int = sinks.WRITE_LIMIT_BYTES) -> DataFrame:
    """Rows of the timestamp-fix job over the write limit, found before writing."""
    rows = sinks.with_size(suffix_fanout_rows(_parsed_records(spark, tables_dir)))
    return rows.filter(F.col("bytes") > write_limit).select("topic", "src_partition", "src_offset", "bytes")


def run_suffix_fanout(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, write_limit: int = sinks.WRITE_LIMIT_BYTES
) -> str:
    """Write both topics, stopping at the first oversized row; rejects go to
    ``<out>/quarantine``, written last, so that a stopped run leaves neither.
    Returns the output folder."""
    out_dir = out_dir or work_dir(spark, "suffix-fanout")
    parsed = materialize(_parsed_records(spark, tables_dir))
    rows = sinks.fail_on_oversized(suffix_fanout_rows(parsed), write_limit, ["topic", "src_partition", "src_offset"])
    sinks.write_topic(rows, f"{out_dir}/topics")
    suffix_fanout_rejects(parsed).write.mode("append").parquet(f"{out_dir}/quarantine")
    return out_dir


# ---------------------------------------------------------------------------
# Re-key job: MERCHANT_NO:DIV:COUNTRY keys, oversized rows set aside.


def _with_key_fields(records: DataFrame) -> DataFrame:
    """Parsed records with their key field texts, which they may have already."""
    return records if "composite_key" in records.columns else validate.with_key_fields(records)


def rekey_rows(records: DataFrame) -> DataFrame:
    """Judged rows of the re-key job: ``reason`` NULL for rows to write.
    ``src_topic`` and ``src_key`` are the source record's."""
    keyed = _with_key_fields(records)
    reason = F.coalesce(F.col("reason"), validate.key_reason(records))
    return keyed.withColumn("reason", reason).select(
        F.lit(REKEY_TOPIC).alias("topic"),
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("key").alias("src_key"),
        F.when(F.col("reason").isNull(), F.col("composite_key")).otherwise(F.col("key")).alias("key"),
        "value",
        "reason",
    )


def rekey_rejects(judged: DataFrame, write_limit: int = sinks.WRITE_LIMIT_BYTES) -> DataFrame:
    """Source records of ``rekey_rows`` that are not written, with the reason."""
    large = sinks.record_bytes(F.col("key"), F.col("value")) > write_limit
    reason = F.coalesce("reason", F.when(large, F.lit(sinks.TOO_LARGE)))
    return judged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"),
        F.col("src_key").alias("key"), "value", "reason",
    )


def rekey_split(spark: SparkSession, tables_dir: str, write_limit: int = sinks.WRITE_LIMIT_BYTES):
    """(rows to write, too-large rows, malformed and incomplete records)."""
    judged = rekey_rows(_parsed_records(spark, tables_dir))
    ok, too_large = sinks.split_oversized(judged.filter(F.col("reason").isNull()).drop("reason"), write_limit)
    return ok, too_large, judged.filter(F.col("reason").isNotNull())


def rekey_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, refuse: Column | None = None) -> DataFrame:
    """The re-key job's output rows. Malformed, incomplete and oversized records
    are set aside in the same pass (see ``sinks.read_rejects``).

    ``refuse`` is a further check of the rows to write, over ``topic``, ``key`` and
    ``value``: the reason to set a row aside, or NULL to write it."""
    judged = rekey_rows(_parsed_records(spark, tables_dir))
    large = sinks.record_bytes(F.col("key"), F.col("value")) > sinks.WRITE_LIMIT_BYTES
    checks = [F.when(large, F.lit(sinks.TOO_LARGE))] + ([] if refuse is None else [refuse])
    judged = judged.withColumn("reason", F.coalesce("reason", *checks))
    return sinks.write_judged(judged, out_dir or work_dir(spark, "rekeyed")).select("topic", "key", "value")


def sink_skip_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the re-key job too large for the topic, with their size."""
    _, too_large, _ = rekey_split(spark, tables_dir)
    return too_large.select("topic", "src_partition", "src_offset", "key", "value", "bytes", "reason")


def run_rekey_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the re-keyed topic; invalid and oversized rows go to
    ``<out>/quarantine`` with reason, topic and value, and the job goes on."""
    out_dir = out_dir or work_dir(spark, "rekey")
    judged = materialize(rekey_rows(_parsed_records(spark, tables_dir)))
    ok, too_large = sinks.split_oversized(judged.filter(F.col("reason").isNull()).drop("reason"))
    rejects = judged.filter(F.col("reason").isNotNull()).unionByName(too_large.drop("bytes"))
    rejects.write.mode("append").parquet(f"{out_dir}/quarantine")
    sinks.write_topic(ok, f"{out_dir}/topics")
    return out_dir


def rekey_partition_assign(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Output partition and row count of each composite key under the default
    producer partitioner, to see skew after re-keying."""
    counts = rekey_transactions(spark, tables_dir).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    return sinks.with_default_partition(counts, partitions).select("key", "partition", "rows")


# ---------------------------------------------------------------------------
# Message job: Message_ records upper-cased, traced and written on.


def message_rows(records: DataFrame, prefix: str = "Message_") -> DataFrame:
    kept = ops.upper_values(ops.filter_prefix(records, prefix))
    return kept.select(F.lit(MESSAGE_TOPIC).alias("topic"), "key", "value")


def message_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message job: writes its topic and a trace line per record, and
    returns the records as written."""
    configure(spark)
    out_dir = work_dir(spark, "message-upper")
    rows = materialize(message_rows(topic.read_records(spark, tables_dir)))
    sinks.write_topic(rows, f"{out_dir}/topics")
    sinks.write_text_lines(rows.select(ops.trace_line(F.col("key"), F.col("value")).alias("line")), "line", f"{out_dir}/trace")
    return sinks.read_topic_folder(spark, f"{out_dir}/topics")


def peek_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace lines of the message job, read back from its text sink."""
    configure(spark)
    out_dir = work_dir(spark, "peek-trace")
    rows = message_rows(topic.read_records(spark, tables_dir))
    sinks.write_text_lines(rows.select(ops.trace_line(F.col("key"), F.col("value")).alias("line")), "line", out_dir)
    return sinks.read_text_lines(spark, out_dir)


# ---------------------------------------------------------------------------
# Enrichment job: normalized time plus Status and Description.

ENRICH_MISSING = [(validate.MERCHANT, validate.MISSING_MERCHANT), (validate.DIV, validate.MISSING_DIV)]


def judge_enrichment(records: DataFrame) -> DataFrame:
    """Parsed records with what the enrichment job needs; ``reason`` is NULL
    for those that it writes."""
    reason = F.col("reason")
    for field, why in ENRICH_MISSING:
        reason = F.coalesce(reason, F.when(~jsondoc.holds(records, field), F.lit(why)))
    keyed = _with_key_fields(records)
    if "event_time" not in keyed.columns:
        keyed = validate.with_time_field(keyed)
    reason = F.coalesce(reason, F.when(F.col("event_time").isNull(), F.lit(validate.BAD_TIME)))
    return jsondoc.fence(keyed.withColumn("reason", reason))


def enrichment_outcomes(judged: DataFrame, dim: DataFrame) -> DataFrame:
    """What the enrichment job makes of every record of ``judge_enrichment``:
    source place, key, value and ``reason``. Accepted records have their new
    value, the others the one they came with."""
    enriched = lookup.enrich(judged.withColumn("Id", lookups.merchant_div_id()), dim)
    texts = {TIME: timefmt.format_iso_millis(F.col("event_time")), "Status": F.col("Status"), "Description": F.col("Description")}
    edited = jsondoc.set_fields(enriched, texts)
    value = F.when(F.col("reason").isNull(), jsondoc.printed(edited)).otherwise(F.col("value"))
    return edited.select("topic", "partition", "offset", "key", value.alias("value"), "reason")


def enrichment_rows(outcomes: DataFrame) -> DataFrame:
    """Output rows of the enrichment job from ``enrichment_outcomes``."""
    return outcomes.filter(F.col("reason").isNull()).select(F.lit(ENRICHED_TOPIC).alias("topic"), "key", "value", "partition", "offset")


def enrichment_rejects(judged: DataFrame) -> DataFrame:
    """Records that the enrichment job sets aside, with the reason."""
    return judged.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "key", "value", "reason")


def run_enrich_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the enriched topic to ``<out>/topics`` and rejected records with
    their reason to ``<out>/quarantine``. Returns the output folder."""
    out_dir = out_dir or work_dir(spark, "enrich")
    judged = judge_enrichment(_parsed_records(spark, tables_dir))
    outcomes = materialize(enrichment_outcomes(judged, lookups.lookup_snapshot(spark, tables_dir)), "enriched")
    sinks.write_topic(enrichment_rows(outcomes), f"{out_dir}/topics")
    enrichment_rejects(outcomes).write.mode("append").parquet(f"{out_dir}/quarantine")
    return out_dir


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with ISO-8601 UTC times and lookup Status and Description,
    as the enrichment job writes them."""
    return sinks.read_topic_folder(spark, f"{run_enrich_transactions(spark, tables_dir)}/topics")


# ---------------------------------------------------------------------------
# Dead letters of the three jobs.


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source record that the timestamp-fix, re-key or enrichment job
    sets aside, with job and reason, written as one table.

    Raises an error if for any job the records written and those set aside
    don't add up to the input.
    """
    # Key fields and times are read once for all jobs and checks.
    parsed = validate.with_time_field(validate.with_key_fields(_parsed_records(spark, tables_dir)))
    parsed = materialize(parsed.drop("timestamp"))
    rekeyed, enriched = rekey_rows(parsed), judge_enrichment(parsed)
    written = {
        "suffix_fanout": suffix_fanout_objects(parsed),
        "rekey_transactions": sinks.split_oversized(rekeyed.filter(F.col("reason").isNull()))[0],
        "enrich_transactions": enriched.filter(F.col("reason").isNull()),
    }
    rejects = {
        "suffix_fanout": suffix_fanout_rejects(parsed),
        "rekey_transactions": rekey_rejects(rekeyed),
        "enrich_transactions": enrichment_rejects(enriched),
    }
    letters = reduce(DataFrame.unionByName, [df.withColumn("job", F.lit(job)) for job, df in rejects.items()])
    letters = materialize(letters.select("job", "topic", "partition", "offset", "key", "value", "reason"), "dead-letters")
    total = parsed.count()
    set_aside = {r["job"]: r["count"] for r in letters.groupBy("job").count().collect()}
    for job, rows in written.items():
        if (found := rows.count() + set_aside.get(job, 0)) != total:
            raise RuntimeError(f"{job} wrote or set aside {found} of {total} records")
    return letters


# ---------------------------------------------------------------------------
# Windowed sink.


def windowed_records(stats: DataFrame) -> DataFrame:
    """Window statistics encoded for the windowed topic; without a count, a
    record has no value, which withdraws earlier ones of its key."""
    value = F.when(
        F.col("count").isNotNull(), F.to_json(F.struct("MERCHANT_NO", "DIV", "COUNTRY", F.col("count"), F.col("max"), F.col("avg")))
    )
    return stats.select(
        "key", "window_start", sinks.windowed_key(F.col("key"), F.col("window_start")).alias("key_bytes"),
        value.alias("value"),
    )


def sink_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute statistics written to the windowed topic and read back."""
    out_dir = work_dir(spark, "windowed")
    records = windowed_records(timing.window_stats_five_min(spark, tables_dir))
    records.withColumn("topic", F.lit(WINDOWED_TOPIC)).write.partitionBy("topic").parquet(out_dir)
    return spark.read.parquet(out_dir).select("key", "window_start", "key_bytes", "value")


__all__ = [
    "dead_letters",
    "enrich_transactions",
    "message_upper",
    "peek_trace",
    "rekey_partition_assign",
    "rekey_transactions",
    "run_enrich_transactions",
    "run_rekey_transactions",
    "run_suffix_fanout",
    "sink_fail_fast",
    "sink_skip_rejected",
    "sink_windowed",
    "suffix_fanout",
]
