"""Record-level jobs over the topic table.

Every function takes the Spark session and the folder holding the input
tables and returns a DataFrame. Landing copies of a record (equal topic,
partition and offset) count once; all else is per-record work with no
shuffle beyond the copy removal.

Jobs that can't use every record write the others with their reason, in the
same pass, to ``out_dir``; ``sinks.read_rejects`` reads them. By default that is
a fresh folder under the shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, work_dir
from txnflow.functions import jsondoc
from txnflow.operators import records as ops
from txnflow.operators import sinks, validate
from txnflow.sources import topic

ID = ["topic", "partition", "offset"]

# SQL (DuckDB dialect) stating the results of the jobs plain SQL can state,
# used to check them.
SOURCE_TEXT_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no FROM topic_records)
WHERE copy_no = 1
"""
FILTER_PREFIX_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value
FROM topic_records
WHERE starts_with(value, 'Message_')
"""
FAN_OUT_SQL = """
SELECT b.topic, r."partition" AS src_partition, r."offset" AS src_offset, r.key, r.value
FROM (SELECT DISTINCT key, value, topic, "partition", "offset" FROM topic_records) AS r,
     (VALUES ('branch-a'), ('branch-b')) AS b(topic)
"""
MISSING_FIELD = "missing_field"
PAYLOAD_FIELDS = ["MERCHANT_NO", "TRANSACTION_TIME", "DIV", "COUNTRY", "RESPONSE_TIME", "TRANASACTION_TIME"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return topic.read_records(spark, tables_dir)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with ``reason`` and ``doc`` from one JSON parse."""
    return validate.with_document(_records(spark, tables_dir))


def judged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's validity and first failing reason. Records are judged
    before copies are removed, so that no values are shuffled."""
    configure(spark)
    return validate.transactions(topic.read_topic(spark, tables_dir), columns=[*ID, "valid", "reason"]).distinct()


def _stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with ``reason`` and ``doc``, copies included. Jobs with narrow
    results remove the copies from those."""
    configure(spark)
    return validate.with_document(topic.read_topic(spark, tables_dir))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


def source_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as keyed text records, one row per record, as stored."""
    return _records(spark, tables_dir).select("key", "value", "topic", "partition", "offset", "timestamp")


def skip_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is not exactly one JSON object, with the reason."""
    return (
        _documents(spark, tables_dir)
        .filter(F.col("reason").isNotNull())
        .select(*ID, "key", "value", "reason")
    )


def source_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The transaction fields of every JSON-object record as text."""
    docs = jsondoc.with_field_json(_documents(spark, tables_dir), PAYLOAD_FIELDS)
    raw, doc = F.col("value"), F.col("doc")
    texts = [jsondoc.value_text(raw, doc, f, F.col(f"__json_{f}")).alias(f) for f in PAYLOAD_FIELDS]
    return sinks.write_judged(docs.select(*ID, "key", *texts, "reason"), _out(spark, out_dir, "source-json"))


def source_json_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level field of every JSON-object record, in order of first
    appearance, with its last value as compact JSON."""
    docs = _documents(spark, tables_dir).filter(F.col("reason").isNull())
    return docs.select(*ID, F.posexplode(F.map_entries("doc")).alias("pos", "entry")).select(
        *ID,
        F.col("entry.key").alias("field"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.to_json(F.col("entry.value")).alias("json"),
    )


def validate_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record with its validity and first failing reason. The accepted and
    the rejected ones are written apart."""
    out = _out(spark, out_dir, "validated")
    judged = judged_records(spark, tables_dir)
    accepted = sinks.write_judged(judged, out).withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(sinks.read_rejects(spark, out, judged.schema.toDDL()))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records counted per topic, partition and reason."""
    return judged_records(spark, tables_dir).filter(F.col("reason").isNotNull()).groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def measure_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RESPONSE_TIME read by the lenient numeric rule of the window statistics."""
    objects = _stored_documents(spark, tables_dir).filter(F.col("reason").isNull())
    measured = validate.with_measure(objects).select(*ID, "measure")
    return measured.filter(F.col("measure").isNotNull()).distinct()


def _timed(spark: SparkSession, tables_dir: str, strict_iso: bool = False) -> DataFrame:
    """Records with their event time, or the reason why they have none."""
    timed = validate.with_time_field(_stored_documents(spark, tables_dir), strict_iso=strict_iso)
    return timed.withColumn("reason", F.coalesce("reason", F.when(F.col("event_time").isNull(), F.lit(validate.BAD_TIME))))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time from TRANSACTION_TIME in any accepted form, in milliseconds."""
    return _timed(spark, tables_dir, strict_iso=False).filter(F.col("event_time").isNotNull()).select(*ID, "event_time").distinct()


def event_time_iso_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time only from zoned ISO-8601 TRANSACTION_TIME strings."""
    return _timed(spark, tables_dir, strict_iso=True).filter(F.col("event_time").isNotNull()).select(*ID, "event_time").distinct()


def normalize_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """TRANSACTION_TIME rewritten as ISO-8601 UTC milliseconds, other fields kept."""
    new_value = jsondoc.compact_json(ops.normalized_time_doc(F.col("doc"), F.col("event_time")))
    value = F.when(F.col("reason").isNull(), new_value).otherwise(F.col("value"))
    rows = _timed(spark, tables_dir).select(*ID, "key", value.alias("value"), "reason").distinct()
    return sinks.write_judged(rows, _out(spark, out_dir, "normalized"))


def rekey_composite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions re-keyed by MERCHANT_NO:DIV:COUNTRY, value unchanged."""
    keyed = validate.with_key_fields(_documents(spark, tables_dir))
    keyed = keyed.withColumn("reason", F.coalesce("reason", validate.key_reason(keyed)))
    key = F.when(F.col("reason").isNull(), F.col("composite_key")).otherwise(F.col("key"))
    return sinks.write_judged(keyed.select(*ID, key.alias("key"), "value", "reason"), _out(spark, out_dir, "rekeyed"))


def filter_prefix(spark: SparkSession, tables_dir: str, prefix: str = "Message_") -> DataFrame:
    """Text records whose value starts with ``prefix`` exactly."""
    return ops.filter_prefix(_records(spark, tables_dir), prefix).select(*ID, "key", "value")


def map_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL value upper-cased, key unchanged."""
    recs = _records(spark, tables_dir).filter(F.col("value").isNotNull())
    return ops.upper_values(recs).select(*ID, "key", "value")


def _suffixed(spark: SparkSession, tables_dir: str, field: str, suffix: str, times: int, out_dir: str) -> DataFrame:
    docs = _documents(spark, tables_dir)
    missing = F.when(~jsondoc.has_field(F.col("doc"), field), F.lit(MISSING_FIELD))
    edited = ops.suffix_field(docs, field, suffix, times=times, out_col="edited").withColumn("reason", F.coalesce("reason", missing))
    value = F.when(F.col("reason").isNull(), F.col("edited")).otherwise(F.col("value"))
    return sinks.write_judged(edited.select(*ID, "key", value.alias("value"), "reason"), out_dir)


def map_field_suffix(
    spark: SparkSession, tables_dir: str, field: str = "TRANSACTION_TIME", suffix: str = "TEST", out_dir: str | None = None
) -> DataFrame:
    """``field`` of each JSON transaction with ``suffix`` appended, in place."""
    return _suffixed(spark, tables_dir, field, suffix, 1, _out(spark, out_dir, "suffixed"))


def map_record(
    spark: SparkSession, tables_dir: str, field: str = "TRANSACTION_TIME", suffix: str = "TEST", out_dir: str | None = None
) -> DataFrame:
    """Key kept and the suffix edit applied on top of the first edit."""
    return _suffixed(spark, tables_dir, field, suffix, 2, _out(spark, out_dir, "suffixed-twice"))


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON-object record printed as compact JSON, null fields kept."""
    docs = _documents(spark, tables_dir).filter(F.col("reason").isNull())
    return docs.select(*ID, jsondoc.compact_json(F.col("doc")).alias("value"))


def fan_out(spark: SparkSession, tables_dir: str, topics: tuple[str, str] = ("branch-a", "branch-b")) -> DataFrame:
    """Every record sent unchanged down two branches in one pass."""
    fanned = ops.fan_out(_records(spark, tables_dir), topics)
    return fanned.select(
        F.col("out_topic").alias("topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "key",
        F.col("out_value").alias("value"),
    )
