"""One typed table of all transactions, whichever way they came in, and what
can be read off the topic as a whole: its fields, and transactions that took
unusually long."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, materialize, work_dir
from txnflow.functions import jsondoc
from txnflow.operators import validate
from txnflow.plans import replay, reports, timing
from txnflow.sources import topic

PLACE = ["source", "origin", "position"]
HISTORY_COLUMNS = [*PLACE, "MERCHANT_NO", "DIV", "COUNTRY", "event_time", "event_date", "response_time"]


def all_records(spark: SparkSession, tables_dir: str, arrays: DataFrame) -> DataFrame:
    """The records of the topic, of the waiting lines and of the JSON-array files
    (``replay.json_array_files``): (source, origin, position, value)."""
    origin = F.concat_ws("/", "topic", F.col("partition").cast("string"))
    records = topic.read_topic(spark, tables_dir).select(F.lit("topic"), origin, F.col("offset"), "value")
    text = replay.without_bom(replay.without_return(F.col("line")))
    lines = topic.read_table(spark, tables_dir, "feed_lines").select(F.lit("lines"), "file_path", "byte_offset", text)
    elements = replay.array_elements(arrays).select(F.lit("arrays"), "file_path", F.col("position").cast("long"), "value")
    return records.union(lines).union(elements).toDF(*PLACE, "value")


def run_transaction_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the accepted transactions of all three sources to
    ``<out>/transactions``, by event day, rejected records with their reason to
    ``<out>/quarantine``, and array files that don't parse to
    ``<out>/unreadable``. Returns the output folder.

    A busy day is written by several tasks, and a quiet one by few, so that every
    day can be read alone from files of a fair size.
    """
    configure(spark)
    out_dir = out_dir or work_dir(spark, "history")
    arrays = materialize(replay.json_array_files(spark, tables_dir), "array-files")
    columns = [*PLACE, "reason", "MERCHANT_NO", "DIV", "COUNTRY", "event_time", "measure"]
    judged = materialize(validate.transactions(all_records(spark, tables_dir, arrays), columns=columns).distinct(), "judged")
    # Given a number, Spark does not merge small ranges into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    accepted = judged.where("reason is null").withColumns({"event_date": F.to_date("event_time"), "response_time": F.col("measure")})
    by_day = accepted.repartitionByRange(tasks, "event_date", F.xxhash64("origin", "position")).select(*HISTORY_COLUMNS)
    by_day.write.mode("append").partitionBy("event_date").parquet(f"{out_dir}/transactions")
    judged.where("reason is not null").select(*PLACE, "reason").write.mode("append").parquet(f"{out_dir}/quarantine")
    arrays.where("reason is not null").select("file_path", "reason").write.mode("append").parquet(f"{out_dir}/unreadable")
    return out_dir


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted transactions of the topic, the waiting lines and the
    JSON-array files, as one table stored by event day."""
    return spark.read.parquet(f"{run_transaction_history(spark, tables_dir)}/transactions").select(*HISTORY_COLUMNS)


def _json_fields(value: str) -> dict[tuple[str, str], set[str | None]]:
    """The contents of every field of a JSON object, by dotted name and type."""
    found: dict[tuple[str, str], set[str | None]] = {}
    # Numbers keep their text; of repeated names the last counts.
    top = json.loads(value, parse_int=lambda text: (text,), parse_float=lambda text: (text,))
    open_objects = [("", top)]
    while open_objects:
        path, fields = open_objects.pop()
        for name, content in fields.items():
            kind, text = "null", None
            if isinstance(content, dict):
                kind = "object"
                open_objects.append((f"{path}{name}.", content))
            elif isinstance(content, tuple):
                kind, text = "number", content[0]
            elif isinstance(content, str):
                kind, text = "string", hashlib.sha256(content.encode("utf-8", "surrogatepass")).hexdigest()
            elif content is not None:
                kind = "array" if isinstance(content, list) else "boolean"
            found.setdefault((path + name, kind), set()).add(text)
    return found


def _field_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each field's contents in a batch, with the records that hold them; a
    record with two contents of one field counts with the first."""
    for batch in batches:
        uses: dict[tuple, list] = {}
        for value, time in zip(batch["value"].to_pylist(), batch["micros"].to_pylist()):
            for field, contents in _json_fields(value).items():
                for k, content in enumerate(contents):
                    use = uses.setdefault((*field, content), [0, time, time])
                    use[0] += k == 0
                    use[1:] = min(use[1], time), max(use[2], time)
        rows = [(*key, *use) for key, use in uses.items()]
        types = [pa.string()] * 3 + [pa.int64()] * 3
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["field", "type", "content", "records", "first", "last"])


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON field of the topic by type, nested ones by their dotted names:
    how many records hold it, how many distinct strings or numbers, and its
    first and last use."""
    configure(spark)
    objects = validate.with_document(topic.read_records(spark, tables_dir)).where("reason is null")
    objects = objects.select("value", F.unix_micros("timestamp").alias("micros"))
    uses = objects.mapInArrow(_field_uses, "field string, type string, content string, records long, first long, last long")
    contents = uses.groupBy("field", "type", "content").agg(F.sum("records").alias("records"), F.min("first").alias("first"), F.max("last").alias("last"))
    return contents.groupBy("field", "type").agg(
        F.sum("records").alias("records"), F.when(F.col("type").isin("string", "number"), F.count("content")).alias("distinct_values"),
        F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"),
    )


def slow_transactions(spark: SparkSession, tables_dir: str, percent: int = 95, least_transactions: int = 20) -> DataFrame:
    """Transactions that took longer than ``percent`` of their merchant's,
    division's and country's on the day before, if that day had enough of them."""
    accepted = timing.accepted_transactions(spark, tables_dir)
    report = reports.daily_report(accepted, percents=(percent,)).where((F.col("level") == 3) & (F.col("transactions") >= least_transactions))
    fields = ["MERCHANT_NO", "DIV", "COUNTRY"]
    usual = report.select(F.date_add("day", 1).alias("day"), *fields, F.col(f"p{percent}").alias("usual"), F.col("transactions").alias("usual_transactions"))
    timed = accepted.withColumn("day", F.to_date("event_time"))
    return timed.join(usual, ["day", *fields]).where("measure > usual").select(
        *topic.RECORD_ID, *fields, "event_time", F.col("measure").alias("response_time"), "usual", "usual_transactions"
    )


def run_repair_times(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Give transactions without a readable time a repaired one and publish them
    again in ``<out>/repaired``; those that can't be repaired go to
    ``<out>/quarantine``. Returns the output folder.

    A time followed by TEST, any number of times, is read without it; otherwise
    the record gets its partition's time so far.
    """
    out_dir = out_dir or work_dir(spark, "repair-times")
    times = timing.event_time_fallback(spark, tables_dir).where("fallback").select(*topic.RECORD_ID, F.col("event_time").alias("partition_time"))
    judged = validate.transactions(topic.read_topic(spark, tables_dir), columns=[*topic.RECORD_ID, "key", "value", "reason"])
    broken = judged.where(F.col("reason") == validate.BAD_TIME).drop("reason").distinct()
    docs = validate.with_document(broken)
    text = F.when(jsondoc.field_kind(F.col("doc"), validate.TIME) == "string", jsondoc.string_value(F.col("doc"), validate.TIME))
    docs = validate.timefmt.with_event_time(docs, F.regexp_replace(text, r"(TEST)+\z", ""), "own_time").join(times, topic.RECORD_ID, "left")
    repaired = materialize(docs.select(
        *topic.RECORD_ID, "key", "value", "doc", F.coalesce("own_time", "partition_time").alias("event_time"),
        F.when(F.col("own_time").isNotNull(), "suffix").otherwise("partition_time").alias("repair"),
    ), "repairs")
    new_value = jsondoc.compact_json(jsondoc.set_field(F.col("doc"), validate.TIME, jsondoc.string_variant(validate.timefmt.format_iso_millis(F.col("event_time")))))
    done = repaired.where("event_time is not null")
    done.select(
        F.lit(replay.INGEST_TOPIC).alias("out_topic"), *topic.RECORD_ID, "key", new_value.alias("value"), "event_time", "repair"
    ).write.mode("append").partitionBy("out_topic").parquet(f"{out_dir}/repaired")
    left = repaired.where("event_time is null").select(*topic.RECORD_ID, "key", "value", F.lit("no_time").alias("reason"))
    left.write.mode("append").parquet(f"{out_dir}/quarantine")
    return out_dir


def repair_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with a repaired time, as they are published again."""
    return spark.read.parquet(f"{run_repair_times(spark, tables_dir)}/repaired").drop("out_topic")
