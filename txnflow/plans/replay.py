"""Replay of waiting transaction files into the topic, and the jobs that
run on the replayed records.

Lines are numbered per file in byte-offset order; files are small (at most
a few hundred lines), so numbering is a window over one file at a time and
the number of files, not their size, grows with the data.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, materialize, work_dir
from txnflow.functions import jsondoc
from txnflow.operators import lateness, sinks, validate, windows
from txnflow.operators.order import with_sums_before
from txnflow.plans import jobs
from txnflow.sources.topic import read_table

INGEST_TOPIC = "streams-test-1"
# The run-wide producer stamp used when none is given.
DEFAULT_STAMP = "2024-06-05 08:00:00.000"
STAMP_FIELD = validate.STAMP
NOT_ARRAY = "not_array"

# SQL (DuckDB dialect) stating the result of ingest_lines, used to check it.
INGEST_LINES_SQL = """
SELECT file_path, 'streams-test-1' AS topic,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS VARCHAR) AS key,
       regexp_replace(line, '\r$', '') AS value
FROM (SELECT DISTINCT file_path, byte_offset, line FROM feed_lines)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "feed_lines").dropDuplicates(["file_path", "byte_offset"])


# Bytes per slice of a file when numbering its lines; one slice is the most
# a task orders at once, however large a single file grows.
LINE_SLICE_BYTES = 1 << 26


def numbered_lines(lines: DataFrame, slice_bytes: int = LINE_SLICE_BYTES) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file in byte
    order, and ``text``, the line without one trailing carriage return."""
    sliced = lines.withColumn("__slice", F.floor(F.col("byte_offset") / F.lit(slice_bytes)).cast("long"))
    counted = with_sums_before(sliced, ["file_path"], "__slice", "byte_offset", {"__before": F.lit(1)})
    numbered = counted.withColumn("line_no", F.col("__before") + 1).drop("__slice", "__before")
    return numbered.withColumn("text", without_return(F.col("line")))


def without_return(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files in ``folder`` with their line numbers:
    (``file``, ``line_no``, ``line``, and partition columns of the folder).

    A line ends at a line feed only. Spark reads a large file in several pieces;
    lines are numbered within each piece, and moved up by the lines of the
    pieces before. The reader drops a byte order mark at the start of a file,
    which shows in the file's size, and it is put back.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    parts = [c for c in lines.columns if c != "value"]
    found = materialize(lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("__piece"), F.col("_metadata.file_size").alias("__size"),
        F.monotonically_increasing_id().alias("__at"), F.col("value").alias("line"), *parts,
    ), "text-lines")
    read = found.groupBy("file", "__size").agg(F.sum(F.octet_length("line") + 1).alias("__read"))
    marked = read.where(F.col("__size") - F.col("__read") >= 2).select("file", F.lit(1).alias("line_no"), F.lit("\ufeff").alias("__mark"))
    counted = with_sums_before(found, ["file"], "__piece", "__at", {"__before": F.lit(1)})
    numbered = counted.select("file", (F.col("__before") + 1).alias("line_no"), "line", *parts)
    whole = F.concat(F.coalesce("__mark", F.lit("")), F.col("line"))
    return numbered.join(marked, ["file", "line_no"], "left").select("file", "line_no", whole.alias("line"), *parts)


def ingest_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish every line of the text files in ``folder``, keyed by its line
    number, to the file-backed topic; returns what was written, with the file."""
    configure(spark)
    lines = read_text_files(spark, folder)
    records = lines.select(
        *[c for c in lines.columns if c not in ("line_no", "line")], F.lit(INGEST_TOPIC).alias("topic"),
        F.col("line_no").cast("string").alias("key"), without_return(F.col("line")).alias("value"),
    )
    topics = f"{out_dir or work_dir(spark, 'ingest-files')}/topics"
    records.write.parquet(topics)
    return spark.read.parquet(topics)


def ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every waiting line as a topic record keyed by its line number, written
    to the file-backed topic and read back."""
    numbered = numbered_lines(_lines(spark, tables_dir))
    records = numbered.select(
        "file_path", F.lit(INGEST_TOPIC).alias("topic"), F.col("line_no").cast("string").alias("key"),
        F.col("text").alias("value"),
    )
    topics = f"{work_dir(spark, 'ingest')}/topics"
    records.write.partitionBy("topic").parquet(topics)
    written = spark.read.schema("file_path string, key string, value string, topic string").parquet(topics)
    return written.select("file_path", "topic", "key", "value")


def without_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^\ufeff", "")


def stamped_records(lines: DataFrame, stamp: str = DEFAULT_STAMP) -> DataFrame:
    """Parsed lines with the stamp added; ``reason`` set for lines that are
    not exactly one JSON object (they are set aside, the run goes on)."""
    numbered = numbered_lines(lines).withColumn("__text", without_bom(F.col("text")))
    parsed = jsondoc.with_parsed(numbered, "__text")
    stamped = jsondoc.set_field(F.col("doc"), STAMP_FIELD, jsondoc.string_variant(F.lit(stamp)))
    return parsed.select(
        "file_path",
        "line_no",
        F.col("line_no").cast("string").alias("key"),
        F.unhex(F.lpad(F.hex(F.col("line_no").cast("int")), 8, "0")).alias("key_bytes"),
        F.when(F.col("reason").isNull(), jsondoc.compact_json(stamped)).alias("value"),
        "reason",
    )


def ingest_stamped(spark: SparkSession, tables_dir: str, stamp: str | None = DEFAULT_STAMP, out_dir: str | None = None) -> DataFrame:
    """JSON-object lines published with one run-wide TRANASACTION_TIME stamp,
    None for the time at which the run starts; other lines are set aside (see
    ``sinks.read_rejects``)."""
    rows = stamped_records(_lines(spark, tables_dir), stamp or run_stamp())
    written = sinks.write_judged(rows, out_dir or work_dir(spark, "ingest-stamped"))
    return written.select("file_path", "key", "key_bytes", "value")


def run_stamp() -> str:
    """The time at which a run starts, in UTC, as the producer stamps it."""
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def replay_suffix_fanout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replayed lines through the timestamp-fix job (both topics). Lines that it
    can't use are written with their reason to ``<out>/quarantine``."""
    numbered = numbered_lines(_lines(spark, tables_dir))
    records = numbered.select(
        F.lit(INGEST_TOPIC).alias("topic"), "file_path", F.col("line_no").alias("offset"), F.lit(0).alias("partition"),
        F.col("line_no").cast("string").alias("key"), without_bom(F.col("text")).alias("value"),
    )
    parsed = materialize(jsondoc.with_parsed(records), "parsed-lines")
    rejects = jobs.suffix_fanout_rejects(parsed, more=["file_path"])
    rejects.write.mode("append").parquet(f"{out_dir or work_dir(spark, 'replay-fanout')}/quarantine")
    return jobs.suffix_fanout_rows(parsed).select("topic", "key", "value")


def _stamped_as_records(spark: SparkSession, tables_dir: str, stamp: str) -> DataFrame:
    rows = stamped_records(_lines(spark, tables_dir), stamp).filter(F.col("reason").isNull())
    return rows.select("file_path", "line_no", "key", "value")


def replay_stamped_rekey(spark: SparkSession, tables_dir: str, stamp: str = DEFAULT_STAMP, out_dir: str | None = None) -> DataFrame:
    """Stamped replay through the re-key job; records that lack a key field are
    set aside (see ``sinks.read_rejects``)."""
    records = _stamped_as_records(spark, tables_dir, stamp).select(
        F.lit(INGEST_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.col("line_no").alias("offset"), "key", "value"
    )
    judged = jobs.rekey_rows(validate.with_document(records))
    return sinks.write_judged(judged, out_dir or work_dir(spark, "replay-rekeyed")).select("topic", "key", "value")


def replay_stamped_window_stats(spark: SparkSession, tables_dir: str, stamp: str = DEFAULT_STAMP) -> DataFrame:
    """One-minute statistics of the stamped replay, timed by the stamp.

    The replay is one partition in file then line order: each file is an
    offset bucket, ordered by name, so the stream time never needs the whole
    replay in one task.
    """
    records = _stamped_as_records(spark, tables_dir, stamp)
    # Files in name order, each an offset bucket: ids from a distributed sort
    # increase with the name; they are materialized so that they stay fixed.
    files = materialize(
        records.select("file_path").distinct().orderBy("file_path")
        .withColumn(lateness.BUCKET, F.monotonically_increasing_id())
    )
    ordered = records.join(files, "file_path").select(
        F.lit("replay").alias("topic"), F.lit(0).alias("partition"), F.col("line_no").cast("long").alias("offset"),
        lateness.BUCKET, "key", "value",
    )
    judged = validate.transactions(ordered, time_field=STAMP_FIELD)
    accepted = materialize(
        judged.filter(F.col("valid")).select(
            "topic", "partition", "offset", lateness.BUCKET, "composite_key", "MERCHANT_NO", "DIV", "COUNTRY",
            "measure", "event_time",
        )
    )
    return windows.window_stats(accepted, windows.MINUTE_MS, windows.GRACE_MS).select(*windows.STATS_COLUMNS)


def json_array_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Array files with ``reason`` (``not_array`` when the body is not
    exactly one JSON array) and the parsed ``elements``."""
    configure(spark)
    files = read_table(spark, tables_dir, "array_files")
    trimmed = files.withColumn("__trim", jsondoc.strip_json_ws(F.col("body")))
    parsed = trimmed.withColumn(
        "elements",
        F.when(F.substring("__trim", 1, 1) == "[", F.from_json(F.col("__trim"), "array<variant>", jsondoc.PARSE_OPTIONS)),
    )
    collapsed = F.regexp_replace(F.col("__trim"), jsondoc.STRING_LITERAL, "s")
    ok = F.col("elements").isNotNull() & jsondoc.closes_at_end(collapsed, "]")
    return jsondoc.fence(parsed.withColumn("reason", F.when(~ok | ok.isNull(), F.lit(NOT_ARRAY))).drop("__trim"))


def array_elements(arrays: DataFrame) -> DataFrame:
    """The JSON objects among the elements of ``json_array_files``, each with
    its 1-based position."""
    elements = arrays.filter(F.col("reason").isNull()).select("file_path", F.posexplode("elements").alias("pos", "element"))
    as_json = elements.withColumn("value", F.to_json("element"))
    return as_json.filter(F.substring("value", 1, 1) == "{").select(
        "file_path", (F.col("pos") + 1).cast("int").alias("position"), "value"
    )


def json_array_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per JSON-object element of each array file, with its
    1-based position; files that don't parse are listed in
    ``<out>/unreadable``."""
    arrays = materialize(json_array_files(spark, tables_dir), "array-files")
    unreadable = arrays.filter(F.col("reason").isNotNull()).select("file_path", "reason")
    unreadable.write.mode("append").parquet(f"{out_dir or work_dir(spark, 'array-scan')}/unreadable")
    return array_elements(arrays)


__all__ = [
    "ingest_files",
    "ingest_lines",
    "ingest_stamped",
    "json_array_scan",
    "replay_stamped_rekey",
    "replay_stamped_window_stats",
    "replay_suffix_fanout",
]
