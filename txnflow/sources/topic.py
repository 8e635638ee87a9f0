"""Reading a file-backed topic and the other input tables.

A topic table has the columns of Spark's Kafka source with key and value
decoded: ``key, value, topic, partition, offset, timestamp``. A record is
identified by ``(topic, partition, offset)``; landing copies repeat a row,
and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
# The most records, on average, that one task removes copies from.
RECORDS_PER_TASK = 200_000
ENVELOPE_SCHEMA = (
    "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str = "topic_records") -> DataFrame:
    """The topic as stored, copies included."""
    return read_table(spark, tables_dir, name).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per record id ``(topic, partition, offset)``.

    Rows equal in the record id are landing copies, identical in every
    column, so removing equal rows leaves one row per record. Whole-row
    ``distinct`` runs as a hash aggregation, partially before the shuffle;
    ``dropDuplicates`` on the id would sort every row, values included, on
    both sides of the shuffle to keep the first of each id.
    """
    return topic.distinct()


def read_records(spark: SparkSession, tables_dir: str, name: str = "topic_records") -> DataFrame:
    """The topic with landing copies removed.

    Removing copies holds a task's records in memory, values included. A topic with
    more than ``RECORDS_PER_TASK`` is therefore dealt out before, so that the memory
    of a task depends neither on the topic's size nor on that of its files.
    """
    records = read_topic(spark, tables_dir, name)
    tasks = -(-records.count() // RECORDS_PER_TASK)
    if tasks > 1:
        tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        records = records.repartition(tasks, *RECORD_ID)
    return distinct_records(records)


def read_topic_stream(
    spark: SparkSession, folder: str, name: str = "topic_records", max_files: int | None = None
) -> DataFrame:
    """The table ``<name>.parquet`` in ``folder`` as a stream from its earliest
    file: one Parquet file, or a folder of part files that may grow."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # As a pattern, since the file source takes a plain path for a folder.
    return reader.load(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The topic from Kafka, decoded to the envelope columns.

    Starts from the earliest offset on the first run (Spark's default for
    streams is the latest). Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.expr("make_valid_utf8(cast(key as string))").alias("key"),
        F.expr("make_valid_utf8(cast(value as string))").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )
