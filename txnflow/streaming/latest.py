"""The latest transaction of every merchant, division and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import configure, work_dir
from txnflow.operators import validate
from txnflow.sources import topic
from txnflow.streaming.tables import PART, PartTable, run, values_of

# The table is split by a hash of the key into so many parts.
KEY_PARTS = 64
# The newest transaction is the greatest by these columns, in this order.
NEWEST = ["event_time", "timestamp", "topic", "partition", "offset"]
VALUES = ["MERCHANT_NO", "DIV", "COUNTRY", "response_time"]
SCHEMA = (
    "key string, event_time timestamp, timestamp timestamp, topic string, partition int, offset long, "
    "MERCHANT_NO string, DIV string, COUNTRY string, response_time double"
)


def newest(rows: DataFrame) -> DataFrame:
    """One row per key, its newest. The order of the rows and copies of them
    don't matter, so it may be applied to parts of the rows first."""
    found = rows.groupBy("key").agg(F.max(F.struct(*NEWEST, *VALUES)).alias("row"))
    return found.select("key", "row.*")


def latest_transactions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: DataFrame | None = None, trigger: dict | None = None,
    parts: int = KEY_PARTS,
) -> DataFrame:
    """A table of each key's latest accepted transaction by event time, updated
    by every micro-batch; a late record never replaces a newer one.

    A micro-batch is first reduced to one row per key, and rewrites only the
    parts of the table that these keys fall in. The result doesn't depend on the
    order in which records land. ``parts`` must stay the same for an output
    folder.
    """
    configure(spark)
    out = out_dir or work_dir(spark, "latest-transactions")
    table = PartTable(spark, f"{out}/latest", SCHEMA)
    columns = ["composite_key", "timestamp", *topic.RECORD_ID, "MERCHANT_NO", "DIV", "COUNTRY", "measure", "event_time", "valid"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = validate.transactions(batch, columns=columns).where("valid")
        rows = newest(accepted.withColumnsRenamed({"composite_key": "key", "measure": "response_time"}))
        rows = rows.withColumn(PART, F.pmod(F.xxhash64("key"), F.lit(parts))).persist()
        try:
            touched = values_of(rows, F.col(PART))
            held = table.read(batch_id, touched).unionByName(rows)
            merged = newest(held).withColumn(PART, F.pmod(F.xxhash64("key"), F.lit(parts)))
            table.write(batch_id, merged, touched)
        finally:
            rows.unpersist()

    run(source or topic.read_topic_stream(spark, tables_dir), handle, f"{out}/checkpoint", trigger)
    return table.current().select("key", "MERCHANT_NO", "DIV", "COUNTRY", "event_time", "response_time", *topic.RECORD_ID)
