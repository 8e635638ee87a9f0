"""What streams write: folders per micro-batch, and tables that micro-batches
update in place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
PART = "part"


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All committed batch folders under ``base`` (empty when none yet)."""
    try:
        return spark.read.schema(f"{schema}, {BATCH} long").parquet(base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} long")


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``handler`` on each micro-batch with a checkpoint. The query ends
    when all there is has been processed, or as ``trigger`` says."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None, output_mode: str = "append") -> None:
    """``start``, and wait for the end."""
    start(stream, handler, checkpoint, trigger, output_mode).awaitTermination()


class PartTable:
    """A table that micro-batches update in place, split by the integer column
    ``part``.

    A micro-batch reads and writes only the parts that it changes. Their new
    rows go to a folder of its own, and a list of every part's latest folder is
    written last. A batch that is repeated after a failure starts from the list
    of the batch before and replaces its own folder, so the table is the same
    as without the failure. ``schema`` leaves out ``part``.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def versions(self, batch_id: int) -> dict[int, int]:
        """Which micro-batch wrote each part last, before ``batch_id``. Every
        batch writes this list, so a missing one stops the query."""
        if batch_id == 0:
            return {}
        listed = self.spark.read.schema(f"{PART} long, written long").parquet(batch_folder(f"{self.folder}/versions", batch_id - 1))
        return {row[PART]: row["written"] for row in listed.collect()}

    def read(self, batch_id: int, parts: list[int] | None = None) -> DataFrame:
        """The table, or only the given parts, as it was before ``batch_id``."""
        versions = self.versions(batch_id)
        wanted = versions if parts is None else [part for part in parts if part in versions]
        schema = f"{self.schema}, {PART} long"
        if not wanted:
            return self.spark.createDataFrame([], schema)
        folders = [f"{batch_folder(self.folder, versions[part])}/{PART}={part}" for part in wanted]
        return self.spark.read.option("basePath", self.folder).schema(f"{schema}, {BATCH} long").parquet(*folders).drop(BATCH)

    def write(self, batch_id: int, rows: DataFrame, parts: list[int]) -> None:
        """Replace the given parts by ``rows``, which hold no others."""
        folder = batch_folder(self.folder, batch_id)
        rows.write.mode("overwrite").partitionBy(PART).parquet(folder)
        # Parts without a row have no folder.
        held = values_of(self.spark.read.schema(f"{self.schema}, {PART} long").parquet(folder), F.col(PART))
        versions = {part: written for part, written in self.versions(batch_id).items() if part not in parts} | dict.fromkeys(held, batch_id)
        listed = self.spark.createDataFrame(list(versions.items()), f"{PART} long, written long")
        write_batch(listed.coalesce(1), f"{self.folder}/versions", batch_id)

    def current(self) -> DataFrame:
        """The table after the last finished micro-batch."""
        last = read_batches(self.spark, f"{self.folder}/versions", f"{PART} long, written long").agg(F.max(BATCH)).first()[0]
        return self.read(0 if last is None else last + 1)


def values_of(df: DataFrame, column: Column) -> list:
    """The distinct values of a column that has few."""
    return [row[0] for row in df.select(column).distinct().collect()]
