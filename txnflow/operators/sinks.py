"""Sinks for keyed records: size checks, file-backed topics, windowed keys.

A topic rejects records whose key plus value exceed its size limit. Spark
sinks have no per-record error hook, so rows are checked before writing:
either set aside with a reason (skip policy) or the job is stopped with an
error naming the first oversized row (fail-fast policy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_LIMIT_BYTES = 1_048_576
RAISED_LIMIT_BYTES = 4 * 1_048_576
TOO_LARGE = "too_large"


def record_bytes(key: Column, value: Column) -> Column:
    """UTF-8 bytes of key plus value; NULL counts as zero."""
    return (F.coalesce(F.octet_length(key), F.lit(0)) + F.coalesce(F.octet_length(value), F.lit(0))).cast("long")


def with_size(df: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    return df.withColumn("bytes", record_bytes(F.col(key_col), F.col(value_col)))


def split_oversized(df: DataFrame, limit: int = WRITE_LIMIT_BYTES) -> tuple[DataFrame, DataFrame]:
    """(rows to write, rows set aside with reason ``too_large``)."""
    sized = with_size(df)
    ok = sized.filter(F.col("bytes") <= limit).drop("bytes")
    rejected = sized.filter(F.col("bytes") > limit).withColumn("reason", F.lit(TOO_LARGE))
    return ok, rejected


def fail_on_oversized(df: DataFrame, limit: int, describe: list[str]) -> DataFrame:
    """Pass rows through, raising an error at the first row over ``limit``.

    The check is a filter, so it runs on every row however the result is
    consumed; the error names the row by the ``describe`` columns.
    """
    size = record_bytes(F.col("key"), F.col("value"))
    message = F.concat(
        F.lit(f"record over the write limit of {limit} bytes: "),
        F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in describe]),
        F.lit(", bytes="),
        size.cast("string"),
    )
    return df.filter(F.when(size > limit, F.raise_error(message)).isNull())


REJECTED = "rejected"


def write_judged(judged: DataFrame, out_dir: str) -> DataFrame:
    """Write all rows of ``judged`` in one pass, those with a ``reason`` apart
    from the others; returns the others. See ``read_rejects``."""
    judged.withColumn(REJECTED, F.col("reason").isNotNull()).write.mode("append").partitionBy(REJECTED).parquet(out_dir)
    written = judged.sparkSession.read.schema(f"{judged.schema.toDDL()}, {REJECTED} boolean").parquet(out_dir)
    return written.filter(~F.col(REJECTED)).drop(REJECTED, "reason")


def read_rejects(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """The rows that ``write_judged`` set aside, with their reason. ``schema`` is
    needed only where nothing at all may have been written."""
    reader = spark.read.schema(f"{schema}, {REJECTED} boolean") if schema else spark.read
    return reader.parquet(out_dir).filter(F.col(REJECTED).cast("boolean")).drop(REJECTED)


def windowed_key(key: Column, window_start: Column) -> Column:
    """Key bytes of a windowed record: the key's UTF-8 bytes followed by the
    window start as 8 big-endian bytes of epoch milliseconds."""
    start_ms = F.unix_millis(window_start)
    return F.concat(F.encode(key, "UTF-8"), F.unhex(F.lpad(F.hex(start_ms), 16, "0")))


def write_topic(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``topic, key, value`` rows to a file-backed topic folder, one
    sub-folder per topic."""
    df.select("topic", "key", "value").write.mode(mode).partitionBy("topic").parquet(path)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("key string, value string, topic string").parquet(path).select("topic", "key", "value")


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Trace lines to a text sink, one line per row: line breaks inside a value
    are written as ``\\n`` and ``\\r``, a backslash as two."""
    line = F.col(column)
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(plain), F.lit(escaped))
    df.select(line.alias("value")).write.mode("append").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The values that ``write_text_lines`` wrote, as column ``line``."""
    parts = F.split("value", r"\\\\")
    plain = F.transform(parts, lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return spark.read.text(path).select(F.array_join(plain, "\\").alias("line"))


# ---------------------------------------------------------------------------
# Default producer partitioning (murmur2 of the key bytes), as column
# arithmetic on 64-bit integers holding unsigned 32-bit values.

_MASK32 = 0xFFFFFFFF
_M = 0x5BD1E995
_SEED = 0x9747B28C


def _mul32(a: Column, b: int) -> Column:
    return (a * F.lit(b)).bitwiseAND(F.lit(_MASK32))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def with_default_partition(df: DataFrame, partitions: int, key_col: str = "key", out_col: str = "partition") -> DataFrame:
    """Add the partition the default producer partitioner picks for each key:
    32-bit murmur2 (seed 0x9747b28c) of the key's UTF-8 bytes, made
    non-negative and taken modulo ``partitions``.

    Intermediate hashes are staged as columns so each is computed once.
    """
    hexed = F.col("__hex")
    length = F.col("__len")

    def byte(i: Column) -> Column:
        return F.coalesce(F.conv(F.substring(hexed, i * 2 + 1, 2), 16, 10).cast("long"), F.lit(0).cast("long"))

    def mix(h: Column, i: Column) -> Column:
        base = i * 4
        k = byte(base) + F.shiftleft(byte(base + 1), 8) + F.shiftleft(byte(base + 2), 16) + F.shiftleft(byte(base + 3), 24)
        k = _mul32(k, _M)
        k = _xor(k, F.shiftright(k, 24))
        k = _mul32(k, _M)
        return _xor(_mul32(h, _M), k)

    blocks = F.when(length >= 4, F.sequence(F.lit(0), (length / 4).cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    tail_at = (length / 4).cast("int") * 4
    rest = length % 4
    tail = _xor(
        _xor(
            F.when(rest >= 3, F.shiftleft(byte(tail_at + 2), 16)).otherwise(F.lit(0).cast("long")),
            F.when(rest >= 2, F.shiftleft(byte(tail_at + 1), 8)).otherwise(F.lit(0).cast("long")),
        ),
        byte(tail_at),
    )
    h = F.col("__h")
    return (
        df.withColumn("__hex", F.hex(F.encode(F.col(key_col), "UTF-8")))
        .withColumn("__len", (F.length("__hex") / 2).cast("int"))
        .withColumn("__h", F.aggregate(blocks, _xor(F.lit(_SEED).cast("long"), length.cast("long")), mix))
        .withColumn("__h", F.when(rest >= 1, _mul32(_xor(h, tail), _M)).otherwise(h))
        .withColumn("__h", _mul32(_xor(h, F.shiftright(h, 13)), _M))
        .withColumn("__h", _xor(h, F.shiftright(h, 15)))
        .withColumn(out_col, (h.bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(partitions)).cast("int"))
        .drop("__hex", "__len", "__h")
    )


def write_kafka_stream(df: DataFrame, bootstrap_servers: str, checkpoint: str, key_col: str = "key"):
    """Start a streaming write of ``topic, key, value`` rows to Kafka (the
    ``topic`` column routes each row). ``key_col`` may hold text or bytes,
    such as a windowed key. Needs the Spark Kafka connector on the
    classpath."""
    out = df.select(F.col("topic"), F.col(key_col).cast("binary").alias("key"), F.col("value").cast("binary"))
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .start()
    )
