"""CSV lines of the lookup file, the snapshot, and the sink encodings."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import TOPIC_SCHEMA, topic_rows, write_table
from txnflow.operators import lookup, sinks
from txnflow.sources import lookup as lookup_source

LINES_SCHEMA = pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), ("text", pa.string())])


def test_csv_lines(spark):
    lines = [
        ("f", 1, "Id,Status,Description"),
        ("f", 2, '"1","A","Accepted, partial amount"'),
        ("f", 3, '2,D,"Said ""no"""'),
        ("f", 4, "3,A,"),
        ("f", 5, '4,P,""'),
        ("f", 6, " 5 ,a,x"),
        ("f", 7, "6,A"),
        ("f", 8, "7,A,b,c"),
        ("f", 9, ""),
        ("f", 10, "1,D,later"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no long, text string")
    rows = {r.line_no: (r.Id, r.Status, r.Description) for r in lookup_source.lookup_rows(df).collect()}
    assert rows == {
        2: ("1", "A", "Accepted, partial amount"), 3: ("2", "D", 'Said "no"'), 4: ("3", "A", ""),
        5: ("4", "P", ""), 6: (" 5 ", "a", "x"), 10: ("1", "D", "later"),
    }
    rejected = {r.line_no for r in lookup_source.judged_rows(df).filter("reason is not null").collect()}
    assert rejected == {7, 8}
    snap = {r.Id: r for r in lookup.snapshot(lookup_source.lookup_rows(df)).collect()}
    assert snap["1"].Status == "A" and snap["1"].rows == 2


def test_enrich_keeps_row_count(spark):
    dim = spark.createDataFrame([("a", "A", "x", "f", 2, 1)], "Id string, Status string, Description string, file_path string, line_no long, rows long")
    probes = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "Id string")
    out = lookup.enrich(probes, dim, broadcast_limit=0).collect()
    assert len(out) == 4 and sum(r.matched for r in out) == 2


def test_windowed_key_bytes(spark):
    df = spark.createDataFrame([("12300002:0001:UK", 1678717260000)], "key string, ms long")
    out = df.select(sinks.windowed_key(F.col("key"), F.timestamp_millis("ms")).alias("b")).first().b
    assert bytes(out).hex().upper() == "31323330303030323A303030313A554B00000186DB5890E0"


def plain_murmur2(data: bytes) -> int:
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = (0x9747B28C ^ len(data)) & mask
    for i in range(len(data) // 4):
        k = data[4 * i] | data[4 * i + 1] << 8 | data[4 * i + 2] << 16 | data[4 * i + 3] << 24
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = ((h * m) & mask) ^ k
    rest, base = len(data) % 4, len(data) & ~3
    if rest >= 3:
        h ^= data[base + 2] << 16
    if rest >= 2:
        h ^= data[base + 1] << 8
    if rest >= 1:
        h ^= data[base]
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    return h ^ (h >> 15)


def test_default_partitioner(spark):
    keys = ["", "a", "ab", "abc", "abcd", "10000001:0001:UK", "ÄÖÜ:ß", "x" * 41]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.partition for r in sinks.with_default_partition(df, 12).collect()}
    assert got == {k: (plain_murmur2(k.encode()) & 0x7FFFFFFF) % 12 for k in keys}


def test_size_limit_policies(spark):
    df = spark.createDataFrame([("k", "x" * 10, 1), ("k", "y" * 100, 2)], "key string, value string, src_offset int")
    ok, rejected = sinks.split_oversized(df, limit=50)
    assert [r.src_offset for r in ok.collect()] == [1]
    assert [(r.src_offset, r.bytes, r.reason) for r in rejected.collect()] == [(2, 101, "too_large")]
    with pytest.raises(Exception, match="src_offset=2"):
        sinks.fail_on_oversized(df, 50, ["src_offset"]).collect()


def test_fan_out_reads_once(spark, tmp_path):
    from txnflow.plans import records

    write_table(tmp_path, "topic_records", topic_rows(["a", None, "{}"]), TOPIC_SCHEMA)
    out = records.fan_out(spark, str(tmp_path))
    assert sorted((r.topic, r.src_offset) for r in out.collect()) == sorted(
        [(t, o) for t in ("branch-a", "branch-b") for o in range(3)]
    )
    final_plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
