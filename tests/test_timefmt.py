"""Transaction time forms and their instants."""

import datetime as dt

from pyspark.sql import functions as F

from txnflow.functions import timefmt


def parse(spark, texts, strict=False):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = timefmt.with_event_time(df, F.col("t"), strict_iso=strict).orderBy("i")
    return [r.event_time for r in out.select("i", F.unix_millis("event_time").alias("event_time")).collect()]


def millis(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_accepted_forms_truncate_to_milliseconds(spark):
    got = parse(spark, [
        "20230313142132432",
        "2023-03-13 14:21:32.4325454",
        "2023-03-13 14:21:32",
        "2023-03-13T14:21:32.432Z",
        "2023-03-13T14:21:32Z",
        "2023-03-13T16:21:32.9999+02:00",
        "2023-03-13T12:21:32.1-02:00",
    ])
    base = millis(2023, 3, 13, 14, 21, 32)
    assert got == [base + 432, base + 432, base, base + 432, base, base + 999, base + 100]


def test_rejected_forms(spark):
    got = parse(spark, [
        "2024-13-01 00:00:00", "2024-02-30 00:00:00", "2024-06-03 25:00:00", "20240603142132432TEST",
        "2024-06-03", "", " 2024-06-03 10:00:00", "2024-06-03T10:00:00", "2024-06-03 10:00:00Z",
        "2024-06-03 10:00:60", "2024-06-03 10:00:00.1234567890", None,
    ])
    assert got == [None] * 12


def test_strict_iso_only_takes_zoned_instants(spark):
    got = parse(spark, ["20230313142132432", "2023-03-13 14:21:32.432", "2023-03-13T14:21:32.432Z"], strict=True)
    assert got == [None, None, millis(2023, 3, 13, 14, 21, 32) + 432]


def test_iso_output_form(spark):
    df = spark.createDataFrame([("2024-06-03 10:00:01.9876543",)], "t string")
    out = timefmt.with_event_time(df, F.col("t")).select(timefmt.format_iso_millis(F.col("event_time")).alias("s"))
    assert out.first().s == "2024-06-03T10:00:01.987Z"
