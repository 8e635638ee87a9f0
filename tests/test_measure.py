"""The lenient measure rule and the window aggregate over it."""

import math

from pyspark.sql import functions as F

from txnflow.functions import jsondoc
from txnflow.operators import validate


def measures(spark, raw_values):
    values = ['{"RESPONSE_TIME":%s}' % v if v is not None else "{}" for v in raw_values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    out = validate.with_measure(jsondoc.with_parsed(df)).orderBy("i")
    return [r.measure for r in out.collect()]


def test_measure_rule(spark):
    got = measures(spark, ['"1.0"', '"abc"', '" 0.42 "', '"1.0e3"', '"NaN"', '""', "true", "false", "null",
                           "0.30", "-2", '{"a":1}', "[1]", '"-5"', None])
    expected = [1.0, 0.0, 0.42, 1000.0, float("nan"), 0.0, 1.0, 0.0, 0.0, 0.3, -2.0, 0.0, 0.0, -5.0, None]
    for g, e in zip(got, expected):
        if e is None:
            assert g is None
        elif math.isnan(e):
            assert math.isnan(g)
        else:
            assert g == e


def test_window_aggregate_counts_zero_measures_and_seeds_max_with_zero(spark):
    from txnflow.operators import windows

    rows = [("k", 0, 1.0), ("k", 1, 0.0), ("n", 2, -2.0), ("n", 3, -1.0)]
    df = spark.createDataFrame(rows, "composite_key string, offset long, measure double").withColumns({
        "window_start": F.timestamp_millis(F.lit(0)), "MERCHANT_NO": F.lit("m"), "DIV": F.lit("d"),
        "COUNTRY": F.lit("c"), "partition": F.lit(0),
    })
    got = {r.key: r for r in windows.aggregate_windows(df, 60_000).collect()}
    assert (got["k"]["count"], got["k"]["max"], got["k"]["avg"]) == (2, 1.0, 0.5)
    assert (got["n"]["count"], got["n"]["max"], got["n"]["avg"]) == (2, 0.0, -1.5)


def test_running_stats_across_arrival_slices(spark):
    import datetime as dt

    from txnflow.operators import windows

    base = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    measures = [0.5, -1.0, 2.0, 0.25, 1.5, 0.0, 3.0]
    rows = [("k", 0, i, base + dt.timedelta(milliseconds=300 * i), m) for i, m in enumerate(measures)]
    rows.append(("other", 0, 99, base, 9.0))
    df = spark.createDataFrame(rows, "key string, partition int, offset long, timestamp timestamp, measure double")
    out = windows.running_stats(df, ["key"], ["timestamp", "partition", "offset"], slice_ms=1000)
    got = [(r["offset"], r["__count"], r["__max"], r["__sum"]) for r in out.filter("key = 'k'").orderBy("offset").collect()]
    expected, total, top = [], 0.0, None
    for i, m in enumerate(measures):
        total += m
        top = m if top is None else max(top, m)
        expected.append((i, i + 1, top, total))
    assert got == expected
