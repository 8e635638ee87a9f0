"""The per-partition grace rule, and its independence of the bucket size."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import bruteforce
from tests.conftest import TOPIC_SCHEMA, topic_rows, write_table
from txnflow.plans import timing


def txn(mm_ss, div="0001"):
    minutes, seconds = mm_ss.split(":")
    fraction = "" if "." in seconds else ".000"
    return json.dumps({
        "MERCHANT_NO": "12300002", "TRANSACTION_TIME": f"2024-06-03 00:{minutes}:{seconds}{fraction}",
        "DIV": div, "COUNTRY": "UK", "RESPONSE_TIME": "0.5",
    })


def test_grace_rule_drops_by_stream_time(spark, tmp_path):
    # Arrival order within one partition; one-minute windows, 10 s grace.
    write_table(tmp_path, "topic_records", topic_rows([txn(t) for t in
                ["00:05", "01:30", "00:10", "00:20", "00:30", "01:05"]]), TOPIC_SCHEMA)
    stats = timing.window_stats_one_min(spark, str(tmp_path)).orderBy("window_start").collect()
    assert [r["count"] for r in stats] == [1, 2]


def test_window_boundaries(spark, tmp_path):
    write_table(tmp_path, "topic_records", topic_rows([txn("01:09.999"), txn("00:59"), txn("01:10"), txn("00:59"), txn("01:00")]), TOPIC_SCHEMA)
    marked = timing.late_data_filter(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r.kept for r in marked] == [True, True, True, False, True]
    assert marked[4].window_start.minute == 1


def test_out_of_order_and_fallback(spark, tmp_path):
    values = [txn("00:10"), txn("00:30"), txn("00:20"), '{"MERCHANT_NO":"1"}', "not json"]
    write_table(tmp_path, "topic_records", topic_rows(values), TOPIC_SCHEMA)
    late = timing.out_of_order_records(spark, str(tmp_path)).collect()
    assert [(r.offset, r.lag_ms) for r in late] == [(2, 10_000)]
    fallback = {r.offset: r for r in timing.event_time_fallback(spark, str(tmp_path)).collect()}
    assert fallback[3].fallback and fallback[3].event_time.second == 30
    assert not fallback[2].fallback and fallback[2].event_time.second == 20


def test_fallback_without_earlier_time_is_rejected(spark, tmp_path):
    write_table(tmp_path, "topic_records", topic_rows(["{}", txn("00:10")]), TOPIC_SCHEMA)
    got = timing.event_time_fallback(spark, str(tmp_path)).collect()
    assert [r.offset for r in got] == [1]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 400), st.sampled_from(["0001", "5001"])),
        min_size=1, max_size=40,
    ),
    st.sampled_from([1, 3, 7]),
)
def test_stats_match_brute_force_for_any_bucket_size(spark, tmp_path_factory, events, bucket):
    folder = tmp_path_factory.mktemp("late")
    rows = []
    for i, (partition, second, div) in enumerate(events):
        value = txn(f"{second // 60:02d}:{second % 60:02d}", div)
        rows += topic_rows([value], partition=partition, start_offset=i)
    write_table(folder, "topic_records", rows, TOPIC_SCHEMA)
    got = timing.window_stats_one_min(spark, str(folder), bucket_offsets=bucket)
    got = {(r.key, r.ws): (r["count"], r["max"], r["avg"]) for r in
           got.select("key", F.unix_millis("window_start").alias("ws"), "count", "max", "avg").collect()}
    records = [(r["topic"], r["partition"], r["offset"], r["value"]) for r in rows]
    expected = {k: v[:3] for k, v in bruteforce.window_stats(records, 60_000, 10_000).items()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0]
        assert abs(got[k][2] - expected[k][2]) < 1e-9
