"""Reports, corrections, retries and dead letters, against plain Python over
the smallest given tables and a few made-up records."""

import collections
import json
import math
from pathlib import Path

import duckdb
import pytest

from tests.conftest import TOPIC_SCHEMA, topic_rows, write_table
from txnflow.plans import jobs, records, reports, timing


@pytest.fixture(scope="module")
def small(data_dir):
    return str(Path(data_dir) / "sf0.001")


def test_corrections_turn_published_into_complete_statistics(spark, small):
    key = lambda r: (r["key"], r["window_start"])
    figures = lambda r: (r["count"], r["max"], r["avg"])
    published = {key(r): figures(r) for r in timing.window_stats_five_min(spark, small).collect()}
    complete = {key(r): figures(r) for r in timing.window_stats_all_rows(spark, small).collect()}
    found = {key(r): r for r in reports.window_corrections(spark, small).collect()}
    assert found and found.keys() == {k for k in complete if complete[k][0] != published.get(k, (0,))[0]}
    for k, r in found.items():
        assert figures(r) == pytest.approx(complete[k], nan_ok=True)
        assert (r["published_count"], r["published_max"], r["published_avg"]) == pytest.approx(published.get(k, (0, None, None)), nan_ok=True)


def test_daily_report(spark, small):
    accepted = timing.accepted_transactions(spark, small).collect()
    groups = collections.defaultdict(list)
    for r in accepted:
        fields = (r["COUNTRY"], r["MERCHANT_NO"], r["DIV"])
        for level in range(4):
            groups[(r["event_time"].date(), level, *fields[:level], *[None] * (3 - level))].append(r["measure"])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in reports.response_time_report(spark, small).collect()}
    assert found.keys() == groups.keys()
    for key, measures in groups.items():
        measures.sort(key=lambda m: (math.isnan(m), m))
        at = lambda p: measures[-(-len(measures) * p // 100) - 1]
        assert found[key] == pytest.approx((len(measures), sum(measures) / len(measures), at(50), at(95), at(99)), nan_ok=True), key


def test_trend_takes_the_hour_before(spark, small):
    rows = [tuple(r) for r in timing.window_stats_five_min(spark, small).select("key", "window_start", "count", "avg").collect()]
    by_key = collections.defaultdict(list)
    for row in rows:
        by_key[row[0]].append(row[1:])
    found = reports.response_time_trend(spark, small).collect()
    assert len(found) == len(rows)
    for r in found:
        hour = [(n, avg) for start, n, avg in by_key[r["key"]] if 0 < (r["window_start"] - start).total_seconds() <= 3600 and not math.isnan(avg)]
        count = sum(n for n, _ in hour)
        assert r["hour_count"] == count
        assert r["hour_avg"] == (pytest.approx(sum(n * a for n, a in hour) / count) if count else None)


@pytest.mark.parametrize("bucket", [2, 1 << 20])
def test_retries_within_and_across_buckets(spark, tmp_path, bucket):
    # Made-up records; keys and values that would run together without a mark between them.
    keys = ["1", "1", "1", None, None, "", "1", "12", "1", "1", "1"]
    values = ["a", "a", "a", None, None, None, "23", "3", "a", "b", "a"]
    rows = topic_rows(values, keys=keys)
    write_table(tmp_path, "topic_records", rows + rows[:3], TOPIC_SCHEMA)
    kept = [r["offset"] for r in reports.remove_retries(spark, str(tmp_path), bucket).collect()]
    assert sorted(kept) == [0, 3, 5, 6, 7, 8, 9, 10]


def test_retries_in_given_topic(spark, small):
    expected = duckdb.connect().execute(
        f"""SELECT topic, "partition", "offset" FROM (SELECT DISTINCT * FROM '{small}/topic_records.parquet')
            WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
            QUALIFY lag(1) OVER w IS NULL OR key IS DISTINCT FROM lag(key) OVER w OR value IS DISTINCT FROM lag(value) OVER w"""
    ).fetchall()
    found = reports.remove_retries(spark, small, 100).select("topic", "partition", "offset").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_dead_letters_name_the_first_reason(spark, tmp_path):
    whole = {"MERCHANT_NO": "55510007", "TRANSACTION_TIME": "2024-06-04 08:03:10.123", "DIV": "0042", "COUNTRY": "PT", "RESPONSE_TIME": 1}
    without = lambda name: json.dumps({k: v for k, v in whole.items() if k != name})
    values = [json.dumps(whole), None, "{bad", without("TRANSACTION_TIME"), without("COUNTRY"), without("DIV"), json.dumps(whole | {"NOTE": "x" * 1_100_000})]
    write_table(tmp_path, "topic_records", topic_rows(values), TOPIC_SCHEMA)
    found = {(r["job"], r["offset"]): r["reason"] for r in jobs.dead_letters(spark, str(tmp_path)).collect()}
    every = ["suffix_fanout", "rekey_transactions", "enrich_transactions"]
    assert found == {(job, 1): "null_value" for job in every} | {(job, 2): "not_json" for job in every} | {
        ("suffix_fanout", 3): "missing_time", ("enrich_transactions", 3): "bad_time", ("rekey_transactions", 4): "missing_country",
        ("rekey_transactions", 5): "missing_div", ("enrich_transactions", 5): "missing_div", ("rekey_transactions", 6): "too_large",
    }
