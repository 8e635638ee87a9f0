"""Jobs over the smallest given tables, checked against the straightforward
single-machine rules, and streaming runs checked against batch runs."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import bruteforce
from txnflow.operators import sinks
from txnflow.plans import jobs, lookups, records, timing


@pytest.fixture(scope="module")
def small(data_dir):
    return str(Path(data_dir) / "sf0.001")


@pytest.fixture(scope="module")
def topic_records(small):
    rows = duckdb.connect().execute(
        f"""SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
            FROM '{small}/topic_records.parquet'"""
    ).fetchall()
    return rows


def test_validation_matches_rules(spark, small, topic_records):
    got = {(r.topic, r.partition, r.offset): r.reason for r in records.validate_transactions(spark, small).collect()}
    expected = {(t, p, o): bruteforce.judge(v)[0] for t, p, o, v in topic_records}
    assert got == expected


def test_window_stats_match_rules(spark, small, topic_records):
    got = timing.window_stats_five_min(spark, small).select(
        "key", F.unix_millis("window_start").alias("ws"), "count", "max", "avg", "MERCHANT_NO", "DIV", "COUNTRY"
    )
    got = {(r.key, r.ws): r for r in got.collect()}
    expected = bruteforce.window_stats(topic_records, 300_000, 10_000)
    assert got.keys() == expected.keys()
    for k, (count, top, avg, parts) in expected.items():
        row = got[k]
        assert row["count"] == count and (row.MERCHANT_NO, row.DIV, row.COUNTRY) == parts
        for a, b in ((row["max"], top), (row["avg"], avg)):
            assert (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def by_rules(topic_records, size_ms, grace_ms, group):
    """Count, maximum and sum of the measures that the late rule keeps, by what
    ``group`` gives for (record, judgement, window start)."""
    now, out = {}, {}
    for record in sorted(topic_records, key=lambda r: r[:3]):
        reason, info = bruteforce.judge(record[3])
        if reason:
            continue
        now[record[:2]] = max(now.get(record[:2], 0), info["millis"])
        start = info["millis"] // size_ms * size_ms
        if grace_ms is None or start + size_ms + grace_ms > now[record[:2]]:
            found = out.setdefault(group(record, info, start), [])
            found.append((record[1:3], info))
    return out


def test_statistics_by_original_key_carry_the_latest_fields(spark, small):
    keyed = duckdb.connect().execute(
        f"""SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, key FROM '{small}/topic_records.parquet'"""
    ).fetchall()
    expected = by_rules(keyed, 60_000, 10_000, lambda record, info, start: (record[4], start))
    got = timing.window_stats_original_key(spark, small).withColumn("ws", F.unix_millis("window_start")).collect()
    latest = {k: (len(v), *max(v, key=lambda r: r[0])[1]["parts"]) for k, v in expected.items() if k[0] is not None}
    assert {(r.key, r.ws): (r["count"], r.MERCHANT_NO, r.DIV, r.COUNTRY) for r in got} == latest


def test_kept_and_dropped_records_add_up(spark, small, topic_records):
    place = lambda record, info, start: (record[1], start)
    everyone, kept = (by_rules(topic_records, 60_000, grace, place) for grace in (None, 10_000))
    got = timing.late_data_report(spark, small).withColumn("ws", F.unix_millis("window_start")).collect()
    assert {(r.partition, r.ws): (r.kept, r.kept + r.dropped) for r in got} == {k: (len(kept.get(k, [])), len(v)) for k, v in everyone.items()}


def test_status_counts_cover_every_accepted_transaction(spark, small, topic_records):
    status = {r.Id: r.Status for r in lookups.lookup_snapshot(spark, small).collect()}
    expected = by_rules(topic_records, 300_000, None, lambda record, info, start: (start, status.get("".join(info["parts"][:2]))))
    got = lookups.status_window_counts(spark, small).withColumn("ws", F.unix_millis("window_start")).collect()
    assert {(r.ws, r.Status): r.records for r in got} == {k: len(v) for k, v in expected.items()}


def test_enriched_statistics_are_the_statistics_with_a_status(spark, small):
    plain = timing.window_stats_five_min(spark, small).select("key", "window_start", "count")
    enriched = lookups.window_stats_enriched(spark, small)
    status = {r.Id: (r.Status, r.Description) for r in lookups.lookup_snapshot(spark, small).collect()}
    rows = enriched.collect()
    assert sorted((r.key, r.window_start, r["count"]) for r in rows) == sorted(map(tuple, plain.collect()))
    assert all((r.Status, r.Description) == status.get(r.MERCHANT_NO + r.DIV, (None, None)) for r in rows)
    assert any(r.Status for r in rows)


def test_statistics_take_a_filter_and_further_aggregates(spark, small, topic_records):
    expected = by_rules(topic_records, 300_000, 10_000, lambda record, info, start: (info["key"], start))
    slow = {k: [i["measure"] for _, i in v if i["measure"] > 0.5] for k, v in expected.items()}
    got = timing.window_stats_five_min(spark, small, where=(F.col("measure") > 0.5) & ~F.isnan("measure"), more={"least": F.min("measure")})
    got = {(r.key, r.ws): (r["count"], r.least) for r in got.withColumn("ws", F.unix_millis("window_start")).collect()}
    assert got == {k: (len(v), min(v)) for k, v in slow.items() if v}


def test_a_further_check_sets_rows_aside(spark, small, tmp_path):
    everything = jobs.rekey_transactions(spark, small)
    refuse = F.when(F.col("key").endswith(":UK"), F.lit("not_for_uk"))
    written = jobs.rekey_transactions(spark, small, str(tmp_path / "out"), refuse=refuse)
    aside = sinks.read_rejects(spark, str(tmp_path / "out")).where("reason = 'not_for_uk'")
    assert written.where(F.col("key").endswith(":UK")).count() == 0 < aside.count()
    assert written.count() + aside.count() == everything.count()


def test_changelog_last_revision_equals_stats(spark, small):
    stats = {(r.key, r.window_start): r["count"] for r in timing.window_stats_five_min(spark, small).collect()}
    changelog = timing.window_changelog(spark, small)
    last = changelog.groupBy("key", "window_start").agg(F.max("revision").alias("n")).collect()
    assert {(r.key, r.window_start): r.n for r in last} == stats


def canon(x):
    return "nan" if isinstance(x, float) and math.isnan(x) else x
