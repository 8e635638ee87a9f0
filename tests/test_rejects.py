"""No record gets lost: what a job writes and what it sets aside add up to its
input, and every rejected record has a reason."""

import datetime
from pathlib import Path

import pytest

from txnflow.operators import sinks
from txnflow.plans import jobs, lookups, records, replay, timing


@pytest.fixture(scope="module")
def small(data_dir):
    return str(Path(data_dir) / "sf0.001")


@pytest.fixture(scope="module")
def topic_size(spark, small):
    return spark.read.parquet(f"{small}/topic_records.parquet").select("topic", "partition", "offset").distinct().count()


@pytest.mark.parametrize(
    "job",
    [records.source_json, records.normalize_time, records.rekey_composite, records.map_field_suffix, timing.event_time_fallback, jobs.rekey_transactions],
    ids=lambda f: f.__name__,
)
def test_topic_jobs(spark, small, topic_size, tmp_path, job):
    written = job(spark, small, out_dir=str(tmp_path))
    rejects = sinks.read_rejects(spark, str(tmp_path))
    assert written.count() + rejects.count() == topic_size and rejects.filter("reason is null").isEmpty() and not rejects.isEmpty()


def test_replays_and_lookup_lines(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/feed_lines.parquet").count()
    stamped = replay.ingest_stamped(spark, small, stamp=None, out_dir=f"{tmp_path}/stamped")
    assert stamped.count() + sinks.read_rejects(spark, f"{tmp_path}/stamped").count() == lines
    # Without a stamp, all records carry the time at which the run started.
    stamps = {r[0] for r in stamped.selectExpr("get_json_object(value, '$.TRANASACTION_TIME')").distinct().collect()}
    started = datetime.datetime.strptime(stamps.pop(), "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=datetime.timezone.utc)
    assert not stamps and abs((datetime.datetime.now(datetime.timezone.utc) - started).total_seconds()) < 600
    keyed = replay.replay_stamped_rekey(spark, small, out_dir=f"{tmp_path}/keyed")
    assert keyed.count() + sinks.read_rejects(spark, f"{tmp_path}/keyed").count() == stamped.count()
    fanned = replay.replay_suffix_fanout(spark, small, out_dir=f"{tmp_path}/fanned")
    assert fanned.count() / 2 + spark.read.parquet(f"{tmp_path}/fanned/quarantine").count() == lines
    rows = lookups.lookup_scan(spark, small, out_dir=f"{tmp_path}/lookup")
    data_lines = spark.read.parquet(f"{small}/lookup_lines.parquet").filter("line_no > 1 and text <> ''").count()
    assert rows.count() + sinks.read_rejects(spark, f"{tmp_path}/lookup").count() == data_lines


def test_window_statistics_keep_rejected_records(spark, small, tmp_path):
    timing.window_stats_five_min(spark, small, out_dir=str(tmp_path))
    rejected = records.judged_records(spark, small).filter("not valid").count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == rejected > 0
