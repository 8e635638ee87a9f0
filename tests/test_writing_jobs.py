"""Jobs that write topics and quarantine tables: what a reader of the
written folders sees equals the jobs' rows, and every record lands in
exactly one of the outputs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txnflow.operators import sinks
from txnflow.plans import jobs, records, timing


def rows(df):
    """Rows as sortable tuples (NULL sorts first)."""
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return str(Path(data_dir) / "sf0.001")


def test_rekey_job_round_trip(spark, small, tmp_path):
    out = jobs.run_rekey_transactions(spark, small, str(tmp_path / "rekey"))
    written = rows(sinks.read_topic_folder(spark, f"{out}/topics"))
    assert written == rows(jobs.rekey_transactions(spark, small))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = records.source_text(spark, small).count()
    assert len(written) + quarantine.count() == total
    assert quarantine.filter(F.col("reason") == sinks.TOO_LARGE).count() == jobs.sink_skip_rejected(spark, small).count()


def test_fail_fast_job_stops_on_oversized_rows(spark, small, tmp_path):
    with pytest.raises(Exception, match="write limit"):
        jobs.run_suffix_fanout(spark, small, str(tmp_path / "fanout"))
    out = jobs.run_suffix_fanout(spark, small, str(tmp_path / "fanout-raised"), write_limit=sinks.RAISED_LIMIT_BYTES)
    assert rows(sinks.read_topic_folder(spark, f"{out}/topics")) == rows(jobs.suffix_fanout(spark, small))


def test_window_stats_job_round_trip(spark, small, tmp_path):
    out = timing.run_window_stats(spark, small, str(tmp_path / "stats"))
    written = spark.read.parquet(f"{out}/topics").select("key", "window_start", "key_bytes", "value")
    assert rows(written) == rows(jobs.sink_windowed(spark, small))
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() == records.validate_transactions(spark, small).filter(~F.col("valid")).count()
