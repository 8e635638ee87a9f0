"""Physical plans of the main jobs: no Python on record paths, partial
aggregation before shuffles, and a broadcast lookup join."""

import contextlib
import io
import re
from pathlib import Path

import pytest

from txnflow.plans import jobs, lookups, records, timing
from txnflow.sources import topic


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_dir):
    return str(Path(data_dir) / "sf0.001")


@pytest.mark.parametrize(
    "job",
    [records.judged_records, records.source_json_open, jobs.suffix_fanout, jobs.enrich_transactions,
     timing.window_stats_five_min, timing.late_data_filter],
    ids=lambda f: f.__name__,
)
def test_no_python_on_record_paths(spark, small, job):
    plan = plan_of(job(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_window_statistics_aggregate_partially_by_hash(spark, small):
    plan = plan_of(timing.window_stats_five_min(spark, small))
    assert "SortAggregate" not in plan
    assert "partial_count" in plan and "HashAggregate" in plan


def test_lookup_is_broadcast_when_small(spark, small):
    plan = plan_of(lookups.lookup_enrich(spark, small))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [records.judged_records, records.measure_value, records.event_time], ids=lambda f: f.__name__)
def test_narrow_jobs_shuffle_no_values(spark, small, job):
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_of(job(spark, small)))
    assert len(inputs) == 1 and "value#" not in inputs[0]


def test_no_values_are_shuffled_for_statistics_and_lookups(spark, small):
    judged = timing.judge_by_bucket(topic.read_topic(spark, small))
    for df in (judged, lookups.lookup_misses(spark, small), timing.window_stats_all_rows(spark, small)):
        inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_of(df))
        assert inputs and not any("value#" in columns for columns in inputs)


def test_record_jobs_shuffle_only_to_remove_copies(spark, small):
    plan = plan_of(jobs.rekey_split(spark, small)[0])
    exchanges = [line for line in plan.splitlines() if re.match(r"\(\d+\) Exchange", line)]
    assert len(exchanges) == 1
