"""Jobs that write accepted and rejected records apart do each record's work once."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import TOPIC_SCHEMA, topic_rows, write_table
from txnflow.functions import jsondoc
from txnflow.operators import lateness, validate
from txnflow.plans import jobs, records
from txnflow.sources import topic

# Made-up transactions: one accepted, one without a time, one that is no JSON.
VALUES = ['{"MERCHANT_NO":"1","Status":"old","TRANSACTION_TIME":"20240603000001000","DIV":"2","COUNTRY":"DE","RESPONSE_TIME":1}', '{"MERCHANT_NO":"1"}', "{bad"]


@pytest.fixture()
def folder(tmp_path):
    write_table(tmp_path, "topic_records", topic_rows(VALUES), TOPIC_SCHEMA)
    return str(tmp_path)


def test_copies_of_a_large_topic_are_removed_by_more_tasks(spark, tmp_path, monkeypatch):
    rows = topic_rows([str(i) for i in range(100)])
    write_table(tmp_path, "topic_records", rows + rows[:20], TOPIC_SCHEMA)
    monkeypatch.setattr(topic, "RECORDS_PER_TASK", 10, raising=False)
    records = topic.read_records(spark, str(tmp_path))
    assert records.rdd.getNumPartitions() == 12 and sorted(int(r["value"]) for r in records.collect()) == list(range(100))


@pytest.mark.parametrize("query", [
    records.map_upper,
    jobs.sink_fail_fast,
    records.sink_json,
    jobs.sink_skip_rejected,
    records.skip_malformed,
    records.source_json_open,
    records.source_text,
    jobs.suffix_fanout,
])
def test_copies_are_removed_after_dealing_out_the_topic(spark, tmp_path, monkeypatch, query):
    write_table(tmp_path, "topic_records", topic_rows([str(i) for i in range(30)]) * 2, TOPIC_SCHEMA)
    monkeypatch.setattr(topic, "RECORDS_PER_TASK", 50)
    # No task removes copies from what it reads of a file, whose size has no bound.
    plan = query(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


def test_fields_are_set_in_place_and_appended_in_order(spark):
    df = validate.with_document(spark.createDataFrame([(v,) for v in VALUES], "value string"))
    edited = jsondoc.set_fields(df, {"Status": F.lit("new"), "b": F.lit(None).cast("string"), "a": F.lit('"')})
    found = [r[0] for r in edited.select(jsondoc.compact_json(F.col("doc"))).collect()]
    assert list(json.loads(found[0]).items()) == [
        ("MERCHANT_NO", "1"), ("Status", "new"), ("TRANSACTION_TIME", "20240603000001000"), ("DIV", "2"), ("COUNTRY", "DE"), ("RESPONSE_TIME", 1), ("b", None), ("a", '"'),
    ]
    assert found[1] == '{"MERCHANT_NO":"1","Status":"new","b":null,"a":"\\""}' and found[2] is None


def test_dead_letters_read_key_fields_once(spark, folder, monkeypatch):
    calls = []
    with_key_fields = validate.with_key_fields
    monkeypatch.setattr(validate, "with_key_fields", lambda *a, **k: calls.append(a) or with_key_fields(*a, **k))
    letters = {(r["job"], r["offset"]): r["reason"] for r in jobs.dead_letters(spark, folder).collect()}
    assert len(calls) == 1 and letters == {
        ("suffix_fanout", 1): "missing_time", ("rekey_transactions", 1): "missing_div", ("enrich_transactions", 1): "missing_div",
        **{(job, 2): "not_json" for job in ("suffix_fanout", "rekey_transactions", "enrich_transactions")},
    }


def test_offset_buckets_stay_small(spark):
    # A task sorts a whole bucket of a partition, so one may hold few records.
    rows = spark.range(0, 1 << 18, 1 << 10).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    assert lateness.with_offset_bucket(rows).select(lateness.BUCKET).distinct().count() >= 4
