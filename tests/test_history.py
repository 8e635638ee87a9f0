"""The transaction table, the field profile, slow transactions and repaired
times, against plain versions on the smallest given tables."""

import datetime
import json
from collections import defaultdict
from pathlib import Path

import pytest

from tests.bruteforce import event_millis, iso_millis, judge, parse, plain_object, text
from tests.conftest import TOPIC_SCHEMA, topic_rows, write_table
from txnflow.plans import history, timing
from txnflow.plans.replay import json_array_scan


def millis(time):
    return int(time.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000 + 0.5)


@pytest.fixture(scope="module")
def small(data_dir):
    return str(Path(data_dir) / "sf0.001")


@pytest.fixture(scope="module")
def records(spark, small):
    """Topic records by partition and offset, each once."""
    return {(r["partition"], r["offset"]): r for r in spark.read.parquet(f"{small}/topic_records.parquet").collect()}


def test_history_holds_the_accepted_records_of_all_sources(spark, small, records):
    inputs = {("topic", f"txn-events/{p}", o): r["value"] for (p, o), r in records.items()}
    for r in spark.read.parquet(f"{small}/feed_lines.parquet").collect():
        inputs["lines", r["file_path"], r["byte_offset"]] = r["line"].removesuffix("\r").removeprefix("﻿")
    inputs |= {("arrays", r["file_path"], r["position"]): r["value"] for r in json_array_scan(spark, small).collect()}
    judged = {place: judge(value) for place, value in inputs.items()}

    out = history.run_transaction_history(spark, small)
    table = spark.read.parquet(f"{out}/transactions")
    found = {(r["source"], r["origin"], r["position"]): ((r["MERCHANT_NO"], r["DIV"], r["COUNTRY"]), millis(r["event_time"])) for r in table.collect()}
    assert found == {place: (info["parts"], info["millis"]) for place, (reason, info) in judged.items() if reason is None}
    rejects = {(r["source"], r["origin"], r["position"]): r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejects == {place: reason for place, (reason, _) in judged.items() if reason}
    assert {place[0] for place in rejects} == {"topic", "lines", "arrays"} and table.count() + len(rejects) == len(inputs)
    unread = spark.read.parquet(f"{out}/unreadable").count()
    readable = spark.read.parquet(f"{small}/array_files.parquet").toPandas()["body"].map(lambda body: parse(body)[0] == "not_object" and body.strip()[0] == "[")
    assert unread == (~readable).sum()

    # One day is read from its own files, of which a busy day has several.
    day = table.where("event_date = date'2024-06-03'")
    assert len(table.inputFiles()) > len({Path(f).parent for f in table.inputFiles()}) == 2
    assert "PartitionFilters: [isnotnull(event_date" in day._jdf.queryExecution().toString()


def test_field_profile(spark, tmp_path):
    # Made-up objects: nested and repeated names, a dotted one that reads like a nested one.
    values = ['{"a":1,"b":{"c":"x","d":{"e":null}}}', '{"a":1.0,"b.c":"y","b":{"c":"x"}}', '{"a":"1","a":true,"f":[{"g":1}],"b":{}}', "{}", "[1]", None, "{bad"]
    rows = topic_rows(values)
    write_table(tmp_path, "topic_records", rows + rows[:2], TOPIC_SCHEMA)
    found = {(r["field"], r["type"]): (r["records"], r["distinct_values"], r["first_seen"].second, r["last_seen"].second) for r in history.field_profile(spark, str(tmp_path)).collect()}
    assert found == {
        ("a", "number"): (2, 2, 0, 1), ("a", "boolean"): (1, None, 2, 2), ("b", "object"): (3, None, 0, 2), ("b.c", "string"): (2, 2, 0, 1),
        ("b.d", "object"): (1, None, 0, 0), ("b.d.e", "null"): (1, None, 0, 0), ("f", "array"): (1, None, 2, 2),
    }


def test_repaired_times_and_those_left(spark, small, records):
    broken = {place: r for place, r in records.items() if judge(r["value"])[0] == "bad_time"}
    partition_times = {(r["partition"], r["offset"]): millis(r["event_time"]) for r in timing.event_time_fallback(spark, small).where("fallback").collect()}
    expected = {}
    for place, r in broken.items():
        fields = parse(r["value"])[1]
        own, stripped = dict(fields).get("TRANSACTION_TIME"), None
        if isinstance(own, str):
            stripped = own
            while stripped.endswith("TEST"):
                stripped = stripped.removesuffix("TEST")
        time, repair = event_millis(stripped), "suffix"
        if time is None:
            time, repair = partition_times.get(place), "partition_time"
        if time is not None:
            expected[place] = (r["key"], plain_object(fields) | {"TRANSACTION_TIME": iso_millis(time)}, time, repair)
    out = history.run_repair_times(spark, small)
    found = spark.read.parquet(f"{out}/repaired").collect()
    assert {(r["partition"], r["offset"]): (r["key"], json.loads(r["value"], parse_int=float), millis(r["event_time"]), r["repair"]) for r in found} == expected
    assert all(judge(r["value"])[0] is None for r in found) and {r["repair"] for r in found} == {"suffix", "partition_time"}
    assert len(found) + spark.read.parquet(f"{out}/quarantine").count() == len(broken)


def test_slow_transactions(spark, small, records):
    days, accepted = defaultdict(list), []
    for place, r in records.items():
        reason, info = judge(r["value"])
        if reason is None:
            # NaN ranks above every number.
            rank = (info["measure"] != info["measure"], info["measure"])
            days[info["millis"] // 86_400_000, info["parts"]].append(rank)
            accepted.append((place, info, rank))
    expected = set()
    for place, info, rank in accepted:
        before = sorted(days.get((info["millis"] // 86_400_000 - 1, info["parts"]), []))
        if len(before) >= 5 and rank > before[-(-len(before) * 95 // 100) - 1]:
            expected.add((*place, len(before)))
    found = history.slow_transactions(spark, small, least_transactions=5)
    assert {(r["partition"], r["offset"], r["usual_transactions"]) for r in found.collect()} == expected and expected
