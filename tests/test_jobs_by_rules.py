"""Record jobs over the smallest given tables against the straightforward
single-machine rules: texts, edits, lookups and replays."""

import collections
import json
from pathlib import Path

import duckdb
import pytest

from tests import bruteforce as B
from txnflow.plans import jobs, lookups, records, replay, timing

KEY_FIELDS = ["MERCHANT_NO", "DIV", "COUNTRY"]


@pytest.fixture(scope="module")
def small(data_dir):
    return str(Path(data_dir) / "sf0.001")


@pytest.fixture(scope="module")
def topic(small):
    return duckdb.connect().execute(
        f"""SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
            FROM '{small}/topic_records.parquet'"""
    ).fetchall()


def objects(topic):
    for t, p, o, k, v in topic:
        reason, pairs = B.parse(v)
        if reason is None:
            yield (t, p, o), k, v, pairs


def test_source_json_texts(spark, small, topic):
    got = {(r.topic, r.partition, r.offset): r for r in records.source_json(spark, small).collect()}
    expected = dict()
    for rid, key, value, pairs in objects(topic):
        fields = dict(pairs)
        row = {}
        for name in records.PAYLOAD_FIELDS:
            text = B.text(pairs, name) if name in fields and fields[name] is not None else None
            row[name] = text
        expected[rid] = row
    assert got.keys() == expected.keys()
    for rid, row in expected.items():
        for name, text in row.items():
            if text == "":
                continue
            assert got[rid][name] == text, (rid, name)


def test_rekey_and_suffix_edits(spark, small, topic):
    rekeyed = {(r.topic, r.partition, r.offset): r.key for r in records.rekey_composite(spark, small).collect()}
    edited = {(r.topic, r.partition, r.offset): r.value for r in records.map_field_suffix(spark, small).collect()}
    exp_keys, exp_edits = {}, {}
    for rid, key, value, pairs in objects(topic):
        fields = dict(pairs)
        if all(f in fields for f in KEY_FIELDS):
            exp_keys[rid] = ":".join(B.text(pairs, f) for f in KEY_FIELDS)
        if "TRANSACTION_TIME" in fields:
            doc = B.plain_object(pairs)
            doc["TRANSACTION_TIME"] = B.text(pairs, "TRANSACTION_TIME") + "TEST"
            exp_edits[rid] = doc
    assert rekeyed == exp_keys
    assert edited.keys() == exp_edits.keys()
    for rid, doc in exp_edits.items():
        assert B.loads_plain(edited[rid]) == doc
        assert list(json.loads(edited[rid])) == list(doc)


def test_normalized_times(spark, small, topic):
    got = {(r.topic, r.partition, r.offset): B.loads_plain(r.value) for r in records.normalize_time(spark, small).collect()}
    expected = {}
    for rid, key, value, pairs in objects(topic):
        millis = B.event_millis(B.time_text(pairs))
        if millis is not None:
            doc = B.plain_object(pairs)
            doc["TRANSACTION_TIME"] = B.iso_millis(millis)
            expected[rid] = doc
    assert got == expected


def test_lookup_jobs(spark, small, topic):
    lines = duckdb.connect().execute(
        f"SELECT DISTINCT file_path, line_no, text FROM '{small}/lookup_lines.parquet' ORDER BY file_path, line_no"
    ).fetchall()
    rows = [(fp, n, *B.csv_fields(t)) for fp, n, t in lines if n != 1 and t != "" and len(B.csv_fields(t)) == 3]
    assert sorted(tuple(r) for r in lookups.lookup_scan(spark, small).collect()) == sorted(rows)
    first = {}
    for fp, n, i, status, description in rows:
        first.setdefault(i, (status, description))
    expected = {}
    for t, p, o, k, v in topic:
        reason, info = B.judge(v)
        if reason is None:
            _, pairs = B.parse(v)
            ident = B.text(pairs, "MERCHANT_NO") + B.text(pairs, "DIV")
            expected[(t, p, o)] = (ident, *first.get(ident, (None, None)))
    got = {(r.topic, r.partition, r.offset): (r.Id, r.Status, r.Description) for r in lookups.lookup_enrich(spark, small).collect()}
    assert got == expected


def test_enrich_transactions(spark, small, topic):
    snapshot = {r.Id: (r.Status, r.Description) for r in lookups.lookup_snapshot(spark, small).collect()}
    expected = collections.Counter()
    for rid, key, value, pairs in objects(topic):
        fields = dict(pairs)
        millis = B.event_millis(B.time_text(pairs))
        if "MERCHANT_NO" not in fields or "DIV" not in fields or millis is None:
            continue
        doc = B.plain_object(pairs)
        doc["TRANSACTION_TIME"] = B.iso_millis(millis)
        doc["Status"], doc["Description"] = snapshot.get(B.text(pairs, "MERCHANT_NO") + B.text(pairs, "DIV"), (None, None))
        expected[(key, json.dumps(doc, sort_keys=True))] += 1
    got = collections.Counter(
        (r.key, json.dumps(B.loads_plain(r.value), sort_keys=True)) for r in jobs.enrich_transactions(spark, small).collect()
    )
    assert got == expected


def test_array_files(spark, small):
    files = duckdb.connect().execute(f"SELECT file_path, body FROM '{small}/array_files.parquet'").fetchall()
    expected = set()
    for path, body in files:
        try:
            items = json.loads(body, parse_constant=B._reject_constant)
        except ValueError:
            continue
        if isinstance(items, list):
            expected |= {(path, i + 1, json.dumps(x, sort_keys=True)) for i, x in enumerate(items) if isinstance(x, dict)}
    got = {(r.file_path, r.position, json.dumps(json.loads(r.value), sort_keys=True)) for r in replay.json_array_scan(spark, small).collect()}
    assert got == expected


def test_stamped_replay(spark, small):
    lines = duckdb.connect().execute(
        f"SELECT DISTINCT file_path, byte_offset, line FROM '{small}/feed_lines.parquet' ORDER BY file_path, byte_offset"
    ).fetchall()
    expected, current, number = set(), None, 0
    for path, _, line in lines:
        number = number + 1 if path == current else 1
        current = path
        text = line[:-1] if line.endswith("\r") else line
        reason, pairs = B.parse(text[1:] if text.startswith("\ufeff") else text)
        if reason is None:
            doc = B.plain_object(pairs)
            doc["TRANASACTION_TIME"] = replay.DEFAULT_STAMP
            expected.add((path, str(number), number.to_bytes(4, "big"), json.dumps(doc, sort_keys=True)))
    got = {
        (r.file_path, r.key, bytes(r.key_bytes), json.dumps(B.loads_plain(r.value), sort_keys=True))
        for r in replay.ingest_stamped(spark, small).collect()
    }
    assert got == expected


def test_late_marks(spark, small, topic):
    accepted = []
    for t, p, o, k, v in sorted(topic, key=lambda r: (r[0], r[1], r[2])):
        reason, info = B.judge(v)
        if reason is None:
            accepted.append((t, p, o, info["millis"]))
    stream, expected = {}, {}
    for t, p, o, millis in accepted:
        stream[(t, p)] = max(stream.get((t, p), millis), millis)
        start = millis // 60_000 * 60_000
        expected[(t, p, o)] = start + 70_000 > stream[(t, p)]
    got = {(r.topic, r.partition, r.offset): r.kept for r in timing.late_data_filter(spark, small).collect()}
    assert got == expected


def test_line_numbers_do_not_depend_on_slices(spark, small):
    lines = spark.read.parquet(f"{small}/feed_lines.parquet").dropDuplicates(["file_path", "byte_offset"])
    whole = {(r.file_path, r.byte_offset): r.line_no for r in replay.numbered_lines(lines).collect()}
    sliced = {(r.file_path, r.byte_offset): r.line_no for r in replay.numbered_lines(lines, slice_bytes=1000).collect()}
    assert whole == sliced
