"""Whole jobs on a few made-up transactions and lookup lines."""

import json

import pyarrow as pa

from tests.conftest import TOPIC_SCHEMA, topic_rows, write_table
from txnflow.plans import jobs, lookups, records, timing

LINES_SCHEMA = pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), ("text", pa.string())])


def payment(division, seconds, time="2024-06-04 08:03:10.1234567", country="PT"):
    return json.dumps({"MERCHANT_NO": "55510007", "TRANSACTION_TIME": time, "DIV": division, "COUNTRY": country, "RESPONSE_TIME": seconds})


PAYMENTS = [payment("0042", "1.5"), payment("0042", 0.5), payment("0077", "2.25"), payment("0042", 4, country="NO"), payment("0099", None)]
STATUS_LINES = ["Id,Status,Description", '555100070042,P,"On hold, ask"', "555100070077,A,", "555100070077,D,Second row"]


def tables(folder, values):
    write_table(folder, "topic_records", topic_rows(values), TOPIC_SCHEMA)
    lines = [{"file_path": "status.csv", "line_no": k, "text": t} for k, t in enumerate(STATUS_LINES, 1)]
    write_table(folder, "lookup_lines", lines, LINES_SCHEMA)
    return str(folder)


def test_window_stats(spark, tmp_path):
    rows = timing.window_stats_five_min(spark, tables(tmp_path, PAYMENTS)).collect()
    found = {r["key"]: (r["count"], r["max"], r["avg"]) for r in rows}
    assert found["55510007:0042:PT"] == (2, 1.5, 1.0)
    assert found["55510007:0077:PT"] == (1, 2.25, 2.25)
    assert found["55510007:0042:NO"] == (1, 4.0, 4.0)
    assert {(r["window_start"].hour, r["window_start"].minute) for r in rows} == {(8, 0)}


def test_enrichment_takes_the_first_status(spark, tmp_path):
    folder = tables(tmp_path, PAYMENTS[:4] + [payment("0001", 1)])
    assert sorted(r["Status"] or "-" for r in lookups.lookup_enrich(spark, folder).collect()) == ["-", "A", "P", "P", "P"]
    values = [json.loads(r["value"]) for r in jobs.enrich_transactions(spark, folder).collect()]
    assert {v["TRANSACTION_TIME"] for v in values} == {"2024-06-04T08:03:10.123Z"}
    assert sorted(v["Description"] or "" for v in values) == ["", "", "On hold, ask", "On hold, ask", "On hold, ask"]
    assert list(values[0])[-2:] == ["Status", "Description"]


def test_timestamp_fix_writes_two_topics(spark, tmp_path):
    folder = tables(tmp_path, [payment("0042", 1, "20240604080310123"), "{bad"])
    found = {r["topic"]: json.loads(r["value"])["TRANSACTION_TIME"] for r in jobs.suffix_fanout(spark, folder).collect()}
    assert found == {"streams-test-2": "20240604080310123TEST", "stream-out": "20240604080310123TESTTEST"}


def test_rekey_and_message_job(spark, tmp_path):
    values = [*PAYMENTS[:4], "Message_a", "message_b", "MessageXc", " Message_d", "", None, "Message_straße ﬁ", "Message_x\ny"]
    folder = tables(tmp_path, values)
    keys = sorted(r["key"] for r in records.rekey_composite(spark, folder).collect())
    assert keys == ["55510007:0042:NO", "55510007:0042:PT", "55510007:0042:PT", "55510007:0077:PT"]
    assert sorted(r["value"] for r in jobs.message_upper(spark, folder).collect()) == ["MESSAGE_A", "MESSAGE_STRASSE FI", "MESSAGE_X\nY"]
    trace = sorted(r["line"] for r in jobs.peek_trace(spark, folder).collect())
    assert trace == ["Key : 11 Value : MESSAGE_STRASSE FI", "Key : 12 Value : MESSAGE_X\nY", "Key : 5 Value : MESSAGE_A"]
