"""Objects edited as texts must come out as those edited as documents."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import topic_rows
from tests.test_plain_records import made_up_values
from txnflow.functions import jsondoc
from txnflow.operators import records as records_ops
from txnflow.operators import validate
from txnflow.plans import jobs

# Made-up transactions that are ordinary, nearly so, or hold the fields that a job sets.
WHOLE = '{"MERCHANT_NO":"1","TRANSACTION_TIME":"20240603000001000","DIV":"2","COUNTRY":"DE"'
ENDS = [
    "}", " }", ',"Status":"old","Description":null}', ',"Status":7,"x":"a,b}:{ é$1"}', ',"x":0.31,"y":0.30,"z":12.5}', ',"x":0.00001,"y":0.000001}', ',"x":1e3}', ',"x":-0}', ',"x":-1.5}',
    ',"x":123456789012345.12345}', ',"x":1234567890123456789012}', ',"x":0}', ',"x":00}', ',"x":true , "y" :\tfalse\n,"z":null}', ',"x":"a\\"b"}', ',"x":"\t"}', ',"DIV":"3"}', ',"x:":1,"x:":2}',
    ',"":1}', ',"é":1}', ',"x":"v",":y":1}', ',"x":[1]}', ',"x":{"DIV":1}}', ",}", ',"x":"  two  spaces "}', ',"x":"\x7f "}', ',"x":1.}', ',"x":.5}', "}}",
]
TIMES = ["20240603000001000", "null", "true", '"null"', '""', "0.5", '"$1\\\\"', '"a$1,}b"']


@pytest.fixture(scope="module")
def records(spark):
    values = [*made_up_values(), *[WHOLE + end for end in ENDS], *[WHOLE.replace('"20240603000001000"', t) + "}" for t in TIMES], '{"MERCHANT_NO": "1"}', '{"TRANSACTION_TIME":1}']
    rows = [{k: r[k] for k in ("key", "value", "topic", "partition", "offset")} for r in topic_rows(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")


def test_jobs_edit_texts_as_they_edit_documents(spark, records):
    dim = spark.createDataFrame([("12", 'a "$1" \\ b', None)], "Id string, Status string, Description string")
    work = {
        "suffix": jobs.suffix_fanout_outcomes,
        "fan_out": jobs.suffix_fanout_rows,
        "rekey": jobs.rekey_rows,
        "enrich": lambda df: jobs.enrichment_outcomes(jobs.judge_enrichment(df), dim),
    }
    for name, job in work.items():
        texts, documents = (sorted(map(str, job(df).collect())) for df in (jsondoc.with_plain(records), validate.with_document(records)))
        assert texts == documents, name


def test_only_unusual_records_become_documents(spark):
    values = [WHOLE + "}", WHOLE.replace(":", ": ") + ',"RESPONSE_TIME": 0.31 }', WHOLE + ',"x":[1]}', "{bad"]
    found = jsondoc.with_plain(spark.createDataFrame([(v,) for v in values], "value string")).select("reason", F.col("doc").isNotNull()).collect()
    assert [tuple(r) for r in found] == [(None, False), (None, False), (None, True), ("not_json", False)]


def test_suffixes_are_written_as_json(spark):
    for value, suffix in itertools.product((WHOLE + "}", WHOLE.replace('"20240603000001000"', "0.5") + "}"), ("TEST", "7", "$1 \\", '"é\n', "%s")):
        rows = jsondoc.with_plain(spark.createDataFrame([(value,)], "value string"))
        edited = records_ops.suffix_field(rows, "TRANSACTION_TIME", suffix, times=2).first()["value"]
        time = str(json.loads(value)["TRANSACTION_TIME"])
        assert json.loads(edited) == json.loads(value) | {"TRANSACTION_TIME": time + 2 * suffix}


def test_ordinary_objects_are_not_printed_anew(spark, capsys):
    """Each text is replaced once, and no field is taken out by a pattern of its own."""
    rows = jsondoc.with_plain(spark.createDataFrame([(WHOLE + "}",)], "value string"))
    rows.select(jsondoc.plain_text("DIV"), jsondoc.append_plain("DIV", "TEST")).explain()
    plan = capsys.readouterr().out
    assert "regexp_extract" not in plan and "to_json" not in plan.lower() and "structstojson" not in plan.lower()
