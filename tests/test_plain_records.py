"""Records read without a document must be judged as those read with one."""

from pyspark.sql import functions as F

from txnflow.operators import validate

COLUMNS = ["value", "reason", "valid", "MERCHANT_NO", "DIV", "COUNTRY", "composite_key", "measure", "event_time"]
# Made-up contents of each field, as JSON.
KEYS = ['"7"', "7", "7.10", '"7.10"', "-0", "0", '"0"', "1e999", '"Infinity"', "null", '"null"', "true", '"true"', '""', '"a\\"b\\u00e9"', "{}", "[1]", '"{"', "1E3", "12345678901234567890123"]
MEASURES = ['"0.28"', "0.40", "-0", "-0.0", '"-0"', "1e999", '"Infinity"', '"NaN"', "true", '"true"', "false", "null", '" 5 "', '"5\\n"', '"x"', "1E-3", '"+.5"', "{}"]
TIMES = ['"2024-06-04 19:56:59.9171159"', '"20240604195659917"', "20240604195659917", "20240604195659917.0", '"2024-06-04T19:56:59+02:00"', '"2024-02-30 00:00:00"', "null", "true", '""']


def made_up_values():
    fields = {"MERCHANT_NO": '"1"', "DIV": '"2"', "COUNTRY": '"UK"', "RESPONSE_TIME": '"0.5"', "TRANSACTION_TIME": TIMES[0]}
    cases = [("MERCHANT_NO", KEYS), ("DIV", KEYS), ("RESPONSE_TIME", MEASURES), ("TRANSACTION_TIME", TIMES)]
    rows = [fields | {name: content} for name, contents in cases for content in contents]
    rows += [{k: v for k, v in fields.items() if k != name} for name in fields]
    texts = ["{" + ",".join(f'"{k}": {v}' for k, v in row.items()) + "}" for row in rows]
    whole = texts[0]
    more = [whole[:-1] + end for end in (',"DIV":"9"}', ',"DIV":null}', ',"x":01}', ',"x":"\\q"}', ',"x":"\t"}', ',"__corrupt":"1"}', ',}', "", "} x", "}}", ',"x":{"DIV":"8"}}')]
    return [*texts, *more, f" {whole}\n", f"[{whole}]", "{}", "", " ", "7", None]


def test_records_are_judged_alike_with_and_without_a_document(spark):
    records = spark.createDataFrame([(v,) for v in made_up_values()], "value string")
    for time_field in (validate.TIME, None):
        whole = validate.transactions(records, time_field).select(*COLUMNS).collect()
        narrow = validate.transactions(records, time_field, columns=COLUMNS).collect()
        assert [str(r) for r in narrow if r["valid"]] == [str(r) for r in whole if r["valid"]]
        assert [(r["value"], r["reason"]) for r in narrow] == [(r["value"], r["reason"]) for r in whole]


def test_only_unusual_records_are_parsed_into_documents(spark, data_dir):
    topic = spark.read.parquet(f"{data_dir}/sf0.001/topic_records.parquet")
    plain = validate.with_plain_fields(topic)
    assert plain.where(F.col("__rest").isNotNull()).count() < 0.2 * topic.count()
