"""Texts that end in line breaks, nested fields of the same name, and tables
stored as folders of part files. All values are made up for the tests."""

from pyspark.sql import functions as F
from txnflow.functions import jsondoc, timefmt
from txnflow.operators import sinks
from txnflow.plans import records
from txnflow.sources.lookup import split_csv_line


def test_times_must_match_to_the_last_character(spark):
    texts = ["2024-06-03 10:00:00", "2024-06-03T10:00:00Z", "20240603100000000", "2024-06-03T10:00:00+01:00"]
    df = spark.createDataFrame([(t + end,) for t in texts for end in ("", "\n", " ")], "t string")
    found = timefmt.with_event_time(df, F.col("t")).collect()
    assert [r["event_time"] is not None for r in found] == [True, False, False] * 4


def test_text_after_a_flat_object_is_rejected(spark):
    values = ['{"a":1}', '{"a":1}\n', '{"a":1} ', '{"a":[1]} ', '{"a":1}\u0085']
    found = {}
    for k, value in enumerate(values):
        df = spark.createDataFrame([(value,)], "value string")
        trimmed = F.regexp_replace("value", r"\A[ \t\n\r]+|[ \t\n\r]+\z", "")
        parsed = F.from_json(trimmed, jsondoc.DOC_TYPE, jsondoc.PARSE_OPTIONS)
        found[k] = df.select(jsondoc.value_reason(F.col("value"), trimmed, parsed)).first()[0]
    assert list(found.values()) == [None, None, "not_json", "not_json", "not_json"]


def test_numbers_of_nested_fields_are_not_taken(spark):
    raws = ['{"N":10,"T":{"N":1e1}}', '{"T":[{"N":1e1}],"N": 10,"S":"x{","U":"}"}', '{"N":1.0e1}', '{"S":"[\\"","N":10.0,"T":{"a":{"N":10}}}']
    for depth in (3, 4, 20):
        nested = '{"N":1e1,"a":' * depth + '["}"]' + "}" * depth
        raws += ['{"x":%s,"N":10}' % nested, '{"N":10 ,"x":[%s]}' % nested]
    df = spark.createDataFrame([(r,) for r in raws], "raw string").withColumn("doc", F.from_json("raw", jsondoc.DOC_TYPE, jsondoc.PARSE_OPTIONS))
    assert [r[0] for r in df.select(jsondoc.number_text(F.col("raw"), F.col("doc"), "N")).collect()] == ["10", "10", "1.0e1", "10.0"] + ["10"] * 6


def test_first_field_of_a_line_may_be_empty(spark):
    df = spark.createDataFrame([(",A,desc",), ('"",A,"x, ""y"""',), ("1,,",)], "t string")
    assert [r[0] for r in df.select(split_csv_line(F.col("t"))).collect()] == [["", "A", "desc"], ["", "A", 'x, "y"'], ["1", "", ""]]


def test_trace_lines_keep_line_breaks(spark, tmp_path):
    lines = ["a\nb", "c\r\nd", "back\\slash \\n", "plain", ""]
    sinks.write_text_lines(spark.createDataFrame([(x,) for x in lines], "line string"), "line", str(tmp_path / "t"))
    assert sorted(r["line"] for r in sinks.read_text_lines(spark, str(tmp_path / "t")).collect()) == sorted(lines)
