"""Per-record operators on keyed records: filters, value edits, re-keying,
fan-out and trace lines.

Each takes and returns a DataFrame, works the same on batch and streaming
input, and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions import jsondoc, timefmt

MISSING_FIELD = "missing_field"
MISSING_TIME = "missing_time"


def filter_prefix(df: DataFrame, prefix: str = "Message_", value_col: str = "value") -> DataFrame:
    """Keep rows whose value starts with ``prefix``, character for character.

    ``startswith`` compares literally: case matters and ``_`` is not a
    wildcard, unlike LIKE. NULL values never match.
    """
    return df.filter(F.col(value_col).startswith(F.lit(prefix)))


def upper_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Upper-case the whole value with full Unicode case mapping."""
    return df.withColumn(value_col, F.upper(F.col(value_col)))


def trace_line(key: Column, value: Column) -> Column:
    """``Key : <key> Value : <value>``; NULL prints as ``null``."""
    return F.concat(
        F.lit("Key : "), F.coalesce(key, F.lit("null")), F.lit(" Value : "), F.coalesce(value, F.lit("null"))
    )


def suffixed_text(raw: Column, doc: Column, field: str, suffix: str, times: int = 1, json: Column | None = None) -> Column:
    return F.concat(jsondoc.key_text(raw, doc, field, json), F.lit(suffix * times))


def suffix_field(
    df: DataFrame, field: str = "TRANSACTION_TIME", suffix: str = "TEST", times: int = 1, out_col: str = "value"
) -> DataFrame:
    """Replace ``field`` by the JSON string of its text followed by ``suffix``
    (``times`` over), keeping every other field. Rows need ``value`` and a
    parsed ``doc`` that holds the field."""
    # The text has a column of its own, so that it is computed once per row and not
    # once for every field of the document.
    df = jsondoc.with_field_json(df, [field])
    text = suffixed_text(F.col("value"), F.col("doc"), field, suffix, times, F.col(f"__json_{field}"))
    variant = F.when(F.col("doc").isNotNull(), jsondoc.string_variant(F.col("__text")))
    staged = df.withColumn("__text", text).withColumn("__variant", variant)
    json = jsondoc.compact_json(jsondoc.set_field(F.col("doc"), field, F.col("__variant")))
    if jsondoc.PLAIN in df.columns:
        json = F.coalesce(jsondoc.append_plain(field, suffix * times), json)
    return staged.withColumn(out_col, json).drop("__text", "__variant", f"__json_{field}")


def normalized_time_doc(doc: Column, event_time: Column, field: str = "TRANSACTION_TIME") -> Column:
    """The document with ``field`` rewritten as ISO-8601 UTC milliseconds."""
    return jsondoc.set_field(doc, field, jsondoc.string_variant(timefmt.format_iso_millis(event_time)))


def rekey(df: DataFrame) -> DataFrame:
    """Key each transaction by ``MERCHANT_NO:DIV:COUNTRY``; the value is kept.

    Rows need the key field texts (``validate.with_key_fields``); the field
    texts are joined with no escaping, case and white space kept.
    """
    return df.withColumn("key", F.col("composite_key"))


def fan_out(df: DataFrame, topics: tuple[str, ...], value_cols: tuple[str, ...] | None = None) -> DataFrame:
    """Send every row down each branch: one output row per (row, topic).

    One pass over the input: each row becomes an array of per-branch structs
    that is exploded, so both branches share a single scan.
    ``value_cols`` gives, per branch, the column holding its value.
    """
    value_cols = value_cols or tuple("value" for _ in topics)
    branches = F.array(
        *[
            F.struct(F.lit(t).alias("__topic"), F.col(v).alias("__value"))
            for t, v in zip(topics, value_cols)
        ]
    )
    return (
        df.withColumn("__branch", F.explode(branches))
        .withColumn("out_topic", F.col("__branch.__topic"))
        .withColumn("out_value", F.col("__branch.__value"))
        .drop("__branch")
    )
