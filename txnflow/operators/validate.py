"""Record validation: malformed values, missing fields, unreadable times.

``transactions`` turns deduplicated topic records into one row per record
with a validity flag, the first failing reason and the typed fields every
downstream job needs, all derived from a single JSON parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import jsondoc, measure, timefmt

MERCHANT = "MERCHANT_NO"
DIV = "DIV"
COUNTRY = "COUNTRY"
MEASURE = "RESPONSE_TIME"
TIME = "TRANSACTION_TIME"
STAMP = "TRANASACTION_TIME"  # (sic) the field replay producers stamp

# Reasons after the four value reasons of jsondoc, in the order they apply.
MISSING_MERCHANT = "missing_merchant"
MISSING_DIV = "missing_div"
MISSING_COUNTRY = "missing_country"
MISSING_MEASURE = "missing_measure"
BAD_TIME = "bad_time"


def with_document(df: DataFrame, value_col: str = "value", fenced: bool = True) -> DataFrame:
    """Add ``reason`` (value reasons only) and ``doc``."""
    return jsondoc.with_parsed(df, value_col, fenced=fenced)


def key_reason(df: DataFrame) -> F.Column:
    return (
        F.when(~jsondoc.holds(df, MERCHANT), F.lit(MISSING_MERCHANT))
        .when(~jsondoc.holds(df, DIV), F.lit(MISSING_DIV))
        .when(~jsondoc.holds(df, COUNTRY), F.lit(MISSING_COUNTRY))
    )


def _plain_or(df: DataFrame, name: str, text: F.Column) -> F.Column:
    """A field's text from a plain object, or else from the document."""
    return F.coalesce(jsondoc.plain_text(name), text) if jsondoc.PLAIN in df.columns else text


def with_key_fields(df: DataFrame, raw_col: str = "value", doc_col: str = "doc") -> DataFrame:
    """Add the texts of the three key fields and the composite key."""
    raw, doc = F.col(raw_col), F.col(doc_col)
    df = jsondoc.with_field_json(df, [MERCHANT, DIV, COUNTRY], doc_col)
    texts = {
        name: _plain_or(df, name, jsondoc.key_text(raw, doc, name, F.col(f"__json_{name}"))) for name in (MERCHANT, DIV, COUNTRY)
    }
    df = df.withColumns(texts).drop(*[f"__json_{n}" for n in (MERCHANT, DIV, COUNTRY)])
    return df.withColumn("composite_key", F.concat_ws(":", MERCHANT, DIV, COUNTRY))


def with_time_field(
    df: DataFrame, field: str = TIME, out_col: str = "event_time", strict_iso: bool = False,
    raw_col: str = "value", doc_col: str = "doc",
) -> DataFrame:
    """Add ``out_col`` parsed from a time field of the document."""
    raw, doc = F.col(raw_col), F.col(doc_col)
    df = jsondoc.with_field_json(df, [field], doc_col)
    js = F.col(f"__json_{field}")
    if strict_iso:
        text = F.when(jsondoc.field_kind(doc, field, js) == "string", jsondoc.string_value(doc, field))
    else:
        text = _plain_or(df, field, jsondoc.time_text(raw, doc, field, js))
    return timefmt.with_event_time(df, text, out_col, strict_iso=strict_iso).drop(f"__json_{field}")


def with_measure(df: DataFrame, field: str = MEASURE, out_col: str = "measure", doc_col: str = "doc") -> DataFrame:
    df = jsondoc.with_field_json(df, [field], doc_col)
    return df.withColumn(out_col, measure.measure(F.col(doc_col), field, F.col(f"__json_{field}"))).drop(
        f"__json_{field}"
    )


def _surely_written(text) -> F.Column:
    """True for a text that no number has once it is printed anew, unless it was
    written just so."""
    return ~text.contains(".") & ~text.isin("0", '"Infinity"', '"-Infinity"')


def with_plain_fields(df: DataFrame, time_field: str | None = TIME) -> DataFrame:
    """Add ``__plain``, true for values whose fields can be read as mere texts:
    flat objects with all fields and an ordinary measure, as nearly all records
    are. ``__texts`` holds the fields, and ``__rest`` the values of all others."""
    names = [MERCHANT, DIV, COUNTRY, MEASURE, *([time_field] if time_field else [])]
    df = df.withColumn("__texts", jsondoc.flat_texts(F.col("value"), names))
    text = F.col("__texts").getField
    plain = F.col("__texts").isNotNull() & text(jsondoc.CORRUPT).isNull()
    for name in (MERCHANT, DIV, COUNTRY):
        plain &= _surely_written(text(name))
    # A negative zero keeps its sign only in a string.
    plain &= text(MEASURE).rlike(measure.DECIMAL_NUMERAL) & ~text(MEASURE).startswith("-")
    if time_field:
        plain &= text(time_field).isNotNull()
    df = df.withColumn("__plain", F.coalesce(plain, F.lit(False)))
    return df.withColumn("__rest", F.when(~F.col("__plain"), F.col("value")))


def _narrow_transactions(records: DataFrame, time_field: str | None) -> DataFrame:
    """Key fields, measure, event time and ``reason`` of the value, without the
    document. Only values that need it are parsed into one."""
    raw, doc, plain = F.col("__rest"), F.col("doc"), F.col("__plain")
    text = F.col("__texts").getField
    df = with_key_fields(with_document(with_plain_fields(records, time_field), "__rest", fenced=False), "__rest")
    df = with_measure(df)
    df = df.withColumns({name: F.when(plain, text(name)).otherwise(F.col(name)) for name in (MERCHANT, DIV, COUNTRY)})
    df = df.withColumns({
        "composite_key": F.concat_ws(":", MERCHANT, DIV, COUNTRY),
        "measure": F.when(plain, text(MEASURE).cast("double")).otherwise(F.col("measure")),
        "reason": F.when(~plain, F.col("reason")),
    })
    if time_field is None:
        return df.withColumn("event_time", F.lit(None).cast("timestamp"))
    df = jsondoc.with_field_json(df, [time_field])
    time = F.when(plain, text(time_field)).otherwise(jsondoc.time_text(raw, doc, time_field, F.col(f"__json_{time_field}")))
    return timefmt.with_event_time(df, time)


def transactions(
    records: DataFrame,
    time_field: str | None = TIME,
    require_measure: bool = True,
    fenced: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Judge every record against the transaction rules.

    Adds ``reason`` (NULL when valid), ``valid``, ``doc``, the key field texts,
    ``composite_key``, ``measure`` and ``event_time``. With ``time_field``
    None, the time is not checked (jobs timed by the record timestamp).
    ``columns`` names the only columns to return, so that no others are copied
    through the fence; without ``doc`` among them, ordinary records are read
    without building one.
    """
    if columns is not None and "doc" not in columns:
        df = _narrow_transactions(records, time_field)
    else:
        df = with_measure(with_key_fields(with_document(records, fenced=fenced and columns is None)))
        if time_field is not None:
            df = with_time_field(df, time_field)
        else:
            df = df.withColumn("event_time", F.lit(None).cast("timestamp"))
    reason = F.coalesce(F.col("reason"), key_reason(df))
    if require_measure:
        reason = F.coalesce(reason, F.when(F.col("measure").isNull(), F.lit(MISSING_MEASURE)))
    if time_field is not None:
        reason = F.coalesce(reason, F.when(F.col("event_time").isNull(), F.lit(BAD_TIME)))
    judged = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    if columns is not None:
        judged = judged.select(*columns)
    return jsondoc.fence(judged) if fenced else judged
