"""Transaction time parsing and formatting as column expressions.

Accepted forms of ``TRANSACTION_TIME`` (the whole text must match):

* 17 digits ``yyyyMMddHHmmssSSS``, read as UTC;
* ``yyyy-MM-dd HH:mm:ss`` with an optional dot and 1 to 9 fraction digits,
  read as UTC;
* ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction, then ``Z`` or an offset
  ``+HH:MM`` / ``-HH:MM``.

Dates and times must be real (month 01-12, a valid day, hour 00-23, minute
and second 00-59). The instant is truncated down to whole milliseconds.
Spark's datetime patterns cannot take an optional fraction of 1 to 9 digits
or reject trailing text on their own, so each form's shape is checked by a
regular expression, the text is rewritten into one fixed form, and that is
parsed strictly (``try_to_timestamp``), which rejects impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TIME = r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
_CLOCK = r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:\.([0-9]{1,9}))?"

# Space-separated, zoneless form; the compact form is rewritten into it.
SPACED = "^" + _DATE_TIME + " " + _CLOCK + r"\z"
# ISO-8601 form with a zone.
ISO_ZONED = "^" + _DATE_TIME + "T" + _CLOCK + r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{3})\z"

# Output form of normalize_time: ISO-8601 UTC with milliseconds.
ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


# Every accepted form is rewritten into this one before parsing.
LOCAL_MILLIS = "yyyy-MM-dd HH:mm:ss.SSS"


def _local_millis(date_time: Column) -> Column:
    """``yyyy-MM-dd?HH:mm:ss[.fraction]`` as ``yyyy-MM-dd HH:mm:ss.SSS``, the
    fraction cut (not rounded) to milliseconds."""
    return F.concat(
        F.substring(date_time, 1, 10), F.lit(" "), F.substring(date_time, 12, 8), F.lit("."),
        F.rpad(F.substring(date_time, 21, 3), 3, "0"),
    )


def _compact_local(text: Column) -> Column:
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n)

    return F.concat(
        part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit(" "),
        part(9, 2), F.lit(":"), part(11, 2), F.lit(":"), part(13, 2), F.lit("."), part(15, 3),
    )


def _zone_seconds(text: Column) -> Column:
    """Offset of an ISO text ending in ``Z`` or ``+HH:MM`` / ``-HH:MM``."""
    zone = F.substring(text, -6, 6)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    seconds = sign * (F.substring(zone, 2, 2).try_cast("int") * 3600 + F.substring(zone, 5, 2).try_cast("int") * 60)
    return F.when(text.endswith("Z"), F.lit(0)).otherwise(seconds)


def _without_zone(text: Column) -> Column:
    return F.when(text.endswith("Z"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(
        F.substring(text, F.lit(1), F.length(text) - 6)
    )


def parse_event_time(text: Column) -> Column:
    """Event time from any accepted form; NULL when the text does not parse.

    The shape is checked by one regular expression per form; the text is then
    rewritten into ``yyyy-MM-dd HH:mm:ss.SSS`` and parsed strictly, which
    rejects impossible dates. ``text`` should be a plain column: it is read
    several times. The session time zone must be UTC (see ``configure``).
    """
    # The length or the eleventh character tells which form a text can have.
    zoned = (F.substring(text, 11, 1) == "T") & text.rlike(ISO_ZONED)
    local = (
        F.when((F.length(text) == 17) & text.rlike(COMPACT), _compact_local(text))
        .when((F.substring(text, 11, 1) == " ") & text.rlike(SPACED), _local_millis(text))
        .when(zoned, _local_millis(_without_zone(text)))
    )
    instant = F.try_to_timestamp(local, F.lit(LOCAL_MILLIS))
    shift = F.when(zoned, _zone_seconds(text)).otherwise(F.lit(0))
    return F.when(shift == 0, instant).otherwise(
        F.timestamp_millis(F.unix_millis(instant) - shift.cast("long") * 1000)
    )


def parse_iso_strict(text: Column) -> Column:
    """Event time only from ISO-8601 instants with a zone."""
    return F.when(text.rlike(ISO_ZONED), parse_event_time(text))


def with_event_time(df, text: Column, out_col: str = "event_time", strict_iso: bool = False):
    """Add ``out_col`` parsed from ``text``, staging the text in its own column
    so that the expressions read a computed value once."""
    staged = df.withColumn("__time_text", text)
    parser = parse_iso_strict if strict_iso else parse_event_time
    return staged.withColumn(out_col, parser(F.col("__time_text"))).drop("__time_text")


def format_iso_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC (the session zone must be UTC)."""
    return F.date_format(ts, ISO_MILLIS_UTC)
