"""Time parsing, formatting and calendar parts that never depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# yyyy-MM-dd, a space or T, HH:mm:ss and an optional fraction of up to nine digits.
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"

# English three-letter month abbreviations, January to December, as C ctime() prints them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# ctime() text: weekday, month, day padded to two places with a blank, HH:mm:ss, four-digit year.
_CTIME_SHAPE = r"^[A-Za-z]{3} ([A-Z][a-z]{2}) ( [1-9]|[12][0-9]|3[01]) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([0-9]{4})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_ntz(text) -> Column:
    """ISO-like text to timestamp_ntz; the fraction is cut to microseconds; any other text is null."""
    text = _col(text)
    return F.when(text.rlike(_ISO_SHAPE), text.try_cast("timestamp_ntz"))


def parse_zulu_ntz(text) -> Column:
    """ISO-8601 UTC text ending in Z (6 or 9 fraction digits) to a zone-less UTC timestamp_ntz."""
    text = _col(text)
    return parse_iso_ntz(F.regexp_replace(text, r"Z\z", ""))


def parse_ctime(text) -> Column:
    """C ctime() text such as 'Fri Mar  1 03:07:44 2024' to timestamp_ntz; null when malformed.

    The weekday name is not checked. The month is looked up by its English abbreviation, so the
    result never depends on the session locale or zone.
    """
    text = _col(text)
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.element_at(months, F.regexp_extract(text, _CTIME_SHAPE, 1))
    iso = F.format_string(
        "%s-%02d-%02d %s",
        F.regexp_extract(text, _CTIME_SHAPE, 4),
        month,
        F.trim(F.regexp_extract(text, _CTIME_SHAPE, 2)).cast("int"),
        F.regexp_extract(text, _CTIME_SHAPE, 3),
    )
    return F.when(text.rlike(_CTIME_SHAPE) & month.isNotNull(), iso.try_cast("timestamp_ntz"))


def parse_day_first(text) -> Column:
    """'d/M/yyyy H:mm' text (one- or two-digit fields) to timestamp_ntz; null when malformed."""
    text = _col(text)
    shape = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
    iso = F.format_string(
        "%s-%02d-%02d %02d:%s:00",
        F.regexp_extract(text, shape, 3),
        F.regexp_extract(text, shape, 2).cast("int"),
        F.regexp_extract(text, shape, 1).cast("int"),
        F.regexp_extract(text, shape, 4).cast("int"),
        F.regexp_extract(text, shape, 5),
    )
    return F.when(text.rlike(shape), iso.try_cast("timestamp_ntz"))


def parse_plain_ntz(text) -> Column:
    """Exactly 'yyyy-MM-dd HH:mm:ss' to timestamp_ntz; null otherwise."""
    text = _col(text)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return F.when(text.rlike(shape), text.try_cast("timestamp_ntz"))


def to_local_time(utc_ntz, zone) -> Column:
    """Zone-less UTC time to wall-clock time in the row's IANA ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(utc_ntz))


def dow_name(ts) -> Column:
    """English three-letter weekday (Mon to Sun) of a wall-clock time."""
    return F.dayname(F.to_date(_col(ts)))


def minutes_between(a, b) -> Column:
    """Minute boundaries crossed from ``a`` to ``b`` (10:00:59 to 10:01:00 is 1), zone-free."""
    a, b = _col(a), _col(b)
    return (
        F.datediff(F.to_date(b), F.to_date(a)) * 1440
        + (F.hour(b) - F.hour(a)) * 60
        + (F.minute(b) - F.minute(a))
    ).cast("bigint")


def minute_index(ts) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the wall-clock time ``ts``, from its date, hour and
    minute fields; never decreases as ``ts`` grows."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def epoch_micros(ts: str, df: DataFrame) -> Column:
    """Microseconds since 1970 of the column ``ts`` of ``df``; a time without a zone is UTC."""
    if isinstance(df.schema[ts].dataType, T.TimestampType):
        return F.unix_micros(ts)
    return minute_index(ts) * 60_000_000 + (F.date_part(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("bigint")


def cut_to_minutes(ts, minutes: int) -> Column:
    """The start of the span of ``minutes`` (60 for hours) in which the wall-clock time ``ts`` lies."""
    start = F.floor(minute_index(ts) / F.lit(minutes)) * F.lit(minutes)
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(mins=start.cast("int"))


def run_folder_name(run_ts) -> Column:
    """yyyy-MM-dd-HH-mm-ss from the clock fields of ``run_ts`` (no zone shift for timestamp_ntz)."""
    return F.date_format(_col(run_ts), "yyyy-MM-dd-HH-mm-ss")


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock time as a timestamp_ntz literal, built from its text so that neither the Python
    process zone nor the session zone shifts it."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def instant_literal(value: _dt.datetime) -> Column:
    """An instant as a timestamp literal; a naive ``value`` is taken as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ") + "+00:00").cast("timestamp")


def time_literal(value: _dt.datetime, dtype) -> Column:
    """``value`` as a literal of the timestamp type ``dtype`` (timestamp_ntz or timestamp)."""
    return ntz_literal(value) if isinstance(dtype, T.TimestampNTZType) else instant_literal(value)


def load_time(now=None) -> Column:
    """Load time at whole seconds: ``now`` when given (for repeatable runs), else the query's start."""
    base = F.current_timestamp() if now is None else instant_literal(now)
    return F.date_trunc("second", base)
