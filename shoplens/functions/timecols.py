"""Time labels.

Instants are labelled in UTC with integer arithmetic on epoch milliseconds,
so the labels do not depend on the session time zone.  Order times arrive as
'yyyy-MM-dd HH:mm:ss' text and are labelled from the text, with no zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# Exact shape of a full creation time; the date and time must also be real.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_date(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_hour(ms: Column) -> Column:
    """'HH' of an epoch-ms instant in UTC."""
    return _two_digits(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)))


def utc_hour_minute(ms: Column) -> Column:
    """'HH:mm' of an epoch-ms instant in UTC."""
    minute = F.floor(F.pmod(ms, F.lit(MS_PER_HOUR)) / F.lit(MS_PER_MINUTE))
    return F.concat(utc_hour(ms), F.lit(":"), _two_digits(minute))


def utc_day_start(ms: Column) -> Column:
    """Start of the UTC day holding the instant, as a timestamp."""
    return F.timestamp_millis(F.floor(ms / F.lit(MS_PER_DAY)) * F.lit(MS_PER_DAY))


def is_full_datetime(text: Column) -> Column:
    """True when the text is exactly 'yyyy-MM-dd HH:mm:ss' and names a real date and time."""
    return F.coalesce(
        text.rlike(DATETIME_TEXT) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        F.lit(False),
    )


def text_date(text: Column) -> Column:
    return F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def text_hour(text: Column) -> Column:
    return F.substring(text, 12, 2)


def text_hour_minute(text: Column) -> Column:
    return F.substring(text, 12, 5)


def text_instant_utc(text: Column) -> Column:
    """The 'yyyy-MM-dd HH:mm:ss' text read as a UTC instant."""
    return F.make_timestamp(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.substring(text, 18, 2).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
