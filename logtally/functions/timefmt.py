"""Event-time parsing and UTC text keys.

Event times arrive as text in the common-log form ``dd/MMM/yyyy:HH:mm:ss +hhmm``.
Keys such as the minute ``yyyy-MM-dd HH:mm`` are built from epoch arithmetic,
so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as the common-log time format writes them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

COMMON_LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
COMMON_LOG_TIME_REGEX = (
    r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
)


def parse_common_log_time(text: Column) -> Column:
    """The UTC instant of a common-log time text, null for any other text.

    Only the exact form passes (case-sensitive month, one space, a four-digit
    offset); ISO-8601, epoch numbers and empty text give null.
    """
    return F.when(
        text.rlike(COMMON_LOG_TIME_REGEX),
        F.try_to_timestamp(text, F.lit(COMMON_LOG_TIME_PATTERN)),
    )


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return (micros / F.lit(1_000_000)).cast("long")


def utc_day_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC day holding ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")).cast("string")


def utc_minute_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of the UTC minute holding ``ts``."""
    seconds = F.unix_seconds(ts)
    of_day = F.pmod(seconds, F.lit(86400))
    hour = F.floor(of_day / F.lit(3600)).cast("int")
    minute = F.floor(F.pmod(of_day, F.lit(3600)) / F.lit(60)).cast("int")
    return F.concat(
        utc_day_text(ts),
        F.lit(" "),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
    )


def utc_second(ts: Column) -> Column:
    """``ts`` truncated to the whole UTC second."""
    return F.timestamp_seconds(F.unix_seconds(ts))
