"""Parse and validate one access-log line with built-in regular expressions.

A line reads ``host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "request" status bytes``
and may go on with referrer, agent and more. The five leading fields are cut out
by one anchored pattern; each field then has to pass its own check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line layout: host, two skipped tokens, bracketed time, quoted request,
# status and size; anything may follow.
LINE_PATTERN = r'^(\S+) \S+ \S+ (\[[^\]]*\]) "([^"]*)" (\S+) (\S+)'

# Month names as written in the time field, January to December.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Field checks. Host, time and request are prefix checks; status and size must
# be whole numbers.
HOST_RULE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
TIME_RULE = r"^\[[0-9]{2}/(" + MONTHS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
REQUEST_RULE = r"^[A-Z]* "
STATUS_RULE = r"^[1-5][0-9]{2}[0-9]*\z"
BYTES_RULE = r"^[0-9]+\z"

# Cuts the written day, as ``[dd/Mon/yyyy``, out of every valid line and some invalid ones.
DAY_PATTERN = r"^\S+ \S+ \S+ (\[[0-9]{2}/(?:" + MONTHS + r")/[0-9]{4})"

# Found in every valid line with a status of 400 or above, and in few others.
FAILED_HINT = r'" (?:[45][0-9]{2}|[1-5][0-9]{3,}) '

FIELDS = ("host", "ts_raw", "request", "status_raw", "bytes_raw")


def parse_line(line: Column) -> list[Column]:
    """The five raw fields of a line, all null when the line does not match."""
    matched = line.rlike(LINE_PATTERN)
    return [
        F.when(matched, F.regexp_extract(line, LINE_PATTERN, i + 1)).alias(name)
        for i, name in enumerate(FIELDS)
    ]


def written_day(ts_raw: Column) -> Column:
    """Calendar date as written in the line (the offset is ignored); null if it does not exist."""
    return F.try_to_date(F.substring(ts_raw, 2, 11), "dd/MMM/yyyy")


def _part(ts_raw: Column, pos: int, length: int) -> Column:
    return F.substring(ts_raw, pos, length).try_cast("int")


def written_hour(ts_raw: Column) -> Column:
    return _part(ts_raw, 14, 2)


def written_minute(ts_raw: Column) -> Column:
    return _part(ts_raw, 17, 2)


def written_second(ts_raw: Column) -> Column:
    return _part(ts_raw, 20, 2)


def offset_seconds(ts_raw: Column) -> Column:
    """The written UTC offset, ``+0200`` giving 7200."""
    sign = F.when(F.substring(ts_raw, 23, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return sign * (_part(ts_raw, 24, 2) * 3600 + _part(ts_raw, 26, 2) * 60)


def is_valid(host: Column, ts_raw: Column, request: Column, status_raw: Column, bytes_raw: Column) -> Column:
    """True when all five fields pass; never null."""
    checks = (
        host.rlike(HOST_RULE)
        & ts_raw.rlike(TIME_RULE)
        & written_day(ts_raw).isNotNull()
        & (written_hour(ts_raw) < 24)
        & request.rlike(REQUEST_RULE)
        & status_raw.rlike(STATUS_RULE)
        & status_raw.try_cast("int").isNotNull()
        & bytes_raw.rlike(BYTES_RULE)
        & bytes_raw.try_cast("bigint").isNotNull()
    )
    return F.coalesce(checks, F.lit(False))


def local_event_time(day: Column, ts_raw: Column) -> Column:
    """The written local time as ``timestamp_ntz``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), written_hour(ts_raw), written_minute(ts_raw), written_second(ts_raw).cast("decimal(18,6)")
    )


def local_seconds(day: Column, ts_raw: Column) -> Column:
    """The written local time as seconds since 1970-01-01 00:00 on the same clock."""
    return (
        F.unix_date(day).cast("bigint") * 86400
        + written_hour(ts_raw) * 3600
        + written_minute(ts_raw) * 60
        + written_second(ts_raw)
    )


def utc_event_time(day: Column, ts_raw: Column) -> Column:
    """The written time moved to UTC by its written offset, as a ``timestamp``."""
    return F.timestamp_seconds(local_seconds(day, ts_raw) - offset_seconds(ts_raw))


def clock_timestamp(day: Column, ts_raw: Column) -> Column:
    """The written local time as a ``timestamp`` whose UTC reading is that clock time.

    Streaming watermarks need a ``timestamp``; windows over it align to the hours
    of the written clock.
    """
    return F.timestamp_seconds(local_seconds(day, ts_raw))


def ntz_from_timestamp(ts: Column) -> Column:
    """Turn a ``clock_timestamp`` value back into ``timestamp_ntz`` without the session time zone."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.unix_micros(ts) / 1_000_000).cast("decimal(18,6)"))
