"""Event-time parsing and the text forms of times used in keys and cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time texts: yyyy-MM-dd, 'T' or a space, HH:mm:ss, an optional
# seconds fraction and an optional +hh:mm / -hh:mm offset (or Z); a bare date; a
# bare year.  Anything else (other field orders, a missing seconds part, a bare
# time of day) is rejected before Spark's lenient cast sees it.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}(-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)?)?)?\z"
)

# Window start as it appears in row keys and stored cells: 2026-09-22 17:55:00.0
WINDOW_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Detection time as an ISO-8601 UTC instant: 2026-09-22T17:57:15.123Z
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_event_time(text: Column) -> Column:
    """Zone-less timestamp text to a UTC timestamp; null when it is no valid time.

    Impossible calendar dates (30 February, month 13) give null through
    ``try_to_timestamp`` instead of failing the job under ANSI mode.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(text))


def window_key_text(ts: Column) -> Column:
    """A window start rendered as ``yyyy-MM-dd HH:mm:ss.0``."""
    return F.concat(F.date_format(ts, WINDOW_KEY_FORMAT), F.lit(".0"))


def instant_text(ts: Column) -> Column:
    """A timestamp as an ISO-8601 UTC instant ending in Z."""
    return F.date_format(ts, INSTANT_FORMAT)


def parse_stored_time(text: Column) -> Column:
    """Time text of a stored alert (``T`` or space, optional ``.0``) as UTC."""
    return parse_event_time(text)


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant such as 2026-02-04T04:51:14.500Z; null if it does not parse."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
    return F.when(text.rlike(pattern), F.try_to_timestamp(text))
