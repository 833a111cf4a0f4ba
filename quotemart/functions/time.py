"""Time parsing and calendar parts.

The session time zone is UTC (see :mod:`quotemart.session`), so a zoneless
ISO-8601 text is read as a UTC local time and ``to_date`` gives the UTC day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemart.functions.text import col_of

# English three-letter weekday names, Monday first, as the date dimension stores them.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


LOCAL_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_local_time(c) -> Column:
    """ISO-8601 local date and time (``T`` or space separator) taken as UTC; anything else gives NULL."""
    return F.when(col_of(c).rlike(LOCAL_TIME + r"\s*$"), F.try_to_timestamp(col_of(c)))


def _with_seconds(text: Column) -> Column:
    """The time with seconds, which the cast to a timestamp needs before an offset."""
    return F.regexp_replace(text, r"^(\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?!:)", "$1:00")


def parse_instant(c) -> Column:
    """ISO-8601 date and time with offset to an instant; anything else gives NULL."""
    return F.when(col_of(c).rlike(LOCAL_TIME + OFFSET + r"\s*$"), F.try_to_timestamp(_with_seconds(col_of(c))))


def utc_day(c) -> Column:
    """Calendar day of an instant in UTC."""
    return F.to_date(col_of(c))


def weekday_name(c) -> Column:
    """``Mon`` .. ``Sun`` for a date."""
    return F.date_format(col_of(c), "E")


def own_offset_day(iso_text) -> Column:
    """The date part of an ISO-8601 text as written, i.e. in its own offset."""
    return F.substring(col_of(iso_text), 1, 10).try_cast("date")


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours as a decimal number."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(3_600_000_000.0)


# Feed dates: RFC 822 (weekday optional, numeric zone or GMT/UT/Z) or ISO-8601
# (no offset means UTC).
RFC822_PATTERN = (r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s+\d{1,2}:\d{2}(?::\d{2})?)"
                  r"\s+(GMT|UTC|UT|Z|[+-]\d{4})\s*$")
ISO_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|[+-]\d{2}:?\d{2})?\s*$"


def _zone_minutes(zone: Column) -> Column:
    """Minutes east of UTC for ``+HHMM``, ``+HH:MM``, ``Z`` or ``GMT``; 0 when empty."""
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    numeric = sign * (F.substring(digits, 2, 2).cast("int") * 60 + F.substring(digits, 4, 2).cast("int"))
    return F.when(zone.rlike(r"^[+-]\d{2}:?\d{2}$"), numeric).otherwise(F.lit(0))


def parse_feed_time(c) -> Column:
    """A feed date as ``struct(published_at TIMESTAMP, offset_minutes INT)``; both NULL if unparsable."""
    text = col_of(c)
    rfc_time = F.regexp_extract(text, RFC822_PATTERN, 1)
    rfc_zone = F.regexp_extract(text, RFC822_PATTERN, 2)
    iso_time = F.regexp_extract(text, ISO_PATTERN, 1)
    iso_zone = F.regexp_extract(text, ISO_PATTERN, 2)
    rfc_norm = F.concat(F.regexp_replace(rfc_time, r"\s+", " "), F.lit(" "),
                        F.when(rfc_zone.rlike(r"^[+-]"), rfc_zone).otherwise(F.lit("+0000")))
    rfc_at = F.coalesce(F.try_to_timestamp(rfc_norm, F.lit("d MMM yyyy H:mm:ss Z")),
                        F.try_to_timestamp(rfc_norm, F.lit("d MMM yyyy H:mm Z")))
    iso_at = F.try_to_timestamp(F.concat(_with_seconds(F.regexp_replace(iso_time, " ", "T")),
                                         F.when(iso_zone == "", F.lit("Z")).otherwise(iso_zone)))
    is_rfc = rfc_time != ""
    at = F.when(is_rfc, rfc_at).when(iso_time != "", iso_at)
    offset = F.when(at.isNotNull(), F.when(is_rfc, _zone_minutes(rfc_zone))
                    .otherwise(_zone_minutes(iso_zone)))
    return F.struct(at.alias("published_at"), offset.cast("int").alias("offset_minutes"))


def local_iso_with_offset(at, offset_minutes) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` in the given offset plus ``+HH:MM``."""
    at, off = col_of(at), F.coalesce(col_of(offset_minutes), F.lit(0))
    local = F.timestamp_seconds(F.unix_seconds(at) + off * 60)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    zone = F.concat(sign, F.lpad((F.abs(off) / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((F.abs(off) % 60).cast("string"), 2, "0"))
    return F.when(at.isNotNull(), F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), zone))


def local_day(at, offset_minutes) -> Column:
    """The calendar day of an instant read in its own UTC offset."""
    at, off = col_of(at), F.coalesce(col_of(offset_minutes), F.lit(0))
    return F.to_date(F.timestamp_seconds(F.unix_seconds(at) + off * 60))
