"""Conversions between timestamps and ISO-8601 strings, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DATE_PATTERN = r"^\d{4}-\d\d?-\d\d?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_STANDARD_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}([T ]\d\d?:\d\d(:\d\d(\.\d+)?)?{_TIMEZONE_PATTERN}?)?\z"
)


def format_iso_timestamp(timestamp: str) -> Column:
    """Format as ISO-8601 in UTC, with no zone and six fractional digits (omitted if all zero)."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    text = f"replace(string({utc_ntz}), ' ', 'T')"
    return expr(
        f"if(unix_micros({timestamp}) % 1000000 = 0, {text}, rpad({text}, 26, '0'))"
    )


def parse_timestamp(text: str) -> Column:
    """Parse a year-first date with optional time, fraction and zone; return null if invalid.

    The time defaults to midnight and the zone to UTC. The format is validated first because a
    plain cast would also accept a bare year, or interpret a bare time as today.
    """
    with_time = f"if(contains({text}, ':'), {text}, {text} || 'T00:00')"
    with_seconds = rf"regexp_replace({with_time}, r'([T ]\d+:\d\d)(?!:)', '$1:00')"
    with_zone = (
        rf"{with_seconds} || if({text} RLIKE r':.*{_TIMEZONE_PATTERN}\z', '', 'Z')"
    )
    return expr(f"""
        CASE WHEN {text} RLIKE r'{_STANDARD_TIMESTAMP_PATTERN}' THEN try_cast({text} || 'Z' AS timestamp)
             WHEN {text} RLIKE r'{_LENIENT_TIMESTAMP_PATTERN}' THEN try_cast({with_zone} AS timestamp)
        END""")


def utc_day_number(timestamp: str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return expr(f"int(floor(unix_seconds({timestamp}) / 86400))")
