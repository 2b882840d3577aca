"""Strict conversions between feed or bundle strings and the store's data types.

Spark's casts are too permissive (for example, they accept a date followed by a time), so strings must
match a regex first. Date conversions use epoch arithmetic and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.domain import UNKNOWN_WEEK

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T(?:[01][0-9]|2[0-3]):[0-5][0-9]Z\z"
)
_SECONDS_PER_DAY = 86_400


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a 32-bit integer, or null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_utc_date(text: Column) -> Column:
    """Parse a year-month-day date, with optional zero padding, as midnight UTC, or null if invalid."""
    parsed_date = F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    return F.timestamp_seconds(
        F.unix_date(parsed_date).cast("bigint") * _SECONDS_PER_DAY
    )


def parse_utc_date_from_timestamp(text: Column) -> Column:
    """Parse a timestamp like 2020-01-05T17:00Z and truncate it to midnight UTC. Return null if invalid."""
    return parse_utc_date(F.regexp_extract(text, _TIMESTAMP_PATTERN, 1))


def format_utc_date(timestamp: Column) -> Column:
    """Format a timestamp as a UTC date string like 2020-01-05."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int")).cast("string")


def format_week(week: Column) -> Column:
    """Format a week number for bundles and reports, using `UNKNOWN_WEEK` for null."""
    return F.coalesce(week.cast("string"), F.lit(UNKNOWN_WEEK))
