"""Parsing of raw transaction time text.

A valid time is ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``HH:MM:SS`` with up to six fraction digits, optionally followed by ``Z`` or a
``+HH:MM`` / ``-HH:MM`` offset, surrounded by optional spaces.  The offset is
dropped and the written wall clock kept, so results never depend on the
session time zone.  Anything else becomes NULL and the row stays.
"""

from pyspark.sql import Column, functions as F

# The date and time of a valid text; a zone is only allowed after a time of day.
VALID_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:\z|[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?=(?:Z|[+-]\d{2}:\d{2})?\z)))"
)
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


def parse_event_time(text: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a valid time text, else NULL.

    One pattern match decides validity and leaves out the zone; the cast to
    TIMESTAMP_NTZ then returns NULL for dates or times that do not exist on
    the calendar (month 13, February 30, hour 24), never an error.
    """
    return F.regexp_extract(F.trim(text), VALID_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def offset_minutes(text: Column) -> Column:
    """Signed zone offset in minutes (Z is 0); NULL when the text has no zone."""
    z = F.regexp_extract(F.trim(text), ZONE_PATTERN, 1)
    sign = F.when(F.substring(z, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(z, 2, 2).cast("int")
    minutes = F.substring(z, 5, 2).cast("int")
    return (
        F.when(z == "Z", F.lit(0))
        .when(z != "", sign * (hours * 60 + minutes))
        .cast("int")
    )


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00, from its
    calendar fields alone: no time zone (and no daylight-saving gap) applies."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (days * F.lit(_MICROS_PER_DAY)
            + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def whole_days_between(earlier: Column, later: Column) -> Column:
    """floor((later - earlier) / 24 hours) as BIGINT, in exact integer
    arithmetic on wall clocks; 23:00 to 01:00 the next day is 0."""
    diff = wall_clock_micros(later) - wall_clock_micros(earlier)
    day = F.lit(_MICROS_PER_DAY)
    return ((diff - F.pmod(diff, day)) / day).cast("bigint")
