"""Event-time helpers. All arithmetic is in UTC and independent of the session time zone.

Operators represent minutes, hours and days as integer offsets from the Unix epoch. Integers are
cheap to group, sort and subtract, and are converted back to timestamps only for output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1_440
HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000

_ISO_8601 = (
    r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_ISO_8601_BASIC = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def parse_event_time(text: Column | str) -> Column:
    """Parse an ISO-8601 string as a timestamp, defaulting to UTC. Return null if it is invalid.

    A plain cast would use the session time zone for strings without an offset and interpret
    ``12:30`` as a time today. The feed's standard format is cast directly as a fast path. Only the
    few remaining rows are validated and padded with any missing time, seconds and offset.
    """
    text = to_column(text)
    is_canonical = (octet_length(text) == 20) & text.endswith("Z")
    for position, separator in {5: "-", 8: "-", 11: "T", 14: ":", 17: ":"}.items():
        is_canonical &= substring(text, position, 1) == separator
    extended = regexp_replace(text, _ISO_8601_BASIC, "$1-$2-$3T$4:$5:$6")
    padded = translate(extended, " ,", "T.")
    padded = regexp_replace(padded, r"^(.{10})$", "$1T00:00")
    padded = regexp_replace(padded, r"^(.{16})(?!:)", "$1:00")
    padded = regexp_replace(padded, r"^(.{19}[.\d]*)$", "$1Z")
    return (
        when(is_canonical, text)
        .when(extended.rlike(_ISO_8601), padded)
        .try_cast("timestamp")
    )


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = to_column(dividend)
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def epoch_period(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period that contains ``ts``."""
    return floor(unix_seconds(ts) / period_seconds)


def epoch_minute(ts: Column | str) -> Column:
    """Convert ``ts`` to whole minutes since the epoch."""
    return epoch_period(ts, SECONDS_PER_MINUTE)


def epoch_hour(ts: Column | str) -> Column:
    """Convert ``ts`` to whole hours since the epoch."""
    return epoch_period(ts, SECONDS_PER_HOUR)


def epoch_day(ts: Column | str) -> Column:
    """Convert ``ts`` to whole UTC days since the epoch."""
    return epoch_period(ts, SECONDS_PER_DAY)


def minute_start(minute: Column | str) -> Column:
    """Return the start timestamp of an epoch minute."""
    return timestamp_seconds(to_column(minute).cast("long") * SECONDS_PER_MINUTE)


def hour_start(hour: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(to_column(hour).cast("long") * SECONDS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(ts).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(ts), epoch)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def make_window(start_minute: Column | str, window_minutes: int) -> Column:
    """Build a gold table's ``window`` struct from a starting epoch minute and a duration."""
    start_minute = to_column(start_minute)
    return struct(
        minute_start(start_minute).alias("start"),
        minute_start(start_minute + window_minutes).alias("end"),
    ).alias("window")


def rollup_periods(hour: Column | str) -> Column:
    """Return an epoch hour's ``(grain, period_start)`` structs for the hour, day and all grains."""
    hour = to_column(hour)
    period_starts = {
        "hour": hour_start(hour),
        "day": hour_start(hour - pmod(hour, HOURS_PER_DAY)),
        "all": lit(None).cast("timestamp"),
    }
    return array(
        *(
            struct(lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
