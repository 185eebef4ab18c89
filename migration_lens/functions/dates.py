"""Parse server timestamps and format them for reports.

All functions use UTC and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.text import ColumnLike, as_column, fill_null

ISO_INSTANT_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"

# Durations in microseconds.
MICROS_PER_DECISECOND = 100_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

LONG_MAX = 2**63 - 1


def instant(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]Z`` as a timestamp, returning null for any other format."""
    text = as_column(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def descending_date_key(text: ColumnLike) -> Column:
    """Return an ascending sort key that orders dates newest first, with unparseable dates last."""
    return fill_null(-F.unix_micros(instant(text)), LONG_MAX)


def format_datetime(text: ColumnLike) -> Column:
    """Format ``2024-10-03T16:07:00.5Z`` as ``2024-10-03 16:07:00.5``."""
    return F.translate(F.substring_index(text, "Z", 1), "T", " ")


def truncate_to_hour(time: ColumnLike) -> Column:
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def clock_text(time: ColumnLike) -> Column:
    """Show a time like ``03-Oct-2024 04:07 PM``."""
    epoch_days, micros_of_day = _divmod(F.unix_micros(time), MICROS_PER_DAY)
    hour, micros_of_hour = _divmod(micros_of_day, MICROS_PER_HOUR)
    date = F.date_from_unix_date(epoch_days.cast("int"))
    return F.format_string(
        "%02d-%s-%04d %02d:%02d %s",
        F.day(date),
        F.monthname(date),
        F.year(date),
        (hour + 11) % 12 + 1,
        _divmod(micros_of_hour, MICROS_PER_MINUTE)[0],
        F.when(hour < 12, "AM").otherwise("PM"),
    )


def format_duration(start: ColumnLike, end: ColumnLike) -> Column:
    """Format the elapsed time like ``26 hours, 5 minutes, 7.3 seconds``."""
    hours, micros_of_hour = _divmod(
        F.unix_micros(end) - F.unix_micros(start), MICROS_PER_HOUR
    )
    minutes, micros_of_minute = _divmod(micros_of_hour, MICROS_PER_MINUTE)
    deciseconds, _ = _divmod(
        micros_of_minute + MICROS_PER_DECISECOND // 2, MICROS_PER_DECISECOND
    )
    return F.format_string(
        "%d hours, %d minutes, %d.%d seconds", hours, minutes, *_divmod(deciseconds, 10)
    )


def _divmod(dividend: Column, divisor: int) -> tuple[Column, Column]:
    remainder = F.pmod(dividend, F.lit(divisor))
    return F.call_function("div", dividend - remainder, F.lit(divisor)), remainder
