"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def landing_day(batch_id: Column) -> Column:
    """Parse the ``yyyyMMdd`` prefix of a batch id as a date, returning null if it is invalid."""
    return parse_day(
        F.concat_ws(
            "-", batch_id.substr(1, 4), batch_id.substr(5, 2), batch_id.substr(7, 2)
        )
    )


def year_month(date_string: Column) -> Column:
    """Extract ``yyyy-MM`` from a valid ``yyyy-MM-dd`` string."""
    return date_string.substr(1, 7)


def week_start(day: Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(F.next_day(day, "Sunday"), 7)


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def days_after(day: Column, moment: Column) -> Column:
    """Return the calendar days from ``day`` to a ``timestamp_ntz``; negative if the timestamp is earlier."""
    return F.datediff(moment.cast("date"), day)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both ``timestamp_ntz`` columns."""
    return (end - start).cast("long")


def zoneless(text: str | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Create an interval literal for the given number of hours."""
    return F.make_dt_interval(F.lit(0), F.lit(hours))


def epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return seconds_between(zoneless("1970-01-01"), moment)


def is_on_date(moment: Column, day: date) -> Column:
    """Check whether a ``timestamp_ntz`` falls on ``day``, using a range to allow Parquet predicate pushdown."""
    return (moment >= zoneless(day.isoformat())) & (
        moment < zoneless((day + timedelta(days=1)).isoformat())
    )
