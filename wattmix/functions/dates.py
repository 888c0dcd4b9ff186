"""Date and timestamp arithmetic on column names or Spark SQL expressions.

Feed timestamps are local times without a time zone. These helpers avoid ``date_trunc`` and
``timestampdiff``, which apply the session time zone and shift values that fall in a DST transition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return expr(f"INTERVAL {hours:d} HOURS")


def day_of(timestamp: str) -> Column:
    """Return the date of a timestamp."""
    return expr(f"date({timestamp})")


def in_year_range(date_col: str, first_year: int, last_year: int) -> Column:
    """Return whether a date is in an inclusive year range.

    Unlike a filter on ``year()``, this supports predicate pushdown.
    """
    return expr(
        f"{date_col} >= make_date({first_year:d}, 1, 1) AND {date_col} <= make_date({last_year:d}, 12, 31)"
    )


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return expr(f"trunc(date({date_col}), 'week')")


def month_start(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return expr(f"trunc(date({date_col}), 'month')")


def month_number(date_col: str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_from_number(month_index: str) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return expr(f"add_months(DATE '1970-01-01', ({month_index}) - 1970 * 12)")


def hour_number(timestamp: str) -> Column:
    """Return the whole wall-clock hours since 1970, so that consecutive hours differ by one."""
    return expr(f"unix_date(date({timestamp})) * 24 + hour({timestamp})")


def hour_from_number(hour_index: str) -> Column:
    """Convert an ``hour_number`` value to the timestamp at the start of that hour."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 HOUR * ({hour_index})"
    )


def hour_start(timestamp: str, every: int = 1) -> Column:
    """Truncate a timestamp to a bucket of ``every`` hours, aligned to midnight."""
    midnight = f"cast(date({timestamp}) AS TIMESTAMP_NTZ)"
    return expr(
        f"{midnight} + INTERVAL {every:d} HOURS * (hour({timestamp}) DIV {every:d})"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the exact wall-clock seconds between two timestamps, with microsecond precision."""
    return expr(f"cast(({end}) - ({start}) AS DECIMAL(18, 6))")
