"""Deterministic sums, percentages and rounding that don't depend on row order.

Floating-point sums vary in their last digits with partitioning, which can change ties, ranks and
rounding. Grid measures have at most three decimals, so they are scaled to integer thousandths
before summing. The scaled values remain doubles, which represent integers exactly up to 2**53, are
fast to sum and, unlike decimals, lose precision rather than overflow on extreme input values.

Values and conditions are passed as column names or Spark SQL expressions.
"""

import sys

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr

HOURS_PER_MONTH = 24 * 30

_MAX_DOUBLE_SQL = f"{sys.float_info.max}D"


def _to_thousandths(value: str) -> str:
    return f"rint(({value}) * 1000)"


def _rounding_remainder(value: str) -> str:
    return f"({value}) - {_to_thousandths(value)} / 1000"


def is_finite(value: str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return expr(f"abs({value}) <= {_MAX_DOUBLE_SQL}")


def is_finite_non_negative(value: str) -> Column:
    """Return whether the value is finite and non-negative."""
    return expr(f"({value}) >= 0 AND ({value}) <= {_MAX_DOUBLE_SQL}")


def positive_or_null(value: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return expr(f"if(({value}) > 0 AND ({value}) <= {_MAX_DOUBLE_SQL}, {value}, NULL)")


def exact_sum(value: str, window: WindowSpec | None = None) -> Column:
    """Sum over a group or window. Digits beyond the third decimal are summed separately and kept."""
    scaled_sum = f"sum({_to_thousandths(value)})"
    remainder_sum = f"sum({_rounding_remainder(value)})"
    if window is None:
        return expr(f"{scaled_sum} / 1000 + {remainder_sum}")
    return expr(scaled_sum).over(window) / 1000 + expr(remainder_sum).over(window)


def sum_where(condition: str, value: str) -> Column:
    """Return the exact sum of the rows matching the condition, or 0 if none has a value."""
    return exact_sum(f"if({condition}, zeroifnull({value}), 0)")


def exact_mean(value: str) -> Column:
    """Return the group mean as the double nearest to the exact quotient."""
    rounded_mean = f"sum({_to_thousandths(value)}) / (count({value}) * 1000)"
    return expr(f"{rounded_mean} + avg({_rounding_remainder(value)})")


def exact_difference(left: str, right: str) -> Column:
    """Subtract in integer thousandths so that equal differences compare equal."""
    return expr(f"({_to_thousandths(left)} - {_to_thousandths(right)}) / 1000")


def percent(part: str, total: str, digits: int | None = None) -> Column:
    """Return a percentage, rounded half to even if ``digits`` is given; null if ``total`` is 0."""
    if digits is None:
        return expr(f"try_divide({part}, {total}) * 100")
    # A single division of integer values keeps rounding ties at exactly .5.
    scaled = f"try_divide({_to_thousandths(part)} * {100 * 10**digits}, {_to_thousandths(total)})"
    return expr(f"rint({scaled}) / {10**digits} + 0D")


def monthly_gwh(mean_mw: str, digits: int = 2, hours: int = HOURS_PER_MONTH) -> Column:
    """Convert mean power in MW to monthly energy in GWh, rounded half to even.

    Scaling to hundredths of a GWh in a single multiplication keeps rounding ties at exactly .5.
    """
    hundredths = f"({mean_mw}) * {hours / 10}D"
    return expr(f"rint({hundredths} / {10 ** (2 - digits)}D) / {10**digits}")


def add_share(
    totals: DataFrame, value: str, within: list[str], digits: int | None = None
) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the total partitioned by ``within``."""
    return (
        totals.withColumn("whole", exact_sum(value, Window.partitionBy(within)))
        .withColumn("share_pct", percent(value, "whole", digits))
        .drop("whole")
    )
