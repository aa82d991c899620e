"""Exact decimal rounding.

Floating-point error can round ties the wrong way, and rounding Spark's decimal division causes
double rounding. These expressions use integer remainders instead, so results are correct at any
row count and do not depend on how the data is partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from patronage.profiles import Rounding

_AMOUNT_TYPE = DecimalType(26, 2)
_INTEGRAL_TYPE = DecimalType(38, 0)


def round_decimal(
    value: Column, decimals: int, rounding: Rounding = Rounding.HALF_EVEN
) -> Column:
    """Round a decimal column to ``decimals`` places using the given rounding mode."""
    return (F.bround if rounding is Rounding.HALF_EVEN else F.round)(value, decimals)


def divide_and_round(
    numerator: Column,
    denominator: Column,
    decimals: int,
    rounding: Rounding = Rounding.HALF_EVEN,
) -> Column:
    """Divide two counts or monetary amounts and round the exact quotient once. Returns null if the divisor is 0."""
    dividend = numerator.cast(_AMOUNT_TYPE) * 10**decimals
    divisor = denominator.cast(_AMOUNT_TYPE)
    remainder = F.try_mod(dividend, divisor)
    quotient = F.try_divide(dividend - remainder, divisor)
    fraction = (
        F.signum(remainder)
        * F.signum(divisor)
        * _proxy_fraction(F.abs(remainder) * 2 - F.abs(divisor))
    )
    return _round_from_units(quotient, fraction, decimals, rounding)


def percentage(
    part: Column, total: Column, decimals: int, rounding: Rounding = Rounding.HALF_EVEN
) -> Column:
    """Return ``part`` as a percentage of ``total``, exactly rounded."""
    return divide_and_round(
        part.cast(_AMOUNT_TYPE) * 100, total, decimals, rounding
    ).cast(percent_type(decimals))


def percent_type(decimals: int) -> DecimalType:
    """Return a decimal type that fits values from 0 to 100 at the given scale."""
    return DecimalType(3 + decimals, decimals)


def to_hundredths(amount: Column) -> Column:
    """Convert an amount with at most two decimal places to an integer number of hundredths."""
    return (amount * 100).cast(_INTEGRAL_TYPE)


def exact_sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation, exactly rounded half to even to 2 decimal places.

    ``total`` and ``sum_squares`` are the sum and sum of squares of values scaled by :func:`to_hundredths`.
    The result is null for fewer than two values.
    """
    n = F.when(count > 1, count).cast(_INTEGRAL_TYPE)
    # Centring on the integer part of the mean avoids both catastrophic cancellation and overflow.
    remainder = F.pmod(total, n)
    centred_sum_squares = sum_squares - ((total - remainder) / n).cast(
        _INTEGRAL_TYPE
    ) * (total + remainder)
    variance = (centred_sum_squares.cast("double") - F.pow(remainder, 2) / n) / (n - 1)
    stddev_floor = F.floor(F.sqrt(F.abs(variance))).cast(_INTEGRAL_TYPE)
    # Check whether the standard deviation exceeds stddev_floor + 1/2 by comparing their squares as integers.
    excess = centred_sum_squares * 4 - (stddev_floor * 2 + 1) * (
        stddev_floor * 2 + 1
    ) * (n - 1)
    midpoint_diff = (
        F.least(F.greatest(excess, F.lit(-1)), n * 4) * n - remainder * remainder * 4
    )
    return _round_from_units(
        stddev_floor, _proxy_fraction(midpoint_diff), 2, Rounding.HALF_EVEN
    )


def _proxy_fraction(midpoint_diff: Column) -> Column:
    """Map the sign of ``midpoint_diff`` to 1/4, 1/2 or 3/4, which rounds the same way as the true fraction."""
    return (F.signum(midpoint_diff) + 2) / 4


def _round_from_units(
    integer_part: Column, fraction: Column, decimals: int, rounding: Rounding
) -> Column:
    units = round_decimal(
        integer_part.cast(DecimalType(28, 0)) + fraction.cast(DecimalType(3, 2)),
        0,
        rounding,
    )
    return (units * Decimal(1).scaleb(-decimals)).cast(
        DecimalType(20 + decimals, decimals)
    )
