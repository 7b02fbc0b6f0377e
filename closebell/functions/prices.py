"""Price arithmetic. Expressions used to select rows are computed in exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_UNIT = 10_000
# Statistics clip returns to this limit so that splits and bad prices do not dominate averages.
RETURN_CLIP = 0.2

_NINE_DIGITS = 10**9


def relative_change(price: Column, base: Column) -> Column:
    return price.cast("double") / base.cast("double") - 1


def clip(value: Column, limit: float = RETURN_CLIP) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def differs_by(price: Column, base: Column, percent: float | Column) -> Column:
    """Check whether ``price`` is at least ``percent`` percent above or below ``base``."""
    return F.abs(price - base) * 100 >= base * F.lit(percent).cast("decimal(12,4)")


def moved_by(percent: float | Column) -> Column:
    """Check the move alert rule: ``close`` is at least ``percent`` percent from ``prev_close``."""
    return differs_by(F.col("close"), F.col("prev_close"), percent)


def ratio_sort_key(price: Column, base: Column) -> Column:
    """Build an exact sort key for ratios of positive prices, which doubles could tie or misorder.

    Distinct ratios of 18-digit numbers differ by more than 1e-36, so the integer part and the
    first 36 decimal places, computed by long division, are enough to distinguish them.
    """
    dividend, divisor = (
        (value * TICKS_PER_UNIT).cast("bigint") for value in (price, base)
    )

    def long_division(number_type: str) -> Column:
        remainder, digit_groups = dividend, []
        for _ in range(5):
            digit_groups.append(F.call_function("div", remainder, divisor))
            remainder = (remainder % divisor).cast(number_type) * _NINE_DIGITS
        return F.array(*digit_groups)

    fits_in_bigint = divisor < 2**63 // _NINE_DIGITS
    return F.when(fits_in_bigint, long_division("bigint")).otherwise(
        long_division("decimal(18)")
    )
