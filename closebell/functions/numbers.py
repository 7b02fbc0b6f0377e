"""Parse numeric strings from the feed. Invalid input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"

_MANTISSA_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?[0-9]++)? *+\z"
_ZERO_MANTISSA_PATTERN = r"^ *+[+-]?[0.]++[eE]"
_WIDEST_TYPE_DIGITS = 20


def is_number(text: Column) -> Column:
    """Check for ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def to_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero. Return null on invalid input or overflow."""
    return _sanitise_exponent(text).try_cast(PRICE)


def to_volume(text: Column) -> Column:
    """Parse a volume, rounding half away from zero. Return null on invalid input or overflow."""
    return _sanitise_exponent(text).try_cast("decimal(20,0)").try_cast("bigint")


def _sanitise_exponent(text: Column) -> Column:
    """Map numbers with extreme exponents to zero or null, as even ``try_cast`` throws on them."""
    exponent = F.regexp_extract(text, "[eE]([+-]?[0-9]+)", 1).try_cast("double")
    max_exponent = F.length(text) + _WIDEST_TYPE_DIGITS
    scientific = F.when(
        text.rlike(_ZERO_MANTISSA_PATTERN) | (exponent < -max_exponent), "0"
    ).when(exponent <= max_exponent, text)
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        is_number(text), scientific
    )
