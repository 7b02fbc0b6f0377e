"""Infer share splits from the quotes, since the feed does not report them.

A split is a jump between two sustained price levels, which distinguishes it from a bad price.
Unlike a crash, its size matches a simple ratio, within a tolerance based on the listing's daily
volatility. A sustained volume shift in the opposite direction is supporting evidence, but is not
required because many feeds show none.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.series import (
    listing_date_window,
    listing_series,
    with_previous_close,
)
from closebell.operators.trailing import before
from closebell.tables import LISTING, PRICES, QUOTE_KEY


class RatioFamily(NamedTuple):
    """Candidate split ratios (multiples of ``step`` up to ``largest``) and their scoring parameters.

    ``rarity`` is the family's negative log prior odds; its n-th multiple is n times less likely.
    ``clear_alone`` is the minimum jump size, in daily standard deviations, without volume support.
    """

    step: float
    largest: float
    rarity: float
    clear_alone: float


RATIO_FAMILIES = (
    RatioFamily(50, math.inf, 0, 6),
    RatioFamily(10, math.inf, 0.5, 6),
    RatioFamily(5, math.inf, 1.5, 6),
    RatioFamily(1, 5, 0, 6),
    RatioFamily(1, math.inf, 3, 6),
    RatioFamily(1 / 2, 2.5, 3, 12),
    RatioFamily(1 / 3, 1.7, 5, math.inf),
    RatioFamily(1 / 4, 1.25, 5, math.inf),
)

# Number of quotes on each side of a jump used to establish the price or volume level.
LEVEL_QUOTES = 5
# Allowed daily drift of the log price. After a long gap, even a doubling is not evidence of a split.
DAILY_DRIFT = 0.16

# Tolerance around a ratio, in daily standard deviations and as a cap. Volume support doubles it.
_TOLERANCE_STDDEVS = 3.5
_MAX_TOLERANCE = 0.1
_MIN_SIGNIFICANCE_WITH_VOLUME = 8
_VOLUME_SHARE = 0.7
_MIN_MOVE = 0.005
_MIN_LOG_JUMP = math.log(1.2)
# Ratio of the median absolute deviation to the standard deviation for a normal distribution.
_MAD_PER_STDDEV = 0.6745


def with_split_ratio(quotes: DataFrame) -> DataFrame:
    """Add ``split_ratio``: new shares per old share on a split's first day, otherwise 1.

    ``quotes`` must come from ``with_previous_close``. ``may_be_split`` flags a jump that looks like
    a split but does not yet have enough subsequent quotes to confirm the new price level.
    """
    log_close = F.log("close")
    log_volume = F.log("volume")
    jump = F.log("prev_close") - log_close
    window_cols = {
        "_earlier": _values_at_offsets(log_close, range(-1, -LEVEL_QUOTES - 1, -1)),
        "_later": _values_at_offsets(log_close, range(LEVEL_QUOTES)),
        "_old_volumes": _values_at_offsets(log_volume, range(-LEVEL_QUOTES, 0)),
        "_new_volumes": _values_at_offsets(log_volume, range(1, LEVEL_QUOTES + 1)),
    }
    volatility_cols = {
        "_move": F.greatest(_robust_stddev(jump), F.lit(_MIN_MOVE)),
        "_volume_move": _robust_stddev(F.col("_new_volumes")[0] - log_volume),
    }
    jump_size = F.abs(jump)
    earlier = F.col("_earlier")
    later = F.col("_later")
    gap_days = F.greatest(F.datediff("eod_date", "prev_date") - 2, F.lit(1))
    is_jump = jump_size > F.greatest(
        DAILY_DRIFT * F.sqrt(gap_days), F.lit(_MIN_LOG_JUMP)
    )
    majority = LEVEL_QUOTES // 2 + 1
    volume_shift = _array_median(F.col("_new_volumes")) - _array_median(
        F.col("_old_volumes")
    )
    # A matching volume shift is not evidence if daily volume noise is comparable to the jump.
    is_volume_stable = F.col("_volume_move") <= jump_size / 2
    has_volume_support = is_volume_stable & (
        volume_shift * F.sign(jump) >= _VOLUME_SHARE * jump_size
    )
    evidence = F.struct(
        jump_size.alias("size"),
        (F.col("_move") * F.sqrt(gap_days)).alias("move"),
        F.coalesce(has_volume_support, F.lit(False)).alias("supported"),
    )
    best_ratio = F.transform(F.array(evidence), _likeliest_ratio)[0]
    ratio = F.col("_ratio")
    n_stable = _count_stable_quotes(later, jump_size)
    n_pending = LEVEL_QUOTES - F.size(F.array_compact(later))
    is_split = ratio.isNotNull() & (n_stable >= majority)
    return (
        quotes.withColumns(window_cols)
        .withColumns(volatility_cols)
        .withColumn(
            "_ratio",
            F.when(
                is_jump & (_count_stable_quotes(earlier, jump_size) >= majority),
                best_ratio,
            ),
        )
        .withColumn(
            "split_ratio", F.when(is_split, F.pow(ratio, F.sign(jump))).otherwise(1.0)
        )
        .withColumn(
            "may_be_split",
            ratio.isNotNull() & ~is_split & (n_stable + n_pending >= majority),
        )
        .drop("_ratio", *window_cols, *volatility_cols)
    )


def split_adjusted_history(history: DataFrame) -> DataFrame:
    """Restate every series quote in current shares and compute its split-adjusted return.

    ``adjustment`` is the product of all later split ratios. Prices are divided by it and volumes
    multiplied by it, which preserves turnover.
    """
    quotes = with_split_ratio(with_previous_close(listing_series(history)))
    later_quotes_window = before(
        Window.partitionBy(*LISTING).orderBy(F.desc("eod_date"))
    )
    cumulative_ratio = F.coalesce(
        F.product("split_ratio").over(later_quotes_window), F.lit(1.0)
    )
    adjustment = F.col("adjustment")
    gross_return = (
        F.col("close").cast("double") * F.col("split_ratio") / F.col("prev_close")
    )
    return quotes.withColumn("adjustment", cumulative_ratio).select(
        *QUOTE_KEY,
        "close",
        "volume",
        "split_ratio",
        adjustment,
        *((F.col(price) / adjustment).alias(f"adjusted_{price}") for price in PRICES),
        (F.col("volume") * adjustment).alias("adjusted_volume"),
        (gross_return - 1).alias("adjusted_return"),
        "may_be_split",
    )


def _likeliest_ratio(jump: Column) -> Column:
    """Score each family's ratio nearest to the jump and return the best plausible one, or null."""
    jump_size = jump["size"]
    volatility = jump["move"]
    has_volume_support = jump["supported"]
    tolerance = F.least(_TOLERANCE_STDDEVS * volatility, F.lit(_MAX_TOLERANCE))

    def score_candidate(family: RatioFamily) -> Column:
        ratio = F.round(F.exp(jump_size) / family.step) * family.step
        residual = F.abs(jump_size - F.log(ratio))
        fits_on_price = (residual <= tolerance) & (
            jump_size >= family.clear_alone * volatility
        )
        fits_with_volume = (
            has_volume_support
            & (residual <= 2 * tolerance)
            & (jump_size >= _MIN_SIGNIFICANCE_WITH_VOLUME * volatility)
        )
        cost = (
            (residual / volatility) ** 2 / 2
            + family.rarity
            + F.log(ratio / family.step)
        )
        is_plausible = (
            (ratio > 1) & (ratio <= family.largest) & (fits_on_price | fits_with_volume)
        )
        return F.when(is_plausible, F.struct(cost.alias("doubt"), ratio.alias("ratio")))

    return F.least(*map(score_candidate, RATIO_FAMILIES))["ratio"]


def _robust_stddev(change: Column) -> Column:
    """Estimate per-listing standard deviation from the median absolute change, robust to jumps."""
    median = F.percentile_approx(F.abs(change), 0.5, accuracy=100)
    return median.over(Window.partitionBy(*LISTING)) / _MAD_PER_STDDEV


def _values_at_offsets(value: Column, offsets: range) -> Column:
    return F.array(
        *(F.lead(value, offset).over(listing_date_window()) for offset in offsets)
    )


def _array_median(values: Column) -> Column:
    sorted_values = F.array_sort(F.array_compact(values))
    return F.get(sorted_values, F.floor(F.size(sorted_values) / 2).cast("int"))


def _count_stable_quotes(levels: Column, jump: Column) -> Column:
    """Count the quotes on one side of a jump that stay within half its size of ``levels[0]``."""
    return F.size(F.filter(levels, lambda level: F.abs(level - levels[0]) < jump / 2))
