"""Daily market statistics per exchange."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.prices import ratio_sort_key
from closebell.operators.series import (
    daily_returns,
    listing_series,
    with_previous_close,
)
from closebell.operators.skew import Groups, rows_per_partition
from closebell.operators.trailing import so_far
from closebell.tables import EXCHANGE_DAY


def top_movers(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top gainers and losers per exchange-day, breaking ties by ascending symbol.

    On a small exchange most moves rank in the top N, so they are ranked in partitions of bounded
    size. For a skewed exchange-day, or a history that fits in one partition, Spark instead also
    applies the top-N limit before the shuffle.
    """
    close = F.col("close")
    prev_close = F.col("prev_close")
    move_size = ratio_sort_key(
        F.greatest(close, prev_close), F.least(close, prev_close)
    )
    rank_window = Window.partitionBy(*EXCHANGE_DAY, "side").orderBy(
        move_size.desc(), "symbol"
    )

    def select_top_n(groups: Groups, moves: DataFrame) -> DataFrame:
        is_large = groups.size > rows_per_partition(moves.sparkSession)
        return (
            (groups.gathered(moves) if is_large else moves)
            .withColumn("side", F.when(close > prev_close, "gainer").otherwise("loser"))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= top_n)
            .select(*EXCHANGE_DAY, "side", "place", "symbol", close, "daily_return")
        )

    moves = daily_returns(history).filter(close != prev_close)
    return Groups.measure(history, EXCHANGE_DAY).apply(select_top_n, moves)


def exchange_daily_summary(history: DataFrame) -> DataFrame:
    """Compute breadth, volume, turnover and the running advance-decline line per exchange-day."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    traded_volume = F.greatest("volume", F.lit(0))
    daily_stats = (
        with_previous_close(listing_series(history))
        .groupBy(*EXCHANGE_DAY)
        .agg(
            F.count("*").alias("listings"),
            F.count_if(close > prev_close).alias("advancers"),
            F.count_if(close < prev_close).alias("decliners"),
            F.count_if(close == prev_close).alias("unchanged"),
            F.try_sum(traded_volume).alias("volume"),
            F.sum(close.cast("double") * traded_volume).alias("turnover"),
        )
    )
    running_window = so_far(Window.partitionBy("se").orderBy("eod_date"))
    net_advancers = F.col("advancers") - F.col("decliners")
    return daily_stats.withColumn(
        "advance_decline_line", F.sum(net_advancers).over(running_window)
    )
