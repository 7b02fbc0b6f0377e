"""Market analytics queries over the quote history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import correlation, market, performance, trend
from closebell.sources.store import read_table
from closebell.tables import HISTORY


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and rolling volatility for every listing.

    One row per series quote after the first: its return, and the annualised standard deviation of
    the last 20 returns.
    """
    return performance.returns_and_volatility(read_table(spark, data_dir, HISTORY))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly OHLCV bars for charts.

    One row per listing, grain and period. Weeks start on Monday, and nulls are ignored.
    """
    return performance.period_bars(read_table(spark, data_dir, HISTORY))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each listing.

    One row per listing that had a drawdown, with its peak, trough and recovery date.
    """
    return performance.max_drawdown(read_table(spark, data_dir, HISTORY))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exchange's top daily gainers and losers.

    Up to five rows per exchange-day and side, ranked by the size of the return.
    """
    return market.top_movers(read_table(spark, data_dir, HISTORY))


def exchange_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily market breadth and trading activity for each exchange.

    One row per exchange-day: counts of advancing, declining and unchanged listings, volume,
    turnover and the running advance-decline line.
    """
    return market.exchange_daily_summary(read_table(spark, data_dir, HISTORY))


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum indicators for use in alert rules.

    One row per series quote, with its 12- and 26-quote exponential moving averages and its 14-quote
    relative strength index.
    """
    return trend.compute_trend_indicators(read_table(spark, data_dir, HISTORY))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated listings, which tend to trigger the same alerts.

    One row per pair on an exchange whose returns have a correlation of at least 0.9 over 60 or more
    common dates.
    """
    return correlation.find_correlated_pairs(read_table(spark, data_dir, HISTORY))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated listings, such as share classes and trackers, to deduplicate their alerts.

    One row per listing with a series. Each group is a connected component of the correlation graph,
    identified by its smallest symbol.
    """
    return correlation.find_comovement_groups(read_table(spark, data_dir, HISTORY))
