"""Alert queries over the quote history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closebell.alerts import moves, rules, signals, subscribers, triage
from closebell.sources.store import Store, read_table, read_tables
from closebell.tables import ALERT_RULES, HISTORY


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all alerts triggered by subscriber rules.

    One row per rule and date in its validity period on which the close crossed the threshold or the
    volume exceeded it. Invalid rules are written to a separate table.
    """
    store = Store.scratch(spark, data_dir)
    rules.rule_alerts(store)
    return store[rules.RULE_ALERTS].read()


def alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 10% move alerts that later loads changed, so subscribers can be notified.

    One row per quote whose alert is ``withdrawn``, ``added`` or ``amended`` when latest loads
    replace first loads, with the old and new prices.
    """
    return moves.alert_corrections(read_table(spark, data_dir, HISTORY))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the move alert at 5%, 10% and 20% to help choose a threshold.

    One row per exchange, threshold, direction and horizon of 1, 5 or 20 quotes, with how often the
    move continued and the mean growth.
    """
    return moves.alert_backtest(read_table(spark, data_dir, HISTORY))


def average_cross_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changes from crossovers of the 20-quote and 50-quote moving averages.

    One row per quote at which the fast average crosses above the slow one (``up``) or stops being
    above it (``down``).
    """
    return signals.average_cross_alerts(read_table(spark, data_dir, HISTORY))


def year_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new 52-week closing highs and lows for each listing.

    One row per new ``high`` or ``low``, with the previous extreme. The lookback window must contain
    at least 200 quotes.
    """
    return signals.year_extreme_alerts(read_table(spark, data_dir, HISTORY))


def volume_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in trading volume.

    One row per quote whose volume is at least five times the median of the listing's previous 20
    days with positive volume.
    """
    return signals.volume_spike_alerts(read_table(spark, data_dir, HISTORY))


def trailing_stop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quotes that would have triggered a 15% trailing stop.

    One row per trigger, with the preceding peak. Each trigger resets the peak to that close.
    """
    return signals.trailing_stop_alerts(read_table(spark, data_dir, HISTORY))


def alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify move alerts as real moves or artefacts of splits, bad prices and gaps.

    One row per 10% move, with its most likely ``cause``. A move is ``unconfirmed`` if later quotes
    are needed to distinguish it from a split or a feed error.
    """
    return triage.classify_alerts(read_table(spark, data_dir, HISTORY))


def subscriber_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each subscriber's rule alerts into a single daily digest.

    One row per subscriber and date, with the number of listings and the alert count per rule kind.
    """
    alert_rules, history = read_tables(spark, data_dir, ALERT_RULES, HISTORY)
    return subscribers.subscriber_alert_digest(rules.fired_rules(alert_rules, history))


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules that can never fire or that duplicate another rule of the same subscriber.

    One row per such rule, with the first check it fails.
    """
    alert_rules, history = read_tables(spark, data_dir, ALERT_RULES, HISTORY)
    return subscribers.rule_audit(alert_rules, history)
