"""Run the streaming jobs as backfills that replay all available data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closebell.sources.store import Store
from closebell.streaming import feed, loader, quotes
from closebell.streaming.runner import BatchFunction, replay_table, start
from closebell.tables import HISTORY, PAYLOADS, TableSpec


def quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming loader and return the final staged snapshots.

    One row per quote in each exchange-day's latest valid response, excluding responses applied
    before the stream started.
    """
    store = _run_backfill(spark, data_dir, PAYLOADS, loader.load_responses)
    return store[loader.STAGED_SNAPSHOTS].read()


def stream_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current quotes from the stream of loads, regardless of arrival order.

    One row per listing and date, with the values and timestamp of its latest load and the timestamp
    of its first load.
    """
    store = _run_backfill(spark, data_dir, HISTORY, quotes.merge_current_quotes)
    return store[quotes.CURRENT_QUOTES].read()


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain 10% price move alerts from the stream of loads, retracting any that no longer apply.

    One row per alert that is still valid after all loads have been processed.
    """
    store = _run_backfill(spark, data_dir, HISTORY, quotes.maintain_move_alerts)
    return store[quotes.MOVE_ALERTS].read()


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per subscriber rule, on the first load to breach its threshold, even intraday.

    One row per triggered rule, with the triggering load. Later corrections do not retract it.
    """
    store = _run_backfill(spark, data_dir, HISTORY, quotes.record_first_rule_hits)
    return store[quotes.FIRST_RULE_HITS].read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for a quote service reliability dashboard.

    One row per clock hour, with counts of responses, valid responses, quotes, bytes and exchanges
    with no valid response.
    """
    store = _run_backfill(spark, data_dir, PAYLOADS, feed.update_feed_health)
    return store[feed.FEED_HEALTH].read()


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group polls into sessions to identify poller downtime.

    One row per exchange and session of polls less than 90 minutes apart. Gaps between sessions
    are outages.
    """
    store = _run_backfill(spark, data_dir, PAYLOADS, feed.update_poll_sessions)
    return store[feed.POLL_SESSIONS].read()


def _run_backfill(
    spark: SparkSession, data_dir: str, source: TableSpec, batch_fn: BatchFunction
) -> Store:
    store = Store.scratch(spark, data_dir)
    stream_df = replay_table(spark, data_dir, source)
    start(store, batch_fn.__name__, stream_df, batch_fn).awaitTermination()
    return store
