"""Queries on the landed responses in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closebell.payloads import parsing, profiling, snapshots
from closebell.sources.store import Store, read_table, read_tables
from closebell.tables import APPLIED_FETCHES, HISTORY, PAYLOADS, RESPONSE_KEY


def quote_xml_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw XML attributes of each quote, without type conversion.

    Returns one row per quote in each well-formed response, numbered in document order. Missing
    attributes are null and empty attributes remain empty strings.
    """
    return parsing.quote_xml_shred(read_table(spark, data_dir, PAYLOADS))


def quote_number_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid price and volume strings for reporting to the provider.

    Returns one row per attribute that is ``not_numeric`` or would ``overflow`` its column.
    """
    return profiling.quote_number_rejects(read_table(spark, data_dir, PAYLOADS))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the response that the next load would use for each exchange-day.

    Returns one row per exchange-day whose latest valid response is newer than its last applied
    fetch.
    """
    return parsing.latest_snapshot(
        *read_tables(spark, data_dir, PAYLOADS, APPLIED_FETCHES)
    )


def market_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter polls to extended market hours, in New York time.

    Returns one row per response fetched from 04:00 (inclusive) to 17:00 (exclusive).
    ``regular_hours`` flags those fetched on weekdays from 09:00.
    """
    polls = read_table(spark, data_dir, PAYLOADS).select(*RESPONSE_KEY).distinct()
    return profiling.market_hours_filter(polls)


def payload_change_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload changes between consecutive polls without parsing the XML.

    Returns one row per response that has a payload, with its fingerprint, the fingerprint of the
    exchange-day's previous poll, and a status of ``first``, ``same`` or ``changed``.
    """
    return profiling.payload_change_chain(read_table(spark, data_dir, PAYLOADS))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quote tags and attributes to detect schema drift in a feed.

    Returns one row per exchange, quote tag and attribute, with its occurrence count, when it was
    first and last seen, and whether the loader reads it.
    """
    return profiling.payload_schema_drift(read_table(spark, data_dir, PAYLOADS))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the previous one for the same exchange-day.

    Returns one row per valid response after the day's first, with symbol counts by change type.
    Values are compared numerically, so formatting differences do not count as changes.
    """
    return snapshots.snapshot_diff(read_table(spark, data_dir, PAYLOADS))


def intraday_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly trading activity from cumulative intraday polls.

    Returns one row per quote polled on its own trading day, with the change in close and volume
    since the symbol's previous poll.
    """
    return snapshots.intraday_increments(read_table(spark, data_dir, PAYLOADS))


def short_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated snapshots that pass validation.

    Returns one row per exchange-day with a valid response. ``is_short`` is true if the latest one
    is missing more than 20% of the symbols from the exchange's previous quoted day.
    """
    payloads, history = read_tables(spark, data_dir, PAYLOADS, HISTORY)
    return snapshots.short_snapshot_check(payloads, history)
