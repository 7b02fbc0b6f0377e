"""Queries on the calendar and the logs in a data folder.

Queries that modify a log write to a scratch store and return the stored result.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.control import (
    audits,
    calendar,
    diagnosis,
    file_log,
    progress,
    repair,
)
from closebell.control.file_log import LOG_ID
from closebell.control.log_rows import PENDING
from closebell.functions.dates import timestamp_ntz_literal
from closebell.functions.log_ids import file_extraction_id
from closebell.settings import EXPORT_DAY, EXPORT_TIME, LOOK_BACK_DAYS
from closebell.sources.store import Store, read_table, read_tables
from closebell.tables import (
    APPLIED_FETCHES,
    EXCHANGES,
    FILE_LOG,
    HISTORY,
    HOLIDAYS,
    PAYLOADS,
    RUN_LOG,
)

_CYCLE_INTERVAL = timedelta(hours=1)


def trading_calendar(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """List the days in the look-back window, to check which ones the loader should expect.

    One row per exchange and calendar day before today, including non-trading days, with both log ids.
    """
    exchanges, holidays = read_tables(spark, data_dir, EXCHANGES, HOLIDAYS)
    return calendar.trading_calendar(exchanges, holidays, today, LOOK_BACK_DAYS)


def file_log_upsert(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Upsert today's log rows (the first step of a refresh) and return the full log.

    On a trading day, each exchange's row for today is reset to pending, or inserted if it does not
    exist.
    """
    store = Store.scratch(spark, data_dir)
    exchange_days = calendar.build_exchange_days_for_today(
        store[EXCHANGES].read(), store[HOLIDAYS].read(), now.date()
    )
    file_log.upsert_file_log(store, exchange_days, now, "refresh")
    return store[FILE_LOG].read()


def file_log_mark_processed(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Sync the log with the applied fetches and return the full log.

    Pending rows with an applied fetch are marked as done. The step runs for this cycle and the
    next; it is idempotent, so the second run is a no-op.
    """
    store = Store.scratch(spark, data_dir)
    applied_id = file_extraction_id(F.col("quote_date"), F.col("se"))
    ids = store[APPLIED_FETCHES].read().select(applied_id.alias(LOG_ID))
    for cycle_time in (now, now + _CYCLE_INTERVAL):
        file_log.mark_file_log_processed(store, ids, cycle_time)
    return store[FILE_LOG].read()


def load_coverage(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Report each exchange's load coverage over the look-back window.

    One row per configured exchange, with counts of done, pending, unknown and missing trading days.
    Also includes the latest done and earliest pending dates, which may fall outside the window.
    """
    return progress.load_coverage(
        *_read_control_tables(spark, data_dir), today, LOOK_BACK_DAYS
    )


def load_gap_ranges(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """List load gaps so that those outside the look-back window can be queued manually.

    One row per exchange and range of consecutive unprocessed trading days.
    """
    return progress.load_gap_ranges(
        *_read_control_tables(spark, data_dir), today, LOOK_BACK_DAYS
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency between market close and quote availability.

    One row per exchange and month, with the median, 95th percentile and maximum latency in seconds,
    and the number of loads more than a day late.
    """
    return progress.load_latency(read_table(spark, data_dir, FILE_LOG))


def file_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log rows that need repair.

    One row per log row and failed check: a malformed id, a missing or mismatched date, an unknown
    exchange, an invalid flag, a missing processed timestamp, or a duplicate exchange-day.
    """
    return audits.file_log_audit(*read_tables(spark, data_dir, FILE_LOG, EXCHANGES))


def log_quote_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three records of a load: done flag, applied fetch and stored quotes.

    One row per exchange-day that has one or two of them but not all three.
    """
    tables = read_tables(spark, data_dir, FILE_LOG, APPLIED_FETCHES, HISTORY)
    return audits.log_quote_reconciliation(*tables)


def alert_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates whose alerts may be stale.

    One row per quote date, with its run status (``never_run``, ``open``, ``stale`` or ``current``)
    and the number of listings loaded since the run.
    """
    return audits.alert_run_audit(*read_tables(spark, data_dir, HISTORY, RUN_LOG))


def intraday_final_rearm(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Requeue past days that have only an intraday snapshot, so it is not treated as final.

    One row per done log row that was reset to pending because all loads for its day ran before
    market close.
    """
    store = Store.scratch(spark, data_dir)
    requeued = audits.requeue_intraday_only_days(store, now)
    requeued_rows = file_log.get_quote_log_rows(store[FILE_LOG].read(), PENDING).join(
        requeued, LOG_ID
    )
    status_columns = [
        "load_date",
        "file_modified_flag",
        "file_processed_flag",
        "file_processed_date",
    ]
    return requeued_rows.select(
        LOG_ID, "se", "file_extraction_date", "last_quote_load", *status_columns
    )


def file_log_repair(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Repair the file log from the stored quotes, so that no day is skipped or left unrecorded.

    One row per log row that had its date restored from its id, was reset to pending, or was
    inserted for a day that has quotes but no log row.
    """
    store = Store.scratch(spark, data_dir)
    repairs = repair.repair_file_log(store, store[EXCHANGES].read(), now)
    status_columns = [
        "file_extraction_date",
        "file_processed_flag",
        "file_processed_date",
    ]
    repaired_rows = file_log.get_quote_log_rows(store[FILE_LOG].read()).join(
        repairs, LOG_ID
    )
    return repaired_rows.select(LOG_ID, "se", *status_columns, *repair.REPAIR_TYPES)


def pending_day_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why each pending day is still pending, to determine how to resolve it.

    One row per pending log row, with the reason, the number of landed responses and the latest
    response status.
    """
    payloads, applied_fetches = read_tables(spark, data_dir, PAYLOADS, APPLIED_FETCHES)
    return diagnosis.pending_day_diagnosis(
        *_read_control_tables(spark, data_dir), payloads, applied_fetches
    )


def landing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed responses as still needed for a load or safe to purge.

    One row per response, with its size and state: ``needed``, ``loaded``, ``superseded`` or
    ``invalid``.
    """
    return diagnosis.landing_retention(
        *read_tables(spark, data_dir, PAYLOADS, APPLIED_FETCHES, FILE_LOG)
    )


def _read_control_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, FILE_LOG, HOLIDAYS, EXCHANGES)
