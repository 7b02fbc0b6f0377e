"""The file log: a work queue of exchange-days that also tracks their load status.

A row is queued as pending, marked as done once its day is loaded, and requeued (reset to pending)
when the day needs reloading. The log has no exchange column; the exchange is the suffix of the id.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.control.calendar import DAY_COLUMN
from closebell.control.log_rows import (
    DONE,
    NO,
    PENDING,
    YES,
    assign_sequence_numbers,
    update_matching,
)
from closebell.functions.dates import date_key, timestamp_ntz_literal
from closebell.functions.log_ids import exchange_in_id
from closebell.sources.store import Store
from closebell.tables import FILE_LOG

# System and package ids that identify the quote feed in the log.
QUOTE_SYSTEM = "EOD"
QUOTE_PACKAGE = "DP001"

LOG_ID = "file_extraction_id"


def is_quote_row() -> Column:
    return F.col("data_package_id") == QUOTE_PACKAGE


def is_pending() -> Column:
    return F.col("file_processed_flag") == PENDING


def is_done() -> Column:
    return F.col("file_processed_flag") == DONE


def get_quote_log_rows(log: DataFrame, processed_flag: str | None = None) -> DataFrame:
    """Return the quote package's log rows, optionally filtered by processed flag.

    Adds ``se`` and the row's date as both ``eod_date`` (date) and ``quote_date`` (string).
    """
    quote_log = log.filter(is_quote_row())
    if processed_flag is not None:
        quote_log = quote_log.filter(F.col("file_processed_flag") == processed_flag)
    extraction_date = F.col("file_extraction_date")
    return quote_log.withColumns(
        {
            "se": exchange_in_id(F.col(LOG_ID)),
            "eod_date": extraction_date,
            "quote_date": date_key(extraction_date),
        }
    )


def build_file_log_rows(
    days: DataFrame, now: datetime, record_source: str | Column, **overrides: Column
) -> DataFrame:
    """Build full log rows from exchange-days with ``seq_no``. Rows are pending unless overridden."""
    column_values = {
        "seq_no": F.col("seq_no"),
        "load_date": timestamp_ntz_literal(now),
        "record_source": F.lit(record_source),
        "system_id": F.lit(QUOTE_SYSTEM),
        "data_package_id": F.lit(QUOTE_PACKAGE),
        "file_modified_flag": F.lit(NO),
        "file_creation_date": F.col(DAY_COLUMN),
        "file_modification_date": F.col(DAY_COLUMN),
        "file_extraction_id": F.col(LOG_ID),
        "file_extraction_date": F.col(DAY_COLUMN),
        "file_read_date": timestamp_ntz_literal(now),
        "file_processed_flag": F.lit(PENDING),
        **overrides,
    }
    return FILE_LOG.conform(
        days.withColumns(dict.fromkeys(FILE_LOG.columns, F.lit(None)) | column_values)
    )


def append_file_log(
    store: Store, days: DataFrame, now: datetime, record_source: str
) -> None:
    """Append exchange-days as pending rows. Their ids must not already be in the log."""
    log = store[FILE_LOG]
    log.append(
        build_file_log_rows(
            assign_sequence_numbers(days, log.read(), LOG_ID), now, record_source
        )
    )


def upsert_file_log(
    store: Store, days: DataFrame, now: datetime, record_source: str | Column
) -> None:
    """Upsert distinct exchange-days as pending: requeue existing ids and insert new ones."""
    log = store[FILE_LOG]

    def apply_upsert(existing: DataFrame) -> DataFrame:
        new_days = days.join(existing.filter(is_quote_row()), LOG_ID, "left_anti")
        numbered_days = assign_sequence_numbers(new_days, log.read(), LOG_ID)
        return rearmed(existing, days, now).unionByName(
            build_file_log_rows(numbered_days, now, record_source)
        )

    log.update(log.days(days), apply_upsert)


def requeue_file_log_rows(store: Store, ids: DataFrame, now: datetime) -> None:
    """Reset the rows with these ids to pending, preserving their last processed timestamp."""
    log = store[FILE_LOG]
    log.update(log.days(ids), lambda existing: rearmed(existing, ids, now))


def mark_file_log_processed(store: Store, ids: DataFrame, now: datetime) -> None:
    """Mark the pending rows with these ids as done. This operation is idempotent."""
    pending_rows = get_quote_log_rows(store[FILE_LOG].read(), PENDING)
    mark_pending_rows_processed(store, pending_rows.join(ids, LOG_ID, "left_semi"), now)


def mark_pending_rows_processed(
    store: Store, pending_rows: DataFrame, now: datetime
) -> None:
    """Mark rows that are known to be pending as done, reading only their log partitions."""
    log = store[FILE_LOG]
    is_pending_quote = is_quote_row() & is_pending()
    assignments = {
        "file_processed_flag": F.lit(DONE),
        "file_processed_date": timestamp_ntz_literal(now),
    }
    log.update(
        log.days(pending_rows),
        lambda existing: update_matching(
            existing, pending_rows, LOG_ID, assignments, is_pending_quote
        ),
    )


def rearmed(log: DataFrame, ids: DataFrame, now: datetime) -> DataFrame:
    """Return the log with the matching quote rows reset to pending and marked as modified."""
    timestamps = dict.fromkeys(
        ["load_date", "file_read_date", "file_modification_date"],
        timestamp_ntz_literal(now),
    )
    flags = {"file_modified_flag": F.lit(YES), "file_processed_flag": F.lit(PENDING)}
    return update_matching(log, ids, LOG_ID, timestamps | flags, is_quote_row())
