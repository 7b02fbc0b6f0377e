"""Repair the file log, using the stored quotes as the source of truth for what was loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.control.calendar import DAY_COLUMN, with_log_id
from closebell.control.file_log import (
    LOG_ID,
    build_file_log_rows,
    is_done,
    is_pending,
    is_quote_row,
    get_quote_log_rows,
    rearmed,
)
from closebell.control.log_rows import DONE, assign_sequence_numbers, update_matching
from closebell.control.worklist import exchange_filter
from closebell.functions.dates import date_key
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import APPLIED_FETCHES, FILE_LOG, HISTORY, REQUEST_KEY, logged_day

RECORD_SOURCE = "repair"
REPAIR_TYPES = ["redated", "rearmed", "inserted"]


def repair_file_log(store: Store, exchanges: DataFrame, now: datetime) -> DataFrame:
    """Apply the repairs from ``find_required_repairs`` in one idempotent log write and return them.

    The applied fetch of a requeued day without quotes is deleted; otherwise the day would be marked
    as done again without a load. The delete runs first because a retry could no longer identify
    those days once the log is repaired.
    """
    log = store[FILE_LOG]
    applied_fetches = store[APPLIED_FETCHES]
    repairs = materialize(
        find_required_repairs(log.read(), store[HISTORY].read(), exchanges)
    )

    days_without_quotes = repairs.filter(F.col("rearmed") & F.isnull("last_load"))
    days_without_quotes = days_without_quotes.withColumn(
        "quote_date", date_key(F.col(DAY_COLUMN))
    )
    applied_fetches.update(
        applied_fetches.days(days_without_quotes),
        lambda existing: existing.join(days_without_quotes, REQUEST_KEY, "left_anti"),
    )

    def apply_repairs(existing: DataFrame) -> DataFrame:
        date_assignment = {"file_extraction_date": logged_day()}
        corrected_log = update_matching(
            existing, repairs.filter("redated"), LOG_ID, date_assignment, is_quote_row()
        )
        numbered_days = assign_sequence_numbers(
            repairs.filter("inserted"), log.read(), LOG_ID
        )
        done_overrides = {
            "file_processed_flag": F.lit(DONE),
            "file_processed_date": F.col("last_load"),
        }
        new_rows = build_file_log_rows(
            numbered_days, now, RECORD_SOURCE, **done_overrides
        )
        return rearmed(corrected_log, repairs.filter("rearmed"), now).unionByName(
            new_rows
        )

    log.update(log.days(repairs), apply_repairs)
    return repairs.select(LOG_ID, *REPAIR_TYPES)


def find_required_repairs(
    log: DataFrame, history: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return the id, date and ``last_load`` of each quote log row to repair for these exchanges.

    ``redated`` rows need their date reset to the one in their id prefix. ``rearmed`` rows have a
    date and need requeuing because they are done without quotes or have an invalid flag.
    ``inserted`` rows are to be added as done for days that have quotes but no log row.
    """
    quotes_by_day = exchange_filter(history, exchanges).groupBy(
        "se", F.col("eod_date").alias(DAY_COLUMN)
    )
    latest_loads = quotes_by_day.agg(F.max("load_date").alias("last_load"))
    quote_log = exchange_filter(get_quote_log_rows(log), exchanges).withColumn(
        DAY_COLUMN, F.coalesce(logged_day(), "eod_date")
    )
    is_new = F.isnull(LOG_ID)
    is_consistent = is_pending() | (is_done() & F.isnotnull("last_load"))
    flagged_rows = quote_log.join(latest_loads, ["se", DAY_COLUMN], "full").withColumns(
        {
            "redated": ~is_new & ~F.col(DAY_COLUMN).eqNullSafe(F.col("eod_date")),
            "rearmed": ~is_new
            & F.isnotnull(DAY_COLUMN)
            & ~is_consistent.eqNullSafe(True),
            "inserted": is_new,
            "old_id": F.col(LOG_ID),
        }
    )
    repairs = with_log_id(
        flagged_rows.filter(F.greatest(*REPAIR_TYPES)),
        "old_id",
        "last_load",
        *REPAIR_TYPES
    )
    return repairs.withColumn(LOG_ID, F.coalesce("old_id", LOG_ID)).drop("old_id")
