"""Streaming loader that ingests snapshots on arrival, regardless of their file log status."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from closebell.control.calendar import DAY_COLUMN, with_log_id
from closebell.control.file_log import mark_file_log_processed, upsert_file_log
from closebell.functions.dates import market_now
from closebell.payloads.parsing import quote_project
from closebell.payloads.quarantine import screen_responses
from closebell.plans.loading import finish_staged_load, load_snapshots, new_snapshots
from closebell.plans.warehouse import Warehouse
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import (
    APPLIED_FETCHES,
    EXCHANGE_DAY,
    QUOTE_TYPES,
    RESPONSE_KEY,
    TableSpec,
    requested_day,
    trading_day,
)

RECORD_SOURCE = "stream"

# Streaming staging table: quotes from the last loaded snapshot of each exchange-day.
STAGED_SNAPSHOTS = TableSpec(
    "staged_snapshots", {**QUOTE_TYPES, "fetch_ms": "bigint"}, trading_day
)


def load_responses(
    store: Store,
    payloads: DataFrame,
    clock: Callable[[], datetime] = market_now,
    warehouse: Warehouse = Warehouse(),
) -> None:
    """Load the batch's latest valid response per exchange-day, unless a newer one was loaded.

    The file log entry is pending during the load and marked done once the warehouse has the quotes.
    """
    now = clock()
    finish_staged_load(store, warehouse.deliver)
    responses_df = screen_responses(store, payloads)
    dates = store[APPLIED_FETCHES].days(responses_df)
    snapshots_df = materialize(new_snapshots(store, responses_df, dates))
    upsert_file_log(store, _to_log_keys(snapshots_df), now, RECORD_SOURCE)
    store[STAGED_SNAPSHOTS].upsert(
        quote_project(snapshots_df, "fetch_ms"), EXCHANGE_DAY
    )
    load_snapshots(store, snapshots_df, dates, now, warehouse.deliver)
    # Join to applied fetches so that days loaded by an interrupted run are also marked processed.
    loaded_df = responses_df.join(
        store[APPLIED_FETCHES].read(dates), RESPONSE_KEY, "left_semi"
    )
    mark_file_log_processed(store, _to_log_keys(loaded_df), now)


def _to_log_keys(responses_df: DataFrame) -> DataFrame:
    return with_log_id(responses_df.select("se", requested_day().alias(DAY_COLUMN)))
