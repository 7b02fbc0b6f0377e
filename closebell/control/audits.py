"""Audit the logs for internal consistency and reconcile them with the stored quotes."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.control.file_log import (
    LOG_ID,
    requeue_file_log_rows,
    is_done,
    is_pending,
    get_quote_log_rows,
)
from closebell.control.log_rows import DONE
from closebell.control.run_log import alert_runs
from closebell.functions.dates import closing_time, date_key, date_literal
from closebell.functions.faults import failed_checks
from closebell.functions.log_ids import date_key_in_id, day_in_id, file_extraction_id
from closebell.operators.skew import Groups
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import (
    EXCHANGE_DAY,
    FILE_LOG,
    HISTORY,
    LISTING,
    QUOTE_KEY,
    requested_day,
)


def file_log_audit(log: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return one row per log row and failed check that would cause a skipped or duplicate load."""
    quote_log = get_quote_log_rows(log)
    log_id = F.col(LOG_ID)
    se = F.col("se")
    eod_date = F.col("eod_date")
    is_valid_id = (log_id == file_extraction_id(date_key(day_in_id(log_id)), se)) & (
        se != ""
    )
    failures = failed_checks(
        {
            "bad_id": ~is_valid_id.eqNullSafe(True),
            "no_date": eod_date.isNull(),
            "date_mismatch": F.col("quote_date") != date_key_in_id(log_id),
            "unknown_exchange": F.col("is_listed").isNull(),
            "bad_flag": ~(is_done() | is_pending()).eqNullSafe(True),
            "done_without_time": is_done() & F.col("file_processed_date").isNull(),
        }
    )
    known_exchanges = exchanges.select("se", F.lit(True).alias("is_listed"))
    row_failures = quote_log.join(known_exchanges, "se", "left").select(
        LOG_ID, F.explode(failures).alias("fault"), "seq_no"
    )

    dated_rows = quote_log.filter(eod_date.isNotNull())
    duplicate_days = (
        dated_rows.groupBy(*EXCHANGE_DAY).count().filter(F.col("count") > 1)
    )
    duplicate_rows = Groups.measure(dated_rows, EXCHANGE_DAY).join(
        dated_rows, duplicate_days, [LOG_ID]
    )
    return row_failures.unionByName(
        duplicate_rows.select(LOG_ID, F.lit("shared_day").alias("fault"), "seq_no")
    )


def log_quote_reconciliation(
    log: DataFrame, applied_fetches: DataFrame, history: DataFrame
) -> DataFrame:
    """Return exchange-days whose load status differs between the log, applied fetches and quotes."""
    sources = [
        get_quote_log_rows(log).select(*EXCHANGE_DAY, "file_processed_flag"),
        applied_fetches.select("se", requested_day().alias("eod_date"), "fetch_ms"),
        history.select(*QUOTE_KEY).distinct(),
    ]
    daily_status = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .filter(F.col("eod_date").isNotNull())
        .groupBy(*EXCHANGE_DAY)
        .agg(
            (F.count_if(is_done()) > 0).alias("is_done"),
            (F.count("fetch_ms") > 0).alias("is_applied"),
            F.count("symbol").alias("symbols"),
            (F.count_if(is_pending()) > 0).alias("is_pending"),
        )
    )
    loaded_flags = [F.col("is_done"), F.col("is_applied"), F.col("symbols") > 0]
    return daily_status.filter(F.greatest(*loaded_flags) & ~F.least(*loaded_flags))


def alert_run_audit(history: DataFrame, run_log: DataFrame) -> DataFrame:
    """Report whether each quote date's alert run started, finished and covered the latest load."""
    finished_at = F.when(F.col("db_processed_flag") == DONE, F.col("db_processed_date"))
    # Run ids are unique and each alert run id encodes a date, so there is at most one row per date.
    runs = alert_runs(run_log).select("eod_date", "seq_no", finished_at.alias("ran_at"))
    # Null out the listing key of processed rows so partial aggregation merges them before the shuffle.
    is_unprocessed = F.isnull("ran_at") | (F.col("load_date") > F.col("ran_at"))
    unprocessed_count = F.count_distinct(
        *(F.when(is_unprocessed, F.col(name)) for name in LISTING)
    )
    status = (
        F.when(F.count("seq_no") == 0, "never_run")
        .when(F.count("ran_at") == 0, "open")
        .when(unprocessed_count > 0, "stale")
        .otherwise("current")
    )
    return (
        history.join(F.broadcast(runs), "eod_date", "left")
        .groupBy("eod_date")
        .agg(
            F.max("load_date").alias("last_load"),
            status.alias("status"),
            unprocessed_count.alias("unseen_listings"),
        )
    )


def requeue_intraday_only_days(store: Store, now: datetime) -> DataFrame:
    """Requeue past days that are marked as done but were last loaded before market close.

    Returns the ids of the requeued rows, each with its day's ``last_quote_load``.
    """
    eod_date = F.col("eod_date")
    intraday_only_days = (
        store[HISTORY]
        .read()
        .filter(eod_date < date_literal(now.date()))
        .groupBy(*EXCHANGE_DAY)
        .agg(F.max("load_date").alias("last_quote_load"))
        .filter(F.col("last_quote_load") < closing_time(eod_date))
    )
    done_rows = get_quote_log_rows(store[FILE_LOG].read(), DONE)
    requeued = materialize(
        done_rows.join(intraday_only_days, EXCHANGE_DAY).select(
            LOG_ID, "last_quote_load"
        )
    )
    requeue_file_log_rows(store, requeued, now)
    return requeued
