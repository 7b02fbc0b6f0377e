"""Quote table maintenance: snapshot merges and history compaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import closing_time, date_literal, look_back_start
from closebell.operators.series import current_quotes, values_struct
from closebell.settings import LOOK_BACK_DAYS
from closebell.sources.scratch import materialize
from closebell.sources.store import Days, Store
from closebell.tables import (
    EXCHANGE_DAY,
    HISTORY,
    QUOTE_KEY,
    QUOTE_TYPES,
    TableSpec,
    trading_day,
)

# One row per listing and date. Unlike the history, it drops symbols missing from a later snapshot.
MERGED_QUOTES = TableSpec("merged_quotes", QUOTE_TYPES, trading_day)


def merge_quotes(store: Store, quotes: DataFrame) -> DataFrame:
    """Atomically replace whole exchange-days in the merged table with the given quotes.

    Only the partitions containing those days are read and rewritten. Returns the resulting inserts,
    updates and deletes. The merge is idempotent: repeating it produces no changes.
    """
    target = store[MERGED_QUOTES]
    incoming = materialize(MERGED_QUOTES.conform(quotes))
    exchange_days = materialize(incoming.select(*EXCHANGE_DAY).distinct())
    days = target.days(exchange_days)
    replaced = target.read(days).join(exchange_days, EXCHANGE_DAY, "left_semi")

    def replace_exchange_days(existing: DataFrame) -> DataFrame:
        return existing.join(exchange_days, EXCHANGE_DAY, "left_anti").unionByName(
            incoming
        )

    target.update(days, replace_exchange_days)
    return diff_quotes(replaced, incoming)


def diff_quotes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of quotes, with new values for inserts and updates and old ones for deletes."""
    old, new = F.col("old"), F.col("new")
    joined = before.select(*QUOTE_KEY, values_struct().alias("old")).join(
        after.select(*QUOTE_KEY, values_struct().alias("new")), QUOTE_KEY, "full"
    )
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .withColumn("shown", F.coalesce(new, old))
        .select(
            *QUOTE_KEY,
            action.alias("action"),
            "shown.*",
            old["close"].alias("old_close")
        )
    )


def compact_history(
    store: Store, today: date, days_back: int = LOOK_BACK_DAYS, only: Days | None = None
) -> None:
    """Compact the whole history, or just the partitions containing the days in ``only``.

    Removes duplicates, and superseded intraday loads for dates before the look-back window. Current
    quotes are unchanged. The rewrite also merges the small files produced by hourly loads.
    """
    is_old = F.col("eod_date") < date_literal(look_back_start(today, days_back))
    is_intraday = F.col("load_date") < closing_time(F.col("eod_date"))

    def compact(loads: DataFrame) -> DataFrame:
        recent_or_final = loads.filter(~(is_old & is_intraday)).distinct()
        never_superseded = current_quotes(loads.filter(is_old)).filter(is_intraday)
        return recent_or_final.unionByName(never_superseded)

    history = store[HISTORY]
    if only is None:
        history.overwrite(compact(history.read()))
    else:
        history.update(only, compact)
