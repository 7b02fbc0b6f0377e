"""The business vault: one quote per security and date, consolidated across its exchanges.

Refreshes are incremental. The file log tracks which completed exchange-days have been refreshed, so
each run rebuilds only the dates loaded since the previous run.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.control.file_log import LOG_ID, is_quote_row, get_quote_log_rows
from closebell.control.log_rows import DONE, update_matching
from closebell.control.run_log import dates_of
from closebell.functions.dates import is_date_in, timestamp_ntz_literal
from closebell.functions.numbers import PRICE
from closebell.operators.series import price_series
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import (
    EXCHANGE_DAY,
    FILE_LOG,
    HISTORY,
    PRICES,
    TableSpec,
    trading_day,
)

CONSOLIDATED_QUOTES = TableSpec(
    "consolidated_quotes",
    {
        "symbol": "string",
        "eod_date": "date",
        "venues": "bigint",
        "primary_se": "string",
        **dict.fromkeys(PRICES, PRICE),
        "volume": "decimal(38,0)",
    },
    trading_day,
)


def business_vault_refresh(store: Store, now: datetime) -> None:
    """Rebuild each date with a load completed since its last refresh, then update the file log.

    A date is rebuilt from all of its completed exchange-days, and the result may be empty.
    """
    file_log = store[FILE_LOG]
    completed_df = get_quote_log_rows(file_log.read(), DONE).filter(
        F.col("eod_date").isNotNull()
    )
    is_stale = F.col("bv_refresh_start_date") < F.col("file_processed_date")
    needs_refresh = ~F.col("bv_processed_flag").eqNullSafe(DONE) | is_stale
    pending_df = materialize(
        completed_df.filter(needs_refresh).select(LOG_ID, "eod_date")
    )
    dates = dates_of(pending_df)
    is_affected = is_date_in("eod_date", dates)
    series_df = price_series(store[HISTORY].read(dates).filter(is_affected))
    completed_days_df = materialize(
        completed_df.filter(is_affected).select(*EXCHANGE_DAY)
    )
    consolidated_df = consolidate(
        series_df.join(completed_days_df, EXCHANGE_DAY, "left_semi")
    )
    store[CONSOLIDATED_QUOTES].update(
        dates, lambda df: df.filter(~is_affected).unionByName(consolidated_df)
    )

    updates = dict.fromkeys(
        ["bv_refresh_start_date", "bv_refresh_end_date"], timestamp_ntz_literal(now)
    )
    updates["bv_processed_flag"] = F.lit(DONE)
    file_log.update(
        file_log.days(pending_df),
        lambda df: update_matching(df, pending_df, LOG_ID, updates, is_quote_row()),
    )


def consolidate(series_df: DataFrame) -> DataFrame:
    """Aggregate quotes by symbol and date, taking open and close from the highest-volume exchange.

    Null and negative volumes count as 0, and ties are broken by the lowest exchange code. High and
    low are computed across all exchanges, ignoring non-positive values.
    """
    volume = F.greatest("volume", F.lit(0))
    aggregated_df = series_df.groupBy("symbol", "eod_date").agg(
        F.count("*").alias("venues"),
        F.min(
            F.struct(-volume, F.col("se").alias("primary_se"), "open", "close")
        ).alias("primary"),
        F.max(F.when(F.col("high") > 0, F.col("high"))).alias("high"),
        F.min(F.when(F.col("low") > 0, F.col("low"))).alias("low"),
        F.sum(volume.cast("decimal(28,0)")).alias("volume"),
    )
    return CONSOLIDATED_QUOTES.conform(aggregated_df.select("*", "primary.*"))
