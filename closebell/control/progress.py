"""Load metrics: look-back coverage, gaps and latency after market close."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.control.calendar import DAY_COLUMN, date_spine, filter_trading_days
from closebell.control.file_log import is_done, is_pending, get_quote_log_rows
from closebell.control.log_rows import DONE
from closebell.functions.dates import closing_time, date_literal, look_back_start
from closebell.operators.percentiles import nearest_rank_percentiles
from closebell.operators.skew import Groups
from closebell.operators.trailing import so_far
from closebell.tables import EXCHANGE_DAY

LATE_AFTER_SECONDS = 24 * 60 * 60


def logged_days(log: DataFrame) -> DataFrame:
    """Aggregate the log per exchange-day, flagging whether any row ``is_done`` or ``is_pending``."""
    dated_rows = get_quote_log_rows(log).filter(F.col("eod_date").isNotNull())
    return dated_rows.groupBy(*EXCHANGE_DAY).agg(
        (F.count_if(is_done()) > 0).alias("is_done"),
        (F.count_if(is_pending()) > 0).alias("is_pending"),
    )


def load_coverage(
    log: DataFrame,
    holidays: DataFrame,
    exchanges: DataFrame,
    today: date,
    days_back: int,
) -> DataFrame:
    """Count each exchange's look-back trading days by status and report its oldest pending day."""
    trading_days = filter_trading_days(
        date_spine(log.sparkSession.range(1), today, days_back), holidays
    )
    # Safe to broadcast: at most one row per day in the look-back window.
    expected_days = trading_days.select(
        F.col(DAY_COLUMN).alias("eod_date"), F.lit(True).alias("counts")
    )
    is_expected, done, pending, eod_date = map(
        F.col, ["counts", "is_done", "is_pending", "eod_date"]
    )
    totals = (
        logged_days(log)
        .join(F.broadcast(expected_days), "eod_date", "left")
        .groupBy("se")
        .agg(
            F.count_if(is_expected & done).alias("done_days"),
            F.count_if(is_expected & ~done & pending).alias("pending_days"),
            F.count_if(is_expected & ~done & ~pending).alias("unknown_days"),
            F.count_if(is_expected).alias("logged_days"),
            F.max(F.when(done, eod_date)).alias("last_done"),
            F.min(F.when(pending, eod_date)).alias("oldest_pending"),
        )
    )
    missing_days = (
        expected_days.agg(F.count("*")).scalar() - F.col("logged_days")
    ).alias("missing_days")
    columns = [
        "done_days",
        "pending_days",
        "unknown_days",
        missing_days,
        "last_done",
        "oldest_pending",
    ]
    return exchanges.join(totals, "se", "left").fillna(0).select("se", *columns)


def load_gap_ranges(
    log: DataFrame,
    holidays: DataFrame,
    exchanges: DataFrame,
    today: date,
    days_back: int,
) -> DataFrame:
    """Return ranges of consecutive unprocessed trading days across each exchange's full history.

    ``lost_days`` counts days that are neither queued nor in the look-back window, which no backfill
    will pick up. Each exchange has one row per calendar date, bounding its join and window partition.
    """
    daily_status = logged_days(log)
    eod_date = F.col("eod_date")
    cutoff_date = date_literal(look_back_start(today, days_back))
    start_dates = exchanges.join(
        daily_status.groupBy("se").agg(F.min(eod_date).alias("start")), "se", "left"
    )
    day_offsets = F.sequence(
        F.lit(1), F.datediff(date_literal(today), F.least("start", cutoff_date))
    )
    calendar_days = start_dates.select(
        "se", F.explode(day_offsets).alias("age")
    ).select("se", F.date_sub(date_literal(today), "age").alias("eod_date"))
    trading_days = filter_trading_days(calendar_days, holidays, "eod_date").join(
        daily_status, EXCHANGE_DAY, "left"
    )
    running_done_count = F.count_if("is_done").over(
        so_far(Window.partitionBy("se").orderBy(eod_date))
    )
    return (
        trading_days.fillna(False)
        .withColumn("run", running_done_count)
        .filter(~F.col("is_done"))
        .groupBy("se", "run")
        .agg(
            F.min(eod_date).alias("first_day"),
            F.max(eod_date).alias("last_day"),
            F.count("*").alias("trading_days"),
            F.count_if("is_pending").alias("pending_days"),
            F.count_if(~F.col("is_pending") & (eod_date < cutoff_date)).alias(
                "lost_days"
            ),
        )
        .drop("run")
    )


def load_latency(log: DataFrame) -> DataFrame:
    """Return median, p95 and max seconds from market close to completion, by exchange and month."""
    elapsed = F.col("file_processed_date") - closing_time(F.col("eod_date"))
    delays = (
        get_quote_log_rows(log, DONE)
        .dropna(subset=["eod_date", "file_processed_date"])
        .select(
            "se",
            F.trunc("eod_date", "month").alias("month_start"),
            F.floor(elapsed.cast("decimal(18,6)")).cast("bigint").alias("delay"),
        )
    )
    month_groups = Groups.measure(delays, ["se", "month_start"])
    late_count = F.sum(
        F.when(F.col("delay") > LATE_AFTER_SECONDS, F.col("count")).otherwise(0)
    )
    percentiles = {"median_s": 50, "p95_s": 95, "max_s": 100}
    summary = nearest_rank_percentiles(
        delays, month_groups, "delay", percentiles, late_count.alias("late_loads")
    )
    return summary.withColumnRenamed("group_total", "loads")
