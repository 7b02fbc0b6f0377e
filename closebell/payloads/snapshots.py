"""Compare snapshots with earlier polls of the same day and with the previous quoted day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import exchange_local_time
from closebell.operators.series import values_struct
from closebell.operators.skew import Groups
from closebell.operators.trailing import before
from closebell.payloads.parsing import (
    deduplicate_responses,
    get_latest_responses,
    quote_project,
    valid_responses,
)
from closebell.sources.scratch import materialize
from closebell.tables import (
    EXCHANGE_DAY,
    QUOTE_KEY,
    REQUEST_KEY,
    RESPONSE_KEY,
    VALUES,
    requested_day,
)

SHORT_SNAPSHOT_PERCENT = 20


def snapshot_diff(payloads: DataFrame) -> DataFrame:
    """Count added, withdrawn, changed and unchanged symbols per valid poll after a day's first."""
    responses = _distinct_valid_responses(payloads)
    previous = F.col("previous")
    prev_fetch_ms = previous["fetch_ms"].alias("prev_fetch_ms")
    exchange_days = Groups.measure(responses, REQUEST_KEY)
    polls = (
        exchange_days.with_previous(
            responses.drop("quotes"), "fetch_ms", ["quote_count"]
        )
        .filter(previous.isNotNull())
        .withColumn("prev_count", previous["quote_count"])
        .select(*RESPONSE_KEY, prev_fetch_ms, "quote_count", "prev_count")
    )
    overlap_counts = (
        _with_previous_poll(responses)
        .groupBy(*RESPONSE_KEY, prev_fetch_ms)
        .agg(
            F.count("*").alias("in_both"),
            F.count_if(values_struct() == values_struct("previous")).alias("unchanged"),
        )
    )
    in_both = F.col("in_both")
    return (
        polls.join(overlap_counts, [*RESPONSE_KEY, "prev_fetch_ms"], "left")
        .fillna(0, ["in_both", "unchanged"])
        .select(
            *RESPONSE_KEY,
            "prev_fetch_ms",
            (F.col("quote_count") - in_both).alias("added"),
            (F.col("prev_count") - in_both).alias("withdrawn"),
            (in_both - F.col("unchanged")).alias("changed"),
            "unchanged",
        )
    )


def intraday_increments(payloads: DataFrame) -> DataFrame:
    """Compute close and volume deltas between cumulative polls fetched on their trading day."""
    fetch_day = exchange_local_time(F.col("fetch_ms")).cast("date")
    quotes = _with_previous_poll(
        _distinct_valid_responses(payloads.filter(fetch_day == requested_day()))
    )
    previous = F.col("previous")
    volume = F.col("volume")
    volume_delta = F.when(previous.isNull(), volume).otherwise(
        F.try_subtract(volume, previous["volume"])
    )
    return quotes.select(
        *QUOTE_KEY,
        "fetch_ms",
        previous["fetch_ms"].alias("prev_fetch_ms"),
        "close",
        (F.col("close") - previous["close"]).alias("close_change"),
        volume_delta.alias("volume_added"),
    )


def short_snapshot_check(payloads: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the symbols in each day's latest valid snapshot with the exchange's prior quoted day.

    A truncated snapshot can pass validation and mark its day complete with many symbols missing.
    """
    snapshots = materialize(
        get_latest_responses(valid_responses(payloads)).select(
            "se",
            requested_day().alias("eod_date"),
            "fetch_ms",
            F.col("quotes.symbol").alias("sent"),
        )
    )
    checks = materialize(
        snapshots.join(_baseline_dates(snapshots, history), EXCHANGE_DAY)
    )
    baseline_key = ["se", "baseline_date"]
    baseline_symbols = materialize(
        history.select("se", F.col("eod_date").alias("baseline_date"), "symbol")
        .join(checks, baseline_key, "left_semi")
        .distinct()
    )
    baseline_counts = baseline_symbols.groupBy(*baseline_key).agg(
        F.count("*").alias("expected")
    )
    overlap_counts = (
        checks.select(*baseline_key, "eod_date", F.explode("sent").alias("symbol"))
        .join(baseline_symbols, [*baseline_key, "symbol"], "left_semi")
        .groupBy(*EXCHANGE_DAY)
        .agg(F.count("*").alias("in_both"))
    )
    missing_count = F.col("expected") - F.col("in_both")
    return (
        checks.join(baseline_counts, baseline_key, "left")
        .join(overlap_counts, EXCHANGE_DAY, "left")
        .fillna(0, ["expected", "in_both"])
        .select(
            *EXCHANGE_DAY,
            "fetch_ms",
            "baseline_date",
            "expected",
            missing_count.alias("absent"),
            (F.size("sent") - F.col("in_both")).alias("unexpected"),
            (missing_count * 100 > F.col("expected") * SHORT_SNAPSHOT_PERCENT).alias(
                "is_short"
            ),
        )
    )


def _distinct_valid_responses(payloads: DataFrame) -> DataFrame:
    return materialize(valid_responses(deduplicate_responses(payloads)))


def _with_previous_poll(responses: DataFrame) -> DataFrame:
    """Return each quote with its values from the latest earlier poll that includes the symbol."""
    quotes = quote_project(responses, "quote_date", "fetch_ms")
    return Groups.measure(quotes, QUOTE_KEY).with_previous(quotes, "fetch_ms", VALUES)


def _baseline_dates(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Return the exchange's latest earlier date with quotes for each exchange-day."""
    quoted_days = history.select(*EXCHANGE_DAY, F.col("eod_date").alias("quoted"))
    all_days = quoted_days.unionByName(
        snapshots.select(*EXCHANGE_DAY), allowMissingColumns=True
    )
    distinct_days = all_days.groupBy(*EXCHANGE_DAY).agg(F.max("quoted").alias("quoted"))
    window = before(Window.partitionBy("se").orderBy("eod_date"))
    return distinct_days.select(
        *EXCHANGE_DAY, F.max("quoted").over(window).alias("baseline_date")
    )
