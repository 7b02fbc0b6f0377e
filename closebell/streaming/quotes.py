"""Tables maintained from a stream of loads that may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.alerts.incremental import USUAL_GAP_DAYS, QuoteSource, recent_alerts
from closebell.alerts.rules import match_rules
from closebell.functions.dates import is_date_in, with_days_before
from closebell.functions.numbers import PRICE
from closebell.functions.prices import moved_by
from closebell.operators.series import latest_value_aggregates
from closebell.operators.skew import Groups
from closebell.settings import MOVE_ALERT_PERCENT
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import (
    ALERT_RULES,
    HISTORY,
    LISTING,
    QUOTE_KEY,
    QUOTE_KEY_TYPES,
    TableSpec,
    trading_day,
)

CURRENT_QUOTES = TableSpec(
    "current_quotes", {**HISTORY.types, "first_load_date": "timestamp_ntz"}, trading_day
)
MOVE_ALERTS = TableSpec(
    "move_alerts", {**QUOTE_KEY_TYPES, "close": PRICE, "prev_close": PRICE}, trading_day
)
FIRST_RULE_HITS = TableSpec(
    "first_rule_hits",
    {
        "rule_id": "bigint",
        "subscriber_id": "bigint",
        "eod_date": "date",
        "load_date": "timestamp_ntz",
        "close": PRICE,
        "volume": "bigint",
    },
)


def merge_current_quotes(store: Store, loads: DataFrame) -> None:
    """Upsert a batch into current quotes by latest ``load_date``, regardless of arrival order."""
    table = store[CURRENT_QUOTES]
    dates = table.days(loads)
    is_affected = is_date_in("eod_date", dates)
    incoming_df = loads.withColumn("first_load_date", F.col("load_date"))
    first_load = F.min("first_load_date").alias("first_load_date")
    groups = Groups.measure(
        table.read(dates).filter(is_affected).unionByName(incoming_df), LISTING
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        versions_df = (
            existing_df.filter(is_affected)
            .unionByName(incoming_df)
            .withColumn("period", table.period())
        )
        # Reuse one shuffle for the merge and the write, unless skewed keys need aggregating first.
        prepared_df = (
            versions_df if groups.crowded else groups.in_ranges(versions_df, "period")
        )
        latest_df = prepared_df.groupBy(*QUOTE_KEY, "period").agg(
            *latest_value_aggregates(), first_load
        )
        return existing_df.filter(~is_affected).unionByName(latest_df.drop("period"))

    table.update(dates, merge, arranged=not groups.crowded)


def maintain_move_alerts(
    store: Store, loads: DataFrame, percent: float = MOVE_ALERT_PERCENT
) -> None:
    """Merge a batch into the current quotes, then insert, update or retract the affected alerts.

    Each listing's alerts are recomputed from its earliest date in the batch onwards.
    """
    merge_current_quotes(store, loads)
    cutoffs_df = materialize(
        loads.groupBy(*LISTING).agg(F.min("eod_date").alias("since"))
    )
    (min_date,) = cutoffs_df.agg(F.min("since")).first()
    if min_date is None:
        return
    quotes_table = store[CURRENT_QUOTES]
    alerts_table = store[MOVE_ALERTS]
    eod_date = F.col("eod_date")
    since = F.col("since")
    recent_df = (
        quotes_table.read_from(min(with_days_before([min_date], USUAL_GAP_DAYS)))
        .join(cutoffs_df, LISTING)
        .filter(eod_date >= F.date_sub(since, USUAL_GAP_DAYS))
    )
    series_df = recent_df.filter(F.col("close") > 0).select(*QUOTE_KEY, "close", since)
    new_alerts_df = recent_alerts(
        series_df,
        eod_date >= since,
        moved_by(percent),
        QuoteSource(quotes_table),
        unbroken=True,
    )

    def replace_alerts(existing_df: DataFrame) -> DataFrame:
        unaffected_df = existing_df.join(cutoffs_df, LISTING, "left").filter(
            since.isNull() | (eod_date < since)
        )
        return unaffected_df.drop("since").unionByName(new_alerts_df)

    alerts_table.update(
        alerts_table.days(recent_df.filter(eod_date >= since)), replace_alerts
    )


def record_first_rule_hits(store: Store, loads: DataFrame) -> None:
    """Record the earliest load that breached each alert rule's threshold."""
    close = F.col("close")
    threshold = F.col("threshold")
    candidates_df = loads.groupBy(*QUOTE_KEY, close, "volume").agg(
        F.min("load_date").alias("load_date")
    )
    # Unlike a price series, loads per listing are unbounded, so salt both the loads and the rules.
    salted_df, rules_df = Groups.measure(loads, LISTING).salt(
        candidates_df, store[ALERT_RULES].read(), ["eod_date", "load_date"], "part"
    )
    is_above = close > threshold
    is_below = (close > 0) & (close < threshold)
    hits_df = match_rules(
        rules_df, salted_df, is_above, is_below, on=[*LISTING, "part"]
    )
    all_hits_df = (
        store[FIRST_RULE_HITS].read().unionByName(FIRST_RULE_HITS.conform(hits_df))
    )
    first_hit = F.min(F.struct("load_date", "eod_date", "close", "volume")).alias(
        "first"
    )
    first_hits_df = all_hits_df.groupBy("rule_id", "subscriber_id").agg(first_hit)
    store[FIRST_RULE_HITS].overwrite(first_hits_df.select("*", "first.*"))
