"""Monitor the quote service using its response stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import floor_to, utc_day
from closebell.operators.trailing import so_far
from closebell.payloads.parsing import is_valid, validate_responses
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import RESPONSE_KEY, RESPONSE_KEY_TYPES, TableSpec

HOUR_MS = 3_600_000
# Polls are hourly, so a 90-minute gap means that the poller stopped.
SESSION_GAP_MS = 5_400_000


def _utc_day_partitioner(column: str) -> Callable[[], Column]:
    return lambda: utc_day(F.col(column))


# Each job stores one small row per response to deduplicate across micro-batches.
SEEN_RESPONSES = TableSpec(
    "seen_responses",
    {**RESPONSE_KEY_TYPES, "valid_quotes": "bigint", "payload_bytes": "bigint"},
    _utc_day_partitioner("fetch_ms"),
)
SEEN_POLLS = TableSpec(
    "seen_polls", RESPONSE_KEY_TYPES, _utc_day_partitioner("fetch_ms")
)

_HEALTH_SUM_COLUMNS = ["responses", "valid_responses", "quotes", "payload_bytes"]
FEED_HEALTH = TableSpec(
    "feed_health",
    dict.fromkeys(
        ["hour_ms", *_HEALTH_SUM_COLUMNS, "exchanges", "failing_exchanges"], "bigint"
    ),
    _utc_day_partitioner("hour_ms"),
)
POLL_SESSIONS = TableSpec(
    "poll_sessions",
    {"se": "string"}
    | dict.fromkeys(
        ["first_fetch_ms", "last_fetch_ms", "responses", "quote_dates"], "bigint"
    ),
    _utc_day_partitioner("first_fetch_ms"),
)


def update_feed_health(store: Store, payloads: DataFrame) -> None:
    """Validate and record new responses, then recompute health metrics for the affected hours."""
    seen_table = store[SEEN_RESPONSES]
    dates = seen_table.days(payloads)
    stats_df = validate_responses(payloads).select(
        *RESPONSE_KEY,
        F.when(is_valid(), F.col("quote_count")).alias("valid_quotes"),
        F.zeroifnull(F.octet_length("payload")).alias("payload_bytes"),
    )
    seen_table.append(
        stats_df.distinct().join(seen_table.read(dates), RESPONSE_KEY, "left_anti")
    )
    # Safe to broadcast: at most 24 rows per calendar day.
    hours_df = F.broadcast(_with_hour(payloads).select("hour_ms").distinct())
    affected_df = _with_hour(seen_table.read(dates)).join(
        hours_df, "hour_ms", "left_semi"
    )
    store[FEED_HEALTH].upsert(materialize(hourly_health(affected_df)), ["hour_ms"])


def hourly_health(responses_df: DataFrame) -> DataFrame:
    """Aggregate response metrics by hour, including how many exchanges had no valid response."""
    exchange_hours_df = responses_df.groupBy("hour_ms", "se").agg(
        F.count("*").alias("responses"),
        F.count("valid_quotes").alias("valid_responses"),
        F.sum(F.zeroifnull("valid_quotes")).alias("quotes"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    return exchange_hours_df.groupBy("hour_ms").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_SUM_COLUMNS),
        F.count("*").alias("exchanges"),
        F.count_if(F.col("valid_responses") == 0).alias("failing_exchanges"),
    )


def update_poll_sessions(store: Store, payloads: DataFrame) -> None:
    """Record new polls and rebuild each exchange's sessions from the earliest affected one."""
    seen_table = store[SEEN_POLLS]
    sessions_table = store[POLL_SESSIONS]
    polls_df = payloads.select(*RESPONSE_KEY).distinct()
    seen_table.append(
        polls_df.join(
            seen_table.read(seen_table.days(polls_df)), RESPONSE_KEY, "left_anti"
        )
    )

    since = F.col("since")
    first_polls_df = polls_df.groupBy("se").agg(F.min("fetch_ms").alias("since"))
    is_stale = F.col("last_fetch_ms") > since - SESSION_GAP_MS
    stale_sessions_df = (
        sessions_table.read().join(first_polls_df, "se").filter(is_stale)
    )
    starts_df = first_polls_df.union(stale_sessions_df.select("se", "first_fetch_ms"))
    cutoffs_df = materialize(starts_df.groupBy("se").agg(F.min(since).alias("since")))
    (min_date,) = cutoffs_df.agg(utc_day(F.min(since))).first()
    if min_date is None:
        return
    affected_df = (
        seen_table.read_from(min_date)
        .join(cutoffs_df, "se")
        .filter(F.col("fetch_ms") >= since)
    )

    def rebuild_sessions(existing_df: DataFrame) -> DataFrame:
        is_unaffected = since.isNull() | (F.col("first_fetch_ms") < since)
        unaffected_df = (
            existing_df.join(cutoffs_df, "se", "left")
            .filter(is_unaffected)
            .drop("since")
        )
        return unaffected_df.unionByName(poll_sessions(affected_df))

    sessions_table.update(seen_table.days(affected_df), rebuild_sessions)


def poll_sessions(polls_df: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessionise deduplicated polls by exchange, splitting on gaps of at least ``gap_ms``.

    Polls in the same time bucket of width ``gap_ms`` always share a session, so the window sorts
    only buckets: at most 16 per day with the default gap, regardless of the polling rate.
    """
    bucketed_df = polls_df.withColumn("slot", floor_to(F.col("fetch_ms"), gap_ms))
    bucket_bounds_df = bucketed_df.groupBy("se", "slot").agg(
        F.min("fetch_ms").alias("first"), F.max("fetch_ms").alias("last")
    )
    window = Window.partitionBy("se").orderBy("slot")
    is_new_session = F.col("first") - F.lag("last").over(window) >= gap_ms
    session_ids_df = bucket_bounds_df.withColumn("breaks", is_new_session).withColumn(
        "session", F.count_if("breaks").over(so_far(window))
    )
    return (
        bucketed_df.groupBy("se", "slot", "quote_date")
        .count()
        .join(session_ids_df, ["se", "slot"])
        .groupBy("se", "session")
        .agg(
            F.min("first").alias("first_fetch_ms"),
            F.max("last").alias("last_fetch_ms"),
            F.sum("count").alias("responses"),
            F.count_distinct("quote_date").alias("quote_dates"),
        )
        .drop("session")
    )


def _with_hour(responses_df: DataFrame) -> DataFrame:
    return responses_df.withColumn("hour_ms", floor_to(F.col("fetch_ms"), HOUR_MS))
