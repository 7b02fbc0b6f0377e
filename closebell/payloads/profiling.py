"""Feed profiling: invalid numbers, schema drift, repeated polls and polling hours."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import exchange_local_time
from closebell.functions.hash_keys import fingerprint
from closebell.functions.numbers import is_number
from closebell.functions.xml import (
    QUOTE_ATTRIBUTES,
    count_quote_attributes,
    extract_quote_attributes,
)
from closebell.operators.skew import Groups
from closebell.payloads.parsing import CONVERTERS
from closebell.tables import REQUEST_KEY, RESPONSE_KEY

# Hours are in exchange-local time; weekdays are numbered from Monday = 0.
REGULAR_HOURS = range(9, 17)
EXTENDED_HOURS = range(4, 17)
WORKING_WEEK = range(5)
WHOLE_WEEK = range(7)


def quote_number_rejects(payloads: DataFrame) -> DataFrame:
    """Return the raw prices and volumes that are non-numeric or overflow their column type."""
    quote = F.col("quote")
    raw_text = F.col("raw_text")
    quotes = payloads.select(
        *RESPONSE_KEY,
        F.posexplode(extract_quote_attributes(F.col("payload"))).alias(
            "place", "quote"
        ),
    )
    cast_results = [
        F.struct(
            F.lit(name.title()).alias("attribute"),
            quote[name.title()].alias("raw_text"),
            convert(quote[name.title()]).isNull().alias("failed"),
        )
        for name, convert in CONVERTERS.items()
    ]
    return (
        quotes.select("*", F.inline(F.array(*cast_results)))
        .filter(raw_text.isNotNull() & F.col("failed"))
        .select(
            *RESPONSE_KEY,
            (F.col("place") + 1).alias("quote_no"),
            "attribute",
            quote["Symbol"].alias("symbol"),
            raw_text,
            F.when(is_number(raw_text), "overflow")
            .otherwise("not_numeric")
            .alias("reason"),
        )
        .distinct()
    )


def payload_schema_drift(payloads: DataFrame) -> DataFrame:
    """Profile each exchange's quote tags and attributes, with first and last seen times."""
    counts = payloads.select(
        *RESPONSE_KEY, F.inline(count_quote_attributes(F.col("payload")))
    ).distinct()
    profile = counts.groupBy("se", "tag", "attribute").agg(
        F.sum("quotes").alias("quotes"),
        F.count("*").alias("responses"),
        F.min("fetch_ms").alias("first_fetch_ms"),
        F.max("fetch_ms").alias("last_fetch_ms"),
    )
    return profile.withColumn("expected", F.col("attribute").isin(*QUOTE_ATTRIBUTES))


def payload_change_chain(payloads: DataFrame) -> DataFrame:
    """Detect changes between consecutive polls by fingerprint, without shuffling the payloads."""
    payload = F.col("payload")
    previous = F.col("previous")
    polls = payloads.filter(payload.isNotNull()).select(
        *RESPONSE_KEY,
        F.octet_length(payload).cast("bigint").alias("file_size"),
        fingerprint(payload).alias("file_hk"),
    )
    request_groups = Groups.measure(payloads, REQUEST_KEY)
    lagged = request_groups.with_previous(polls, "fetch_ms", ["file_hk"])
    status = (
        F.when(previous.isNull(), "first")
        .when(previous["file_hk"] == F.col("file_hk"), "same")
        .otherwise("changed")
    )
    return lagged.select(
        *RESPONSE_KEY,
        previous["fetch_ms"].alias("prev_fetch_ms"),
        "file_size",
        status.alias("status"),
        "file_hk",
        previous["file_hk"].alias("file_hk_prev"),
    )


def market_hours_filter(
    polls: DataFrame,
    hours: Collection[int] = EXTENDED_HOURS,
    weekdays: Collection[int] = WHOLE_WEEK,
) -> DataFrame:
    """Keep the rows fetched within the given hours; add ``local_time`` and ``regular_hours``."""
    with_local_time = polls.withColumn(
        "local_time", exchange_local_time(F.col("fetch_ms"))
    )
    return with_local_time.filter(_is_within_schedule(hours, weekdays)).withColumn(
        "regular_hours", _is_within_schedule(REGULAR_HOURS, WORKING_WEEK)
    )


def _is_within_schedule(hours: Collection[int], weekdays: Collection[int]) -> Column:
    return F.hour("local_time").isin(*hours) & F.weekday("local_time").isin(*weekdays)
