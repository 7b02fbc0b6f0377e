"""Parse XML responses into typed quotes.

Each response is validated as a whole within its own row, so validation needs no shuffle and a bad
payload does not affect the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import to_price, to_volume
from closebell.functions.xml import QUOTE_ATTRIBUTES, extract_quote_attributes
from closebell.sources.scratch import materialize
from closebell.tables import (
    PRICES,
    QUOTE_KEY,
    REQUEST_KEY,
    RESPONSE_KEY,
    VALUES,
    requested_day,
)

VALID = "valid"
# Converter for each value column. The feed's attribute name is the capitalised column name.
CONVERTERS = {**dict.fromkeys(PRICES, to_price), "volume": to_volume}

_MAX_BROADCAST_KEYS = 8_000_000


def deduplicate_responses(payloads: DataFrame) -> DataFrame:
    """Deduplicate the responses in a stored table, shuffling only the XML of duplicated keys.

    A table with fewer splits than cores is shuffled in full, which also parallelises parsing.
    """
    if (
        payloads.rdd.getNumPartitions()
        < payloads.sparkSession.sparkContext.defaultParallelism
    ):
        return payloads.distinct()
    key_hash = F.xxhash64(*RESPONSE_KEY)
    duplicate_keys = materialize(
        payloads.groupBy(key_hash.alias("key"))
        .count()
        .filter("count > 1")
        .select("key")
    )
    if duplicate_keys.count() > _MAX_BROADCAST_KEYS:
        return payloads.distinct()
    broadcast_keys = F.broadcast(duplicate_keys)
    join_condition = key_hash == F.col("key")
    duplicates = payloads.join(broadcast_keys, join_condition, "left_semi")
    return payloads.join(broadcast_keys, join_condition, "left_anti").union(
        duplicates.distinct()
    )


def quote_xml_shred(payloads: DataFrame) -> DataFrame:
    """Explode each distinct, well-formed response into one row of raw attributes per quote."""
    quotes = deduplicate_responses(payloads).select(
        *RESPONSE_KEY,
        F.posexplode(extract_quote_attributes(F.col("payload"))).alias(
            "place", "quote"
        ),
    )
    attribute_cols = (
        F.col("quote")[name].alias(name.lower()) for name in QUOTE_ATTRIBUTES
    )
    return quotes.select(
        *RESPONSE_KEY, (F.col("place") + 1).alias("quote_no"), *attribute_cols
    )


def validate_responses(payloads: DataFrame) -> DataFrame:
    """Add each response's ``status``, ``quote_count`` and typed ``quotes``.

    The status is the first failed check, or ``valid``. Count and quotes are null unless the payload
    is well-formed. Duplicate responses are kept, as it is cheaper to drop them once reduced.
    """
    texts, quotes = F.col("texts"), F.col("quotes")
    parsed = payloads.withColumn("texts", extract_quote_attributes(F.col("payload")))
    # Passing the result through a generator stops later filters from re-evaluating the conversion.
    typed = parsed.withColumn(
        "quotes", F.explode(F.array(F.transform(texts, _parse_quote)))
    )
    count = F.array_size(quotes)
    status = (
        F.when(requested_day().isNull(), "bad_date")
        .when(F.coalesce(F.octet_length("payload"), F.lit(0)) == 0, "empty")
        .when(quotes.isNull(), "malformed")
        .when(count == 0, "no_quotes")
        .when(F.exists(quotes["symbol"], F.isnull), "missing_symbol")
        .when(
            F.array_size(F.array_distinct(quotes["symbol"])) < count, "repeated_symbol"
        )
        .when(
            F.array_contains(F.zip_with(texts, quotes, _has_failed_cast), True),
            "bad_number",
        )
        .otherwise(VALID)
    )
    return typed.withColumns(
        {"status": status, "quote_count": count.cast("bigint")}
    ).drop("texts")


def is_valid() -> Column:
    return F.col("status") == VALID


def valid_responses(payloads: DataFrame) -> DataFrame:
    """Return the keys, ``quote_count`` and ``quotes`` of valid responses, including duplicates."""
    return (
        validate_responses(payloads)
        .filter(is_valid())
        .select(*RESPONSE_KEY, "quote_count", "quotes")
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched of each exchange-day's valid responses."""
    return responses.groupBy(*REQUEST_KEY).agg(
        F.max("fetch_ms").alias("fetch_ms"),
        F.max_by("quotes", "fetch_ms").alias("quotes"),
    )


def filter_unapplied(responses: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep responses newer than their day's last loaded fetch, which is added as ``applied_ms``."""
    last_loaded = applied.withColumnRenamed("fetch_ms", "applied_ms")
    is_newer = F.col("applied_ms").isNull() | (F.col("fetch_ms") > F.col("applied_ms"))
    return responses.join(last_loaded, REQUEST_KEY, "left").filter(is_newer)


def quote_project(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed row per quote. Exchange and date come from the request, never the XML."""
    dated = responses.withColumn("eod_date", requested_day())
    quotes = dated.select("se", "eod_date", *passthrough_cols, F.inline_outer("quotes"))
    return quotes.select(*QUOTE_KEY, *VALUES, *passthrough_cols)


def latest_snapshot(payloads: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each exchange-day's latest unapplied snapshot and how many valid ones it supersedes."""
    quote_counts = (
        valid_responses(payloads).select(*RESPONSE_KEY, "quote_count").distinct()
    )
    latest = quote_counts.groupBy(*REQUEST_KEY).agg(
        F.max("fetch_ms").alias("fetch_ms"),
        F.max_by("quote_count", "fetch_ms").alias("quote_count"),
        (F.count("*") - 1).alias("superseded"),
    )
    return filter_unapplied(latest, applied).select(
        *RESPONSE_KEY, "applied_ms", "quote_count", "superseded"
    )


def _parse_quote(texts: Column) -> Column:
    values = (
        convert(texts[name.title()]).alias(name) for name, convert in CONVERTERS.items()
    )
    return F.struct(texts["Symbol"].alias("symbol"), *values)


def _has_failed_cast(texts: Column, quote: Column) -> Column:
    return F.greatest(
        *(texts[name.title()].isNotNull() & quote[name].isNull() for name in VALUES)
    )
