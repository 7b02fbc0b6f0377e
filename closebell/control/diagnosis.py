"""Queue and landing area diagnostics: why days are pending and which responses can be purged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.control.calendar import with_holiday_flag
from closebell.control.file_log import LOG_ID, get_quote_log_rows
from closebell.control.log_rows import PENDING
from closebell.functions.dates import is_weekday
from closebell.operators.skew import Groups
from closebell.payloads.parsing import is_valid, validate_responses
from closebell.sources.scratch import materialize
from closebell.tables import EXCHANGE_DAY, REQUEST_KEY, RESPONSE_KEY


def pending_day_diagnosis(
    log: DataFrame,
    holidays: DataFrame,
    exchanges: DataFrame,
    payloads: DataFrame,
    applied_fetches: DataFrame,
) -> DataFrame:
    """Return each pending row with the ``reason`` it is pending and its latest response status.

    The next backfill marks ``loadable`` and ``already_loaded`` rows as done. ``never_fetched`` and
    ``no_valid_response`` rows need a fetch, and the rest need manual intervention.
    """
    pending_rows = get_quote_log_rows(log, PENDING)
    response_summary = _summarise_responses(
        _get_validation_results(payloads.join(pending_rows, REQUEST_KEY, "left_semi")),
        applied_fetches,
    )
    known_exchanges = exchanges.select("se", F.lit(True).alias("is_listed"))
    reason = (
        F.when(F.isnull("eod_date"), "no_date")
        .when(F.isnull("is_listed"), "unlisted_exchange")
        .when(F.col("applied_ms") >= F.col("newest_valid_ms"), "already_loaded")
        .when(F.isnotnull("newest_valid_ms"), "loadable")
        .when(F.col("is_holiday") | ~is_weekday(F.col("eod_date")), "closed_day")
        .when(F.isnull("responses"), "never_fetched")
        .otherwise("no_valid_response")
    )
    return (
        with_holiday_flag(pending_rows, holidays, "eod_date")
        .join(known_exchanges, "se", "left")
        .join(materialize(response_summary), REQUEST_KEY, "left")
        .select(
            LOG_ID, *EXCHANGE_DAY, reason.alias("reason"), "responses", "last_status"
        )
        .fillna(0, ["responses"])
    )


def landing_retention(
    payloads: DataFrame, applied_fetches: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each landed response's ``state`` and size. Loads depend only on ``needed`` responses.

    A day's latest valid response is needed until it is applied. It is also needed while the day is
    pending, even if applied, because a day is only marked as done if it has a valid response.
    """
    responses = materialize(_get_validation_results(payloads))
    pending_days = get_quote_log_rows(log, PENDING).select(
        *REQUEST_KEY, F.lit(True).alias("is_pending")
    )
    response_summary = _summarise_responses(responses, applied_fetches).join(
        pending_days.distinct(), REQUEST_KEY, "left"
    )
    fetch_ms = F.col("fetch_ms")
    state = (
        F.when(~is_valid(), "invalid")
        .when(F.col("is_pending") & (fetch_ms == F.col("newest_valid_ms")), "needed")
        .when(fetch_ms == F.col("applied_ms"), "loaded")
        .when(fetch_ms < F.greatest("applied_ms", "newest_valid_ms"), "superseded")
        .otherwise("needed")
    )
    enriched_responses = Groups.measure(responses, REQUEST_KEY).join(
        responses, response_summary, ["fetch_ms"]
    )
    return enriched_responses.select(
        *RESPONSE_KEY, state.alias("state"), "payload_bytes"
    )


def _get_validation_results(payloads: DataFrame) -> DataFrame:
    payload_bytes = (
        F.zeroifnull(F.octet_length("payload")).cast("bigint").alias("payload_bytes")
    )
    return (
        validate_responses(payloads)
        .select(*RESPONSE_KEY, "status", payload_bytes)
        .distinct()
    )


def _summarise_responses(
    validation_results: DataFrame, applied_fetches: DataFrame
) -> DataFrame:
    """Aggregate landed responses per exchange-day and add the timestamp of the applied fetch."""
    summary = validation_results.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("responses"),
        F.max_by("status", "fetch_ms").alias("last_status"),
        F.max(F.when(is_valid(), F.col("fetch_ms"))).alias("newest_valid_ms"),
    )
    return summary.join(
        applied_fetches.withColumnRenamed("fetch_ms", "applied_ms"), REQUEST_KEY, "left"
    )
