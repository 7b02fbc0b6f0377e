"""Subscriber alert rules: a threshold on one listing's close or volume, with a validity period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import PRICE
from closebell.operators.series import listing_series, with_previous_close
from closebell.operators.skew import Groups
from closebell.sources.store import Store
from closebell.tables import ALERT_RULES, HISTORY, LISTING, TableSpec, trading_day

RULE_KINDS = ("above", "below", "volume")

REJECTED_RULES = TableSpec("rejected_rules", {**ALERT_RULES.types, "reason": "string"})
RULE_ALERTS = TableSpec(
    "rule_alerts",
    {
        "rule_id": "bigint",
        "eod_date": "date",
        "subscriber_id": "bigint",
        "se": "string",
        "symbol": "string",
        "rule_kind": "string",
        "threshold": PRICE,
        "close": PRICE,
        "prev_close": PRICE,
        "volume": "bigint",
    },
    trading_day,
)

# Each rule is evaluated against every quote of its listing, so it fans out to about this many rows.
_ESTIMATED_QUOTES_PER_RULE = 250


def rejection_reason() -> Column:
    """Return the reason a rule is invalid, or null if it is valid."""
    return (
        F.when(~F.col("rule_kind").isin(*RULE_KINDS).eqNullSafe(True), "unknown_kind")
        .when(F.isnull("se") | F.isnull("symbol"), "no_listing")
        .when(F.isnull("threshold"), "no_threshold")
    )


def match_rules(
    rules: DataFrame,
    quotes: DataFrame,
    above: Column,
    below: Column,
    on: Sequence[str] = LISTING,
) -> DataFrame:
    """Join each valid rule to the quotes of its listing that trigger it within its validity period.

    ``above`` and ``below`` are the trigger conditions for price rules. To handle skew, the rules of
    a hot listing are spread over several tasks.
    """
    valid_rules = rules.filter(rejection_reason().isNull())
    rule_kind = F.col("rule_kind")
    day = F.col("eod_date")
    in_period = day.between(F.coalesce("valid_from", day), F.coalesce("valid_to", day))
    is_triggered = (
        F.when(rule_kind == "above", above)
        .when(rule_kind == "below", below)
        .otherwise(F.col("volume") > F.col("threshold"))
    )
    listing_groups = Groups.measure(
        valid_rules, on, row_cost=_ESTIMATED_QUOTES_PER_RULE
    )
    return listing_groups.join(valid_rules, quotes, ["rule_id"]).filter(
        in_period & is_triggered
    )


def fired_rules(rules: DataFrame, history: DataFrame) -> DataFrame:
    """Match rules to series quotes; a price rule fires when the close crosses its threshold."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    threshold = F.col("threshold")
    return match_rules(
        rules,
        with_previous_close(listing_series(history)),
        above=(prev_close <= threshold) & (threshold < close),
        below=(prev_close >= threshold) & (threshold > close),
    )


def rule_alerts(store: Store) -> None:
    """Rebuild the rule alerts and rejected rules tables."""
    rules = store[ALERT_RULES].read()
    rules_with_reason = rules.withColumn("reason", rejection_reason())
    store[REJECTED_RULES].overwrite(rules_with_reason.dropna(subset="reason"))
    store[RULE_ALERTS].overwrite(fired_rules(rules, store[HISTORY].read()))
