"""Subscriber reports: a daily alert digest and an audit of ineffective or duplicate rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.alerts.rules import RULE_KINDS, rejection_reason
from closebell.functions.prices import TICKS_PER_UNIT
from closebell.operators.skew import Groups
from closebell.tables import LISTING


def subscriber_alert_digest(alerts: DataFrame) -> DataFrame:
    """Count alerts per subscriber and date, deduplicated by listing, rule kind and threshold."""
    digest_key = ["subscriber_id", "eod_date"]
    distinct_alerts = (
        alerts.select(*digest_key, *LISTING, "rule_kind", "threshold")
        .dropna()
        .distinct()
    )
    counts_by_kind = [
        F.count_if(F.col("rule_kind") == kind).alias(f"{kind}_alerts")
        for kind in RULE_KINDS
    ]
    return distinct_alerts.groupBy(*digest_key).agg(
        F.count_distinct(*LISTING).alias("listings"), *counts_by_kind
    )


def rule_audit(rules: DataFrame, history: DataFrame) -> DataFrame:
    """Return rules that can never fire or duplicate an older one, each with its first ``fault``."""
    first_dates = history.groupBy(*LISTING).agg(F.min("eod_date").alias("first_date"))
    keyed_rules = rules.withColumn(
        "definition", F.struct(*rules.drop("rule_id").columns)
    )
    original_ids = keyed_rules.groupBy("definition").agg(
        F.min("rule_id").alias("original_id")
    )
    rules_with_original_id = Groups.measure(keyed_rules, ["definition"]).join(
        keyed_rules, original_ids, ["rule_id"]
    )
    fault = (
        F.when(F.col("valid_to") < F.col("valid_from"), "empty_period")
        .when(_is_threshold_unreachable(), "unreachable_level")
        .when(F.isnull("first_date"), "unknown_listing")
        .when(F.col("valid_to") < F.col("first_date"), "ends_before_listing")
        .when(F.col("original_id") < F.col("rule_id"), "duplicate")
    )
    return (
        Groups.measure(rules, LISTING)
        .join(rules_with_original_id, first_dates, ["rule_id"], "left")
        .select(
            "rule_id",
            "subscriber_id",
            F.coalesce(rejection_reason(), fault).alias("fault"),
        )
        .dropna(subset="fault")
    )


def _is_threshold_unreachable() -> Column:
    """Check whether a rule requires a close below the minimum valid price of one tick."""
    return (F.col("rule_kind") == "below") & (F.col("threshold") * TICKS_PER_UNIT <= 1)
