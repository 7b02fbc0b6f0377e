"""Track quote revisions between consecutive loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import closing_time, timestamp_ntz_literal
from closebell.operators.series import values_struct
from closebell.operators.skew import Groups
from closebell.tables import QUOTE_KEY, VALUES


def summarise_loads(loads: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each quote's distinct loads; ``changed`` flags a difference from the prior load."""

    def summarise(groups: Groups, df: DataFrame) -> DataFrame:
        changed = F.isnotnull("previous") & (
            values_struct("previous") != values_struct()
        )
        flagged = groups.with_previous(df, "load_date", VALUES).withColumn(
            "changed", changed
        )
        return flagged.groupBy(*QUOTE_KEY).agg(*aggregates)

    return Groups.measure(loads, QUOTE_KEY).apply(summarise, loads)


def quotes_as_known(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each quote as of a given time, when it next changed and whether it is still current."""
    load_date = F.col("load_date")
    cutoff = timestamp_ntz_literal(as_of)
    known_since = F.when(load_date <= cutoff, load_date)
    as_of_values = [F.max_by(name, known_since).alias(name) for name in VALUES]
    quotes = summarise_loads(
        history,
        *as_of_values,
        F.max(known_since).alias("load_date"),
        F.min(F.when(F.col("changed") & (load_date > cutoff), load_date)).alias(
            "changed_at"
        ),
        _equal_latest_values(as_of_values).alias("still_current"),
    )
    return quotes.filter(load_date.isNotNull())


def quote_restatements(history: DataFrame) -> DataFrame:
    """Return quotes that changed between post-close loads, flagging those later reverted."""
    load_date = F.col("load_date")
    first_values = [F.min_by(name, load_date).alias(name) for name in VALUES]
    quotes = summarise_loads(
        history.filter(load_date >= closing_time(F.col("eod_date"))),
        F.count_if("changed").alias("restatements"),
        F.min_by("close", load_date).alias("first_close"),
        F.max_by("close", load_date).alias("last_close"),
        F.max(F.when(F.col("changed"), load_date)).alias("last_restated"),
        _equal_latest_values(first_values).alias("taken_back"),
    )
    return quotes.filter(F.col("restatements") > 0)


def _equal_latest_values(values: list[Column]) -> Column:
    latest_values = (F.max_by(name, "load_date").alias(name) for name in VALUES)
    return F.struct(*values) == F.struct(*latest_values)
