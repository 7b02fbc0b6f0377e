"""Combine named data quality checks into a single array column."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the checks whose failure condition is true. Null counts as a pass."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
