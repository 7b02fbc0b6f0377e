"""Lagged features per listing. They exclude the current and later quotes to avoid leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.series import listing_date_window
from closebell.operators.trailing import before, last_n_total

# Minimum number of preceding rows a listing needs before a model scores it.
WARM_UP_ROWS = 20


def with_lagged_means(df: DataFrame, value_col: str, spans: Sequence[int]) -> DataFrame:
    """Add means of a column over each listing's preceding rows, and drop the warm-up rows.

    ``<value_col>_<n>`` covers up to n preceding rows; ``<value_col>_all`` covers all of them.
    """
    total, count = F.col("_total"), F.col("_count")
    means = {
        f"{value_col}_{span}": F.try_divide(
            last_n_total(total, span, listing_date_window()),
            F.least(count, F.lit(span)),
        )
        for span in spans
    }
    return (
        df.withColumn("_total", F.sum(value_col).over(before(listing_date_window())))
        .withColumn("_count", F.row_number().over(listing_date_window()) - 1)
        .withColumns({**means, f"{value_col}_all": F.try_divide(total, count)})
        .filter(count >= WARM_UP_ROWS)
        .drop("_total", "_count")
    )
