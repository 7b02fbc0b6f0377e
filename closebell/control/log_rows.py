"""Helpers shared by the file log and run log: flags, sequence numbers and conditional updates."""

from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.log_ids import date_key_in_id
from closebell.operators.skew import Groups, rows_per_task

YES, NO = "Y", "N"
DONE, PENDING = YES, NO


def update_matching(
    log: DataFrame,
    ids: DataFrame,
    id_column: str,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Return the log after ``UPDATE ... SET assignments WHERE id IN (ids) AND condition``."""
    target_ids = ids.select(id_column).distinct().withColumn("_wanted", F.lit(True))
    should_update = (
        F.col("_wanted") if condition is None else F.col("_wanted") & condition
    )
    updates = {
        name: F.when(should_update, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return (
        log.join(target_ids, id_column, "left")
        .withColumns(updates)
        .select(*log.columns)
    )


def assign_sequence_numbers(df: DataFrame, log: DataFrame, id_column: str) -> DataFrame:
    """Add ``seq_no`` in id order, continuing from the log's maximum.

    New ids are prefixed with their date, so rows are numbered in parallel within each date and
    offset by the row counts of earlier dates. Only those counts are collected to the driver.
    """
    dated_rows = df.withColumn("_day", date_key_in_id(F.col(id_column)))
    row_counts = dict(sorted(dated_rows.groupBy("_day").count().collect()))
    start_offsets = list(accumulate(row_counts.values(), initial=0))[:-1]
    offset_table = pa.table(
        [pa.array(row_counts, "string"), pa.array(start_offsets, "int64")],
        ["_day", "_offset"],
    )

    spark = df.sparkSession
    fits_in_task = max(row_counts.values(), default=0) <= rows_per_task(spark)
    day_groups = (
        Groups(["_day"]) if fits_in_task else Groups.measure(dated_rows, ["_day"])
    )
    max_seq_no = F.zeroifnull(log.agg(F.max("seq_no")).scalar())
    return (
        day_groups.with_position(dated_rows, id_column)
        .join(F.broadcast(spark.createDataFrame(offset_table)), "_day")
        .select(
            *df.columns,
            (max_seq_no + F.col("_offset") + F.col("position")).alias("seq_no")
        )
    )
