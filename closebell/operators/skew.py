"""Skew-aware joins and window operations.

Adaptive query execution (AQE) cannot split a window partition or a join against an aggregate.
``Groups`` first estimates a table's key distribution. Non-skewed keys use the plain Spark plan.
Skewed keys are salted for joins; for windows, they are split into ordered slices whose results are
merged. Both paths give the same results, provided that window partition keys are never null.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.closebell.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
ROWS_PER_PARTITION_SETTING = "spark.closebell.rowsPerPartition"
DEFAULT_ROWS_PER_PARTITION = 300_000

# Expected sample count for a key at the skew threshold, enough to estimate its size within 10%.
_SAMPLE_ROWS_AT_THRESHOLD = 1_000
# Maximum number of skewed keys with their own hash slot. Above it, keys share this many slots.
_MAX_LISTED = 16_384
_OWN_SLOTS = 2**62
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_SIZE = "16m"


def rows_per_task(spark: SparkSession) -> int:
    """Return the skew threshold: the row count above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def rows_per_partition(spark: SparkSession) -> int:
    """Return the target number of rows, across all keys, for one task to aggregate and sort."""
    return int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )


def _limit_split_size(spark: SparkSession, partitions: int) -> None:
    """Lower the session's file split size before a wide shuffle, unless the caller has set it.

    A task streams its shuffle output to a few partitions but buffers all of it when writing to
    many, and a Parquet split of the default size can decompress to over a gigabyte.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        partitions > bypass_threshold
        and spark.conf.get(_SPLIT_SIZE_SETTING, None) is None
    ):
        spark.conf.set(_SPLIT_SIZE_SETTING, _SMALL_SPLIT_SIZE)


@dataclass(frozen=True)
class _WindowScan:
    """A window function and how to merge its partial results across a group's ordered slices."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Groups:
    """Grouping keys and their skew. ``crowded`` maps each skewed hash slot to its slice count."""

    keys: Sequence[str]
    crowded: Mapping[int, int] = field(default_factory=dict)
    slots: int = _OWN_SLOTS
    tasks: int = 0
    has_ordinary_keys: bool = True
    # Estimated row count of the whole table, weighted by row cost.
    size: int = 0

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], row_cost: int = 1) -> "Groups":
        """Detect skewed keys in a table of any size with one scan of the key columns.

        ``df`` may be any cheap proxy with at least as many rows per key as the table to process.
        ``row_cost`` is the processing cost of each row relative to an ordinary row.
        """
        threshold = max(rows_per_task(df.sparkSession) // row_cost, 1)
        sample_threshold = min(threshold, _SAMPLE_ROWS_AT_THRESHOLD)

        def count_slices(count: int) -> int:
            return 2 ** math.ceil(math.log2(count / sample_threshold))

        sample = df.select(cls(keys)._slot().alias("slot")).sample(
            sample_threshold / threshold, seed=0
        )
        sizes = sample.rollup("slot").count()
        is_total = F.isnull("slot")
        over_threshold = sizes.filter(
            is_total | (F.col("count") > sample_threshold)
        ).orderBy("slot")
        counts = dict(over_threshold.limit(_MAX_LISTED + 2).collect())
        size = counts.pop(None, 0) * row_cost * threshold // sample_threshold
        if len(counts) <= _MAX_LISTED:
            slices_by_slot = {
                slot: count_slices(count) for slot, count in counts.items()
            }
            return cls(
                keys, slices_by_slot, tasks=sum(slices_by_slot.values()), size=size
            )
        shared_slots = sizes.filter(~is_total).groupBy(F.col("slot") % _MAX_LISTED)
        slot_stats = shared_slots.agg(F.max("count").alias("largest"), F.sum("count"))
        skewed_slots = slot_stats.filter(F.col("largest") > sample_threshold).collect()
        slices_by_slot = {
            slot: count_slices(largest) for slot, largest, _ in skewed_slots
        }
        num_tasks = sum(count_slices(total) for _, _, total in skewed_slots)
        return cls(keys, slices_by_slot, _MAX_LISTED, num_tasks, size=size)

    def apply(
        self, func: Callable[["Groups", DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Apply a per-group transform to non-skewed and skewed keys separately, then union them.

        Non-skewed keys incur no skew-handling overhead, however many steps the transform has.
        """
        if not (self.crowded and self.has_ordinary_keys):
            return func(self, df)
        is_skewed = self._slot().isin(list(self.crowded))
        non_skewed = func(Groups(self.keys, size=self.size), df.filter(~is_skewed))
        skewed = func(replace(self, has_ordinary_keys=False), df.filter(is_skewed))
        return non_skewed.unionByName(skewed)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by key so that later steps share one shuffle, unless any key is skewed."""
        return df if self.crowded else self.partitioned(df)

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Repartition by key, scaling the partition count with the table size.

        AQE sizes partitions by compressed bytes, a poor estimate of the memory that aggregates
        and sorts need, so it only chooses the partition count for small tables.
        """
        spark = df.sparkSession
        num_partitions = math.ceil(self.size / rows_per_partition(spark))
        _limit_split_size(spark, num_partitions)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if num_partitions <= min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        ):
            return df.repartition(*self.keys)
        return df.repartition(num_partitions, *self.keys)

    def in_slices(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Repartition each skewed key over as few tasks as it needs, salting on ``salt_by``."""
        return df.repartition(
            self.tasks, *self.keys, F.pmod(F.hash(*salt_by), self._slices())
        )

    def in_ranges(self, df: DataFrame, range_col: str) -> DataFrame:
        """Range-partition into small runs of adjacent keys that span few ``range_col`` values."""
        num_partitions = math.ceil(self.size / rows_per_partition(df.sparkSession))
        return df.repartitionByRange(max(num_partitions, 1), range_col, *self.keys)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner or left join on the keys, salting skewed keys with a hash of ``salt_by``."""
        if not self.crowded:
            return df.join(lookup, list(self.keys), how)
        salted, replicated = self.salt(df, lookup, salt_by, "_salt")
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def salt(
        self, df: DataFrame, lookup: DataFrame, salt_by: Sequence[str], name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add a salt column to both sides, replicating each lookup row for every salt value."""
        num_slices = self._slices()
        return (
            df.withColumn(name, F.pmod(F.hash(*salt_by), num_slices)),
            lookup.withColumn(name, F.explode(F.sequence(F.lit(0), num_slices - 1))),
        )

    def with_previous(
        self, df: DataFrame, order_by: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add ``previous``: ``order_by`` and ``columns`` of the group's prior row, as a struct.

        It is null for a group's first row. Rows with equal keys and ``order_by`` must be exact
        duplicates, and only one is kept.
        """
        value = F.struct(order_by, *columns)
        scan = _WindowScan(
            within=F.lag(value).over,
            summary=F.max_by(value, order_by),
            across=lambda last_value, window: F.lag(last_value).over(window),
            combine=F.coalesce,
        )
        lagged = self._scan(df, order_by, {"previous": scan}, drop_copies=True)
        return lagged.filter(~F.col("previous")[order_by].eqNullSafe(F.col(order_by)))

    def with_position(
        self, df: DataFrame, order_by: str, weight: Column | None = None
    ) -> DataFrame:
        """Add each group's running row count, ``position``, and total row count, ``group_total``.

        A row counts as ``weight`` rows, which lets callers pre-aggregate equal rows.
        """
        weight = F.lit(1) if weight is None else weight
        running = (Window.unboundedPreceding, Window.currentRow)
        unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
        position = _WindowScan(
            within=lambda window: F.sum(weight).over(window.rowsBetween(*running)),
            summary=F.sum(weight),
            across=lambda size, window: F.sum(size).over(window.rowsBetween(*running))
            - size,
            combine=lambda local_position, offset: local_position + offset,
        )
        total = _WindowScan(
            within=lambda window: F.sum(weight).over(window.rowsBetween(*unbounded)),
            summary=F.sum(weight),
            across=lambda size, window: F.sum(size).over(
                window.rowsBetween(*unbounded)
            ),
            combine=lambda _, group_total: group_total,
        )
        return self._scan(df, order_by, {"position": position, "group_total": total})

    def _scan(
        self,
        df: DataFrame,
        order_by: str,
        scans: Mapping[str, _WindowScan],
        drop_copies: bool = False,
    ) -> DataFrame:
        def apply_scans(groups: Groups, subset: DataFrame) -> DataFrame:
            if groups.crowded:
                return self._scan_in_slices(
                    subset.distinct() if drop_copies else subset, order_by, scans
                )
            window = Window.partitionBy(*self.keys).orderBy(order_by)
            return subset.withColumns(
                {name: scan.within(window) for name, scan in scans.items()}
            )

        return self.apply(apply_scans, df)

    def _scan_in_slices(
        self, df: DataFrame, order_by: str, scans: Mapping[str, _WindowScan]
    ) -> DataFrame:
        # Fix the partition count, or AQE would coalesce slices that compress well.
        range_partitioned = df.repartitionByRange(self.tasks, *self.keys, order_by)
        # Range bounds are non-deterministic across evaluations, so materialize the slices.
        sliced = materialize(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )
        slice_key = [*self.keys, "_slice"]
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_summaries = (
            sliced.groupBy(*slice_key)
            .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
            .withColumns(
                {name: scan.across(F.col(name), window) for name, scan in scans.items()}
            )
        )
        slice_window = Window.partitionBy(*slice_key).orderBy(order_by)
        result_cols = {
            name: scan.combine(scan.within(slice_window), F.col(name))
            for name, scan in scans.items()
        }
        partitioned = sliced.repartition(self.tasks, *slice_key)
        return (
            partitioned.join(slice_summaries, slice_key)
            .withColumns(result_cols)
            .drop("_slice")
        )

    def _slices(self) -> Column:
        num_slices = F.lit(1)
        for count in set(self.crowded.values()):
            slots = [
                slot
                for slot, slice_count in self.crowded.items()
                if slice_count == count
            ]
            num_slices = F.when(self._slot().isin(slots), count).otherwise(num_slices)
        return num_slices

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.slots))
