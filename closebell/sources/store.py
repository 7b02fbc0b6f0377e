"""A directory of Parquet tables with atomic commits.

Plain Parquet cannot be updated in place, and a failed overwrite loses the table. Each change is
therefore written to a new directory and committed with a versioned manifest that lists the table's
data directories. Readers see either the old or the new version, never a partial write. This module
never deletes data and assumes a single writer per table.

Tables with a partition date are partitioned by year, month or day, and an update rewrites only the
affected partitions. Callers select partitions by date, so those lists are bounded by the calendar.
"""

import json
import logging
from bisect import bisect_left
from calendar import monthrange
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import date_literal
from closebell.sources.files import Folder
from closebell.sources.scratch import scratch_path
from closebell.tables import EXPORTED_TABLES, STAGING, TableSpec

logger = logging.getLogger(__name__)

# Date fields to reset when truncating a date to the start of its partition.
PARTITION_GRAINS = {"year": {"month": 1, "day": 1}, "month": {"day": 1}, "day": {}}
# Partition date for rows with a null date and for all rows of an unpartitioned table.
NULL_DATE_SENTINEL = date(1900, 1, 1)

Days = Collection[date]

_MANIFEST_NAME = "{:010}.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Partitions (periods) are keyed by their start date."""

    grain: str
    version: int = 0
    # ID of the last committed load batch, used to make load retries idempotent.
    batch: str | None = None
    # Data directories per partition: relative paths if owned, absolute if shared with a source.
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Path of external Parquet data registered in place, and the partitions rewritten since.
    adopted: str | None = None
    rewritten: list[str] = field(default_factory=list)

    def periods(self, dates: Days) -> set[str]:
        return {
            day.replace(**PARTITION_GRAINS[self.grain]).isoformat() for day in dates
        }

    def spans(self, partitions: Collection[str]) -> list[tuple[date, date]]:
        """Merge consecutive partitions into inclusive (start, end) date ranges."""
        ranges: list[tuple[date, date]] = []
        for start in map(date.fromisoformat, sorted(partitions)):
            end = start.replace(month=12) if self.grain == "year" else start
            if self.grain != "day":
                end = end.replace(day=monthrange(end.year, end.month)[1])
            is_adjacent = ranges and (start - ranges[-1][1]).days == 1
            ranges.append((ranges.pop()[0] if is_adjacent else start, end))
        return ranges

    def paths(self, partitions: Collection[str] | None = None) -> set[str]:
        selected = self.folders if partitions is None else partitions
        return {
            path for partition in selected for path in self.folders.get(partition, [])
        }

    def emptied(self) -> "Manifest":
        return replace(self, folders={}, adopted=None, rewritten=[])

    def without(self, partitions: Collection[str]) -> "Manifest":
        remaining = {
            key: paths for key, paths in self.folders.items() if key not in partitions
        }
        rewritten = sorted({*self.rewritten, *partitions}) if self.adopted else []
        return replace(self, folders=remaining, rewritten=rewritten)


class Store:
    """A collection of tables under one root directory; ``store[spec]`` returns a table.

    ``grain`` is the partition granularity for newly created tables. ``on_commit`` is called with
    the table's spec after every successful write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str = "month",
        on_commit: Callable[[TableSpec], None] | None = None,
    ):
        if grain not in PARTITION_GRAINS:
            raise ValueError(
                f"grain must be one of {', '.join(PARTITION_GRAINS)}, not {grain!r}"
            )
        self.spark = spark
        self.root = root
        self.grain = grain
        self.on_commit = on_commit

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> "Store":
        """Create a temporary store, optionally seeded from ``data_dir`` without modifying it."""
        store = cls(spark, scratch_path(spark))
        if data_dir is not None:
            store.adopt(data_dir)
        return store

    def adopt(self, data_dir: str) -> None:
        """Initialise missing core tables from a data directory without copying data."""
        source = Folder(self.spark, data_dir)
        source_names = source.names()
        existing_tables = self.table_names()
        if not source_names:
            raise FileNotFoundError(f"There are no tables in {data_dir}")
        for spec in (*EXPORTED_TABLES, STAGING):
            if spec.name in existing_tables:
                continue
            if spec.name in source_names:
                self[spec].clone(Store(self.spark, source.uri)[spec])
            elif f"{spec.name}.parquet" in source_names:
                self[spec].adopt(spec.export_path(source.uri))

    def exists(self) -> bool:
        """Return whether any core table has been written under the root."""
        return not {spec.name for spec in EXPORTED_TABLES}.isdisjoint(
            self.table_names()
        )

    def table_names(self) -> list[str]:
        return [
            name for name in Folder(self.spark, self.root).names() if name[0].isalpha()
        ]

    def __getitem__(self, spec: TableSpec) -> "Table":
        return Table(self, spec)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``data_dir``, either a store or an export of ``<table>.parquet`` files."""
    store = Store(spark, data_dir)
    if store.exists():
        return store[spec].read()
    return spark.read.schema(spec.schema).parquet(spec.export_path(data_dir))


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


class Table:
    """A versioned table in a store. Each DataFrame is a snapshot of the version it was read at."""

    def __init__(self, store: Store, spec: TableSpec):
        self.store = store
        self.spec = spec
        self.path = f"{store.root}/{spec.name}"
        self._versions = Folder(store.spark, f"{self.path}/_versions")

    @property
    def version(self) -> int:
        """The commit count. Uses binary search, as hourly jobs write too many manifests to list."""

        def is_missing(version: int) -> bool:
            return not self._versions.holds(_MANIFEST_NAME.format(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    @property
    def batch(self) -> str | None:
        """The ID of the last load batch committed to this table."""
        return self._manifest().batch

    def days(self, df: DataFrame) -> list[date]:
        """Collect the distinct values of this table's partition date from ``df``."""
        return [day for (day,) in df.select(self._day()).distinct().collect()]

    def period(self) -> Column:
        """Return this table's partition key expression.

        Data range-partitioned on it can be written with ``arranged=True`` to avoid a shuffle.
        """
        return self._period(self._manifest())

    def read(self, dates: Days | None = None, version: int | None = None) -> DataFrame:
        """Read the table, optionally limited to the full partitions that contain ``dates``."""
        return self._read(self._manifest(version), dates)

    def read_from(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``."""
        manifest = self._manifest()
        later_dates = [
            day for day in map(date.fromisoformat, manifest.folders) if day > start_date
        ]
        df = self._read(
            manifest, None if manifest.adopted else [start_date, *later_dates]
        )
        pruned_df = df.filter(self.spec.within([(start_date, date.max)]))
        return pruned_df.filter(self.spec.day() >= date_literal(start_date))

    def appended_since(self, version: int) -> DataFrame:
        """Read rows written after ``version``. They are all new if only appends have occurred."""
        if not version:
            return self.read()
        return self._scan(self._manifest().paths() - self._manifest(version).paths())

    def append(
        self, df: DataFrame, batch_id: str | None = None, arranged: bool = False
    ) -> None:
        self._write(self._manifest(), df, batch_id, arranged)

    def overwrite(self, df: DataFrame, batch_id: str | None = None) -> None:
        self._write(self._manifest().emptied(), df, batch_id)

    def update(
        self,
        dates: Days,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Rewrite the partitions containing ``dates`` via ``transform``; it may return no rows."""
        manifest = self._manifest()
        if dates:
            df = transform(self._read(manifest, dates))
            self._write(
                manifest.without(manifest.periods(dates)), df, batch_id, arranged
            )
        elif batch_id:
            self._commit(replace(manifest, batch=batch_id))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Insert ``df``, replacing all rows matching on ``keys``, which must determine the date."""

        def merge(existing_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(
                df.select(*keys).distinct(), list(keys), "left_anti"
            )
            return unmatched_df.unionByName(self.spec.conform(df))

        self.update(self.days(df), merge, batch_id)

    def sift(self, df: DataFrame, condition: Column) -> DataFrame:
        """Overwrite an unpartitioned table with matching rows and return the rest, in one pass."""
        labelled_df = df.withColumn("part", F.when(condition, "kept").otherwise("rest"))
        paths = self._write_parts(labelled_df, "part")
        folders = (
            {NULL_DATE_SENTINEL.isoformat(): [paths["kept"]]} if "kept" in paths else {}
        )
        self._commit(replace(self._manifest().emptied(), folders=folders))
        if "rest" not in paths:
            return df.limit(0)
        return self.store.spark.read.schema(df.schema).parquet(
            self._locate(paths["rest"])
        )

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as the table's full contents. It is never modified."""
        source = Folder(self.store.spark, path)
        self._commit(replace(self._manifest().emptied(), adopted=source.uri))

    def clone(self, source: "Table") -> None:
        """Shallow-clone another table's current version. The source data is never modified."""
        manifest = source._manifest()
        folders = {
            key: list(map(source._locate, paths))
            for key, paths in manifest.folders.items()
        }
        self._commit(replace(manifest, folders=folders, version=self.version))

    def obsolete_folders(self) -> list[str]:
        """List data directories unused by the current version, for a retention job to delete."""
        write_ids = Folder(self.store.spark, f"{self.path}/data").names()
        all_paths = {
            path
            for write_id in write_ids
            for path in self._parts_in(f"data/{write_id}")
        }
        return list(map(self._locate, sorted(all_paths - self._manifest().paths())))

    def _read(self, manifest: Manifest, dates: Days | None) -> DataFrame:
        partitions = None if dates is None else manifest.periods(dates)
        folders = manifest.paths(partitions)
        external_keys = (
            None if partitions is None else partitions.difference(manifest.rewritten)
        )
        if not manifest.adopted or external_keys == set():
            return self._scan(folders)
        external_df = self._scan([manifest.adopted])
        if external_keys:
            external_df = external_df.filter(
                self._period(manifest).isin(*external_keys)
            )
            # Null dates match no date range, so reading their partition requires a full scan.
            if external_keys.isdisjoint(manifest.periods([NULL_DATE_SENTINEL])):
                external_df = external_df.filter(
                    self.spec.within(manifest.spans(external_keys))
                )
        elif manifest.rewritten:
            external_df = external_df.filter(
                ~self._period(manifest).isin(*manifest.rewritten)
            )
        return external_df.union(self._scan(folders)) if folders else external_df

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spec.empty(self.store.spark)
        paths = map(self._locate, sorted(folders))
        return self.store.spark.read.schema(self.spec.schema).parquet(*paths)

    def _write(
        self,
        base: Manifest,
        df: DataFrame,
        batch_id: str | None,
        arranged: bool = False,
    ) -> None:
        output_df = self.spec.conform(df).withColumn("period", self._period(base))
        if self.spec.day:
            # Rebalance to split large partitions and merge small ones; sort for date-based skipping.
            dated_df = output_df.withColumn("day", self._day())
            balanced_df = dated_df if arranged else dated_df.hint("rebalance", "period")
            sort_columns = ["period", *self.spec.clustered_by, "day"]
            output_df = balanced_df.sortWithinPartitions(*sort_columns).drop("day")
        folders = dict(base.folders)
        for partition, folder in self._write_parts(output_df, "period").items():
            folders[partition] = [*folders.get(partition, []), folder]
        self._commit(replace(base, folders=folders, batch=batch_id or base.batch))

    def _write_parts(self, df: DataFrame, partition_column: str) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping of partition value to path."""
        folder = f"data/{uuid4().hex}"
        df.write.partitionBy(partition_column).parquet(self._locate(folder))
        return {path.rpartition("=")[2]: path for path in self._parts_in(folder)}

    def _parts_in(self, folder: str) -> list[str]:
        names = Folder(self.store.spark, self._locate(folder)).names()
        return [f"{folder}/{name}" for name in names if "=" in name]

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _commit(self, pending_manifest: Manifest) -> None:
        manifest = replace(pending_manifest, version=pending_manifest.version + 1)
        name = _MANIFEST_NAME.format(manifest.version)
        self._versions.publish_text(name, json.dumps(asdict(manifest)))
        logger.info("Wrote version %d of %s", manifest.version, self.spec.name)
        if self.store.on_commit:
            self.store.on_commit(self.spec)

    def _manifest(self, version: int | None = None) -> Manifest:
        version = self.version if version is None else version
        if not version:
            return Manifest(self.store.grain)
        return Manifest(
            **json.loads(self._versions.read_text(_MANIFEST_NAME.format(version)))
        )

    def _day(self) -> Column:
        sentinel = date_literal(NULL_DATE_SENTINEL)
        return F.coalesce(self.spec.day(), sentinel) if self.spec.day else sentinel

    def _period(self, manifest: Manifest) -> Column:
        return (
            self._day()
            if manifest.grain == "day"
            else F.trunc(self._day(), manifest.grain)
        )
