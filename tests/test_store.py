"""Test atomic table writes and scratch storage."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.sources.scratch import materialize, scratch_scope
from closebell.sources.store import Store
from closebell.tables import APPLIED_FETCHES, HISTORY, QUOTE_KEY, REQUEST_KEY, TableSpec
from tests.builders import make_arrow_table, make_df, jan, quote, collect_sorted

DECEMBER = date(2023, 12, 5)


def quotes(spark, closes: dict):
    return make_df(spark, HISTORY, [quote(day, close) for day, close in closes.items()])


def collect_closes_by_date(df) -> dict:
    return dict(collect_sorted(df, "eod_date", "close"))


def test_unwritten_table_is_empty(store):
    df = store[HISTORY].read()
    assert df.dtypes == list(HISTORY.types.items())
    assert df.isEmpty()


def test_version_increments_on_every_write(store, tmp_path):
    for write_count in range(20):
        assert store[HISTORY].version == write_count
        store[HISTORY].adopt(str(tmp_path))


def test_reads_are_snapshot_isolated(spark, store):
    table = store[HISTORY]
    table.append(quotes(spark, {jan(2): 1}))
    snapshot = table.read()
    table.append(quotes(spark, {jan(3): 2}))
    assert collect_closes_by_date(table.appended_since(1)) == {jan(3): 2}
    table.overwrite(table.read().withColumn("close", F.col("close") * 10))
    assert (
        collect_closes_by_date(snapshot)
        == collect_closes_by_date(table.read(version=1))
        == {jan(2): 1}
    )
    assert collect_closes_by_date(table.read()) == {jan(2): 10, jan(3): 20}
    assert len(table.obsolete_folders()) == 2


@pytest.mark.parametrize(
    ("grain", "untouched"), [("year", 1), ("month", 1), ("day", 2)]
)
def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, grain, untouched):
    Store(spark, str(tmp_path), grain)[HISTORY].append(
        quotes(spark, {DECEMBER: 1, jan(2): 2, jan(3): 3})
    )
    table = Store(spark, str(tmp_path))[HISTORY]
    original_files = set(table.read().inputFiles())
    table.upsert(quotes(spark, {jan(3): 30, jan(4): 40}), QUOTE_KEY)
    assert collect_closes_by_date(table.read()) == {
        DECEMBER: 1,
        jan(2): 2,
        jan(3): 30,
        jan(4): 40,
    }
    assert collect_closes_by_date(table.read_from(jan(3))) == {jan(3): 30, jan(4): 40}
    assert len(original_files & set(table.read().inputFiles())) == untouched
    assert len(table.read([DECEMBER]).inputFiles()) == 1


def test_update_can_empty_a_partition(spark, store):
    store[HISTORY].append(quotes(spark, {DECEMBER: 1, jan(2): 2}))
    store[HISTORY].update([jan(9)], lambda existing: existing.limit(0))
    assert collect_closes_by_date(store[HISTORY].read()) == {DECEMBER: 1}


def test_upsert_updates_rows_without_a_valid_date(spark, store):
    for fetch_ms in (1, 2):
        row = {"se": "X", "quote_date": "someday", "fetch_ms": fetch_ms}
        store[APPLIED_FETCHES].upsert(
            make_df(spark, APPLIED_FETCHES, [row]), REQUEST_KEY
        )
    assert collect_sorted(store[APPLIED_FETCHES].read()) == [("X", "someday", 2)]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store[HISTORY]
    table.append(quotes(spark, {jan(2): 1}))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(table.read().withColumn("se", F.raise_error("disk full")))
    assert collect_closes_by_date(table.read()) == {jan(2): 1}


def test_conflicting_concurrent_write_is_rejected(spark, store):
    def update_with_concurrent_write(_):
        store[HISTORY].append(quotes(spark, {jan(2): 1}))
        return quotes(spark, {jan(2): 2})

    with pytest.raises(FileExistsError):
        store[HISTORY].update([jan(2)], update_with_concurrent_write)
    assert collect_closes_by_date(store[HISTORY].read()) == {jan(2): 1}


def test_adopted_export_is_never_modified(spark, store, tmp_path):
    export = Path(HISTORY.export_path(str(tmp_path)))
    pq.write_table(
        make_arrow_table(HISTORY, [quote(DECEMBER, 1), quote(jan(2), 2)]), export
    )
    original = export.read_bytes()
    store.adopt(str(tmp_path))
    store[HISTORY].upsert(quotes(spark, {jan(2): 20}), QUOTE_KEY)
    store.adopt(str(tmp_path))
    assert collect_sorted(store[HISTORY].read(), "close") == [(1,), (20,)]
    assert collect_closes_by_date(store[HISTORY].read([DECEMBER])) == {DECEMBER: 1}
    assert export.read_bytes() == original


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_sift_stores_matching_rows_and_returns_unmatched(spark, store, limit):
    table = store[TableSpec("small", {"id": "bigint"})]
    unmatched = table.sift(spark.range(2), F.col("id") < limit)
    assert table.read().count() == limit
    assert collect_sorted(table.read().union(unmatched)) == [(0,), (1,)]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3
