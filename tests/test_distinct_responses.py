"""Tests for response deduplication under each execution strategy."""

import pytest

from closebell.payloads import parsing
from closebell.tables import PAYLOADS


@pytest.mark.parametrize(("splits_per_core", "max_keys"), [(0, 9), (1, 9), (1, 0)])
def test_removes_duplicate_responses(spark, monkeypatch, splits_per_core, max_keys):
    monkeypatch.setattr(parsing, "_MAX_BROADCAST_KEYS", max_keys)
    num_partitions = splits_per_core * spark.sparkContext.defaultParallelism + 1
    responses_df = spark.range(0, 25, 1, num_partitions).selectExpr(
        "'X'", "'20240102'", "id % 20", "string(null)"
    )
    actual = parsing.deduplicate_responses(
        responses_df.toDF(*PAYLOADS.columns)
    ).collect()
    assert sorted(actual) == [
        ("X", "20240102", fetch_ms, None) for fetch_ms in range(20)
    ]
