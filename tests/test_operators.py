"""Test the generic operators against brute-force reference results."""

import operator
import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.operators import skew
from closebell.operators.components import connected_components, find_local_roots
from closebell.operators.percentiles import nearest_rank_percentiles
from closebell.operators.series import current_quotes
from closebell.operators.skew import Groups
from closebell.operators.trailing import MergeableAggregate, with_trailing_days
from closebell.tables import HISTORY
from tests.builders import at, make_skew_session, make_df, jan, quote, collect_sorted

GROUP_SIZES = {"hot": 500, "warm": 120, "calm": 7, "lone": 1}


@pytest.fixture(scope="module")
def skewed(spark):
    rows = [
        (key, step, step % 5 or None)
        for key, size in GROUP_SIZES.items()
        for step in range(size)
    ]
    random.Random(1).shuffle(rows)
    return make_skew_session(spark, rows_per_task=50).createDataFrame(
        rows, "key string, step int, value int"
    )


@pytest.fixture(scope="module")
def groups(skewed):
    return Groups.measure(skewed, ["key"])


def test_splits_only_hot_keys_according_to_size(groups):
    assert sorted(groups.crowded.values()) == [4, 16]


@pytest.mark.parametrize(
    ("limit", "hot_rows", "slices"), [(10, 300, 32), (5000, 15_000, 4)]
)
def test_detects_hot_key_among_millions_of_keys(spark, limit, hot_rows, slices):
    df = (
        make_skew_session(spark, limit)
        .range(2_000_000)
        .selectExpr(f"greatest(id, {hot_rows - 1}) AS key")
    )
    assert list(Groups.measure(df, ["key"]).crowded.values()) == [slices]


def test_splits_all_hot_keys_when_tracking_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_LISTED", 2)
    df = (
        make_skew_session(spark, rows_per_task=20)
        .range(180)
        .selectExpr("id % 6 AS key", "id")
    )
    groups = Groups.measure(df, ["key"])
    assert len(groups.crowded) <= 2
    salted, _ = groups.salt(df, df, ["id"], "part")
    assert salted.select("key", "part").distinct().count() == 12
    assert collect_sorted(groups.with_position(df, "id"), "id", "position") == [
        (row_id, row_id // 6 + 1) for row_id in range(180)
    ]


def test_with_previous_spans_slices_and_deduplicates(skewed, groups):
    lagged = groups.with_previous(skewed.union(skewed), "step", ["value"])
    assert collect_sorted(lagged, "key", "step", "previous") == sorted(
        (key, step, (step - 1, (step - 1) % 5 or None) if step else None)
        for key, size in GROUP_SIZES.items()
        for step in range(size)
    )


def test_weighted_positions_accumulate_across_slices(skewed, groups):
    ranked = groups.with_position(skewed, "step", F.col("step"))
    assert collect_sorted(ranked, "key", "step", "position", "group_total") == sorted(
        (key, step, total, sum(range(size)))
        for key, size in GROUP_SIZES.items()
        for step, total in enumerate(accumulate(range(size)))
    )


def test_hot_key_is_distributed_across_tasks(skewed, groups):
    ranked = groups.with_position(skewed, "step").withColumn(
        "task", F.spark_partition_id()
    )
    task_sizes = Counter(row.task for row in ranked.collect() if row.key == "hot")
    assert max(task_sizes.values()) < GROUP_SIZES["hot"] / 3


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    session = make_skew_session(spark, rows_per_task=100)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(3000).withColumn("key", F.greatest(F.col("id") - 2000, F.lit(0)))
    lookup = session.range(0, 1000, 2).selectExpr("id AS key", "-id AS found")
    joined = Groups.measure(df, ["key"]).join(df, lookup, ["id"], "left")
    assert collect_sorted(joined) == collect_sorted(df.join(lookup, "key", "left"))
    assert (
        max(
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_percentiles_use_nearest_rank(skewed, groups):
    result = nearest_rank_percentiles(skewed, groups, "step", {"median": 50, "p95": 95})
    assert collect_sorted(result) == [
        ("calm", 7, 3, 6),
        ("hot", 500, 249, 474),
        ("lone", 1, 0, 0),
        ("warm", 120, 59, 113),
    ]


@pytest.mark.parametrize("include_current", [False, True])
@pytest.mark.parametrize("span", [1, 7])
def test_trailing_sums_respect_window_bounds(spark, span, include_current):
    offsets = random.Random(span).sample(range(60), 25)
    bits = {date(1969, 12, 1) + timedelta(days=offset): 2**offset for offset in offsets}
    df = spark.createDataFrame(list(bits.items()), "eod_date date, bit bigint")
    aggregates = {"total": MergeableAggregate(F.col("bit"), F.sum, operator.add)}
    lags = range(span) if include_current else range(1, span + 1)
    assert collect_sorted(
        with_trailing_days(df, [], span, aggregates, include_current)
    ) == [
        (
            day,
            day_bit,
            sum(bit for other, bit in bits.items() if (day - other).days in lags)
            or None,
        )
        for day, day_bit in sorted(bits.items())
    ]


def brute_force_roots(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for _ in range(num_nodes):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def test_connected_components_resolve_long_chains_per_scope(spark):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    graphs = {
        "chain": list(zip(chain, chain[1:])),
        "sparse": [tuple(rng.sample(range(40), 2)) for _ in range(25)],
    }
    edges = [
        (name, max(edge), min(edge))
        for name, graph in graphs.items()
        for edge in graph * 2
    ]
    result = connected_components(
        spark.createDataFrame(edges, "graph string, node int, parent int"), ["graph"]
    )
    assert collect_sorted(result) == [
        (name, node, root)
        for name, graph in graphs.items()
        for node, root in enumerate(brute_force_roots(40, graph))
        if node != root
    ]


@pytest.mark.parametrize("edges", [0, 20, 45, 200])
def test_local_root_is_minimum_node_of_component(edges):
    left, right = np.random.default_rng(edges).integers(50, size=(2, edges))
    assert list(find_local_roots(50, left, right)) == brute_force_roots(
        50, list(zip(left, right))
    )


def test_current_quotes_keep_latest_load_including_nulls(spark):
    latest = quote(jan(2), 11, loaded=at(jan(9), 8), open=None, volume=None)
    history = make_df(spark, HISTORY, [latest, quote(jan(2), 10), latest])
    assert collect_sorted(current_quotes(history), "open", "close", "volume") == [
        (None, 11, None)
    ]
