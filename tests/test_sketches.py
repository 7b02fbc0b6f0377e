"""Test that sketch estimates match exact results within their stated error bounds."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from closebell.sketches import queries, summaries
from closebell.sources.store import read_table
from closebell.tables import HISTORY
from tests.builders import collect_sorted
from tests.comparison import run_sql
from tests.matrices import returns_by_date


def near(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_counts_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = run_sql(
        """
        SELECT DISTINCT eod_date,
               count(DISTINCT symbol) OVER day, count(DISTINCT (se, symbol)) OVER day,
               count(DISTINCT symbol) OVER recent, count(DISTINCT (se, symbol)) OVER recent
        FROM eod_quotes
        WINDOW day AS (PARTITION BY eod_date),
               recent AS (ORDER BY eod_date RANGE INTERVAL 179 DAY PRECEDING)
        ORDER BY eod_date
        """,
        data_dir,
    )
    expected = [
        (day, *map(near, counts))
        for day, *counts in map(dict.values, exact.to_pylist())
    ]
    assert collect_sorted(queries.approx_distinct_symbols(spark, data_dir)) == expected


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    start = date(2023, 1, 1)
    history = spark.range(400_000).select(
        F.lit("X").alias("se"),
        F.col("id").cast("string").alias("symbol"),
        F.expr(f"date_add(DATE '{start}', array(0, 100, 179, 180)[id % 4])").alias(
            "eod_date"
        ),
    )
    sketches = summaries.daily_sketches(history)
    assert all(
        len(sketch) < 20_000 for (sketch,) in sketches.select("symbols").collect()
    )
    trailing = collect_sorted(
        summaries.estimate_trailing_distinct(sketches), "eod_date", "symbols_180d"
    )
    assert [count for _, count in trailing] == [
        near(days * 100_000) for days in (1, 2, 3, 3)
    ]
    in_range = summaries.estimate_distinct_between(
        sketches, start, start + timedelta(days=100)
    )
    assert collect_sorted(in_range) == [(near(200_000), near(200_000))]


def test_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    history = read_table(spark, data_dir, HISTORY)
    returns = returns_by_date(history).melt().dropna().sort_values("value")
    sorted_returns = dict(returns.groupby("se")["value"].agg(list))
    estimates = queries.approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(sorted_returns)
    for se, pct, count, estimate in estimates:
        assert count == len(sorted_returns[se])
        low = max(math.floor(count * (pct - 0.2) / 100), 1)
        high = min(math.ceil(count * (pct + 0.2) / 100), count)
        assert (
            sorted_returns[se][low - 1] - 1e-9
            <= estimate
            <= sorted_returns[se][high - 1] + 1e-9
        )


def assert_finds_frequent_symbols(history):
    month = F.trunc(F.to_date("load_date"), "month").alias("month")
    totals = dict(history.groupBy(month).count().collect())
    is_candidate = F.col("count") >= min(totals.values()) / 2000
    counts = history.groupBy(month, "symbol").count().filter(is_candidate)
    exact = {(start, symbol): count for start, symbol, count in counts.collect()}
    reported = summaries.approx_frequent_symbols(history).collect()
    required = {key for key, count in exact.items() if count >= totals[key[0]] / 1000}
    assert required and required <= {row[:2] for row in reported}
    for start, symbol, estimate, month_rows in reported:
        assert month_rows == totals[start]
        assert exact[start, symbol] >= 0.0008 * month_rows
        assert abs(estimate - exact[start, symbol]) <= 0.0002 * month_rows


def test_frequent_symbols_on_sample_data(spark, data_root):
    assert_finds_frequent_symbols(read_table(spark, f"{data_root}/sf0.01", HISTORY))


def test_frequent_symbols_when_cardinality_exceeds_sketch_size(spark):
    symbol_expr = """CASE WHEN id % 1000 = 0 THEN 'AT' WHEN id % 1300 = 1 THEN 'UNDER'
                     WHEN id % 3 = 0 THEN '' ELSE string(id) END"""
    assert_finds_frequent_symbols(
        spark.range(1_500_000).selectExpr(
            f"{symbol_expr} AS symbol",
            "TIMESTAMP_NTZ '2024-01-31 23:30:00' AS load_date",
        )
    )
