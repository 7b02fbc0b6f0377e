"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from closebell.catalog import discover_queries
from closebell.tables import APPLIED_FETCHES, FILE_LOG, HISTORY, PAYLOADS
from tests.builders import make_skew_session

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    def explain(name: str, rows_per_task: int = 10**9) -> str:
        session = make_skew_session(spark, rows_per_task)
        with redirect_stdout(io.StringIO()) as output:
            QUERIES[name](session, f"{data_root}/sf0.001").explain("formatted")
        return output.getvalue()

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "alert_corrections",
        "average_cross_alerts",
        "max_drawdown",
        "period_bars",
        "returns_and_volatility",
        "split_adjusted_history",
        "trailing_stop_alerts",
        "volume_spike_alerts",
        "year_extreme_alerts",
    ],
)
def test_series_queries_shuffle_once_unless_skew_requires_preaggregation(plan_of, name):
    for shuffles, plan in enumerate(
        [plan_of(name), plan_of(name, rows_per_task=10)], start=1
    ):
        operators = parse_plan_operators(plan)
        assert operators.count("Scan") == 1 and operators.count("Exchange") == shuffles
        assert "Python" not in plan and "SinglePartition" not in plan
    assert operators.index("HashAggregate") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "quote_xml_shred",
        "quote_number_rejects",
        "latest_snapshot",
        "payload_schema_drift",
    ],
)
def test_each_payload_is_parsed_once(plan_of, name):
    assert [op for op in parse_plan_operators(plan_of(name)) if "Python" in op] == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "quote_gap_fill",
        "trading_calendar",
    ],
)
def test_calendar_and_substring_joins_are_equi_joins(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        parse_plan_operators(plan_of(name))
    )


def test_top_movers_apply_group_limit_before_shuffle(plan_of):
    assert parse_plan_operators(plan_of("top_movers")).count("WindowGroupLimit") == 2


def test_unused_quote_columns_are_pruned(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of("max_drawdown"))
    assert re.findall(r"(\w+):", read_schema) == [
        "se",
        "symbol",
        "eod_date",
        "close",
        "load_date",
    ]


@pytest.mark.parametrize(
    ("spec", "first", "last"),
    [
        (HISTORY, "2023-11-01", "2023-12-31"),
        (PAYLOADS, "20231101", "20231232"),
        (APPLIED_FETCHES, "20231101", "20231232"),
        (FILE_LOG, "20231101", "20231232"),
    ],
)
def test_date_filters_are_pushed_down_for_adopted_tables(
    store, data_root, capsys, spec, first, last
):
    store.adopt(f"{data_root}/sf0.001")
    actual = store[spec].read([date(2023, 11, 5), date(2023, 12, 9)])
    actual.explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        f"({spec.day_column},{first})" in pushed_filters
        and f"({spec.day_column},{last})" in pushed_filters
    )
    expected = (
        store[spec]
        .read()
        .filter(spec.day().between(date(2023, 11, 1), date(2023, 12, 31)))
    )
    assert actual.count() == expected.count() > 0
