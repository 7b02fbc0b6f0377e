"""Tests for the trading calendar, work list and log state transitions.

The tests treat Wednesday 17 January 2024 as today and Monday the 15th as a holiday. The lookback
window is one week unless a test sets its own.
"""

from datetime import date, timedelta

import pytest

from closebell.control import calendar, file_log
from closebell.control.audits import requeue_intraday_only_days
from closebell.control.log_rows import assign_sequence_numbers
from closebell.tables import EXCHANGES, FILE_LOG, HISTORY, HOLIDAYS
from tests.builders import (
    NOW,
    at,
    make_skew_session,
    make_df,
    jan,
    file_log_row,
    quote,
    collect_sorted,
)

EARLIER = NOW - timedelta(hours=1)
LATER = NOW + timedelta(hours=1)


@pytest.fixture(scope="module")
def exchanges(spark):
    return make_df(spark, EXCHANGES, [{"se": "X"}])


@pytest.fixture(scope="module")
def holidays(spark):
    return make_df(spark, HOLIDAYS, [{"se_bank_holiday": at(jan(15), 9, 30)}, {}])


def collect_extraction_days(df) -> list[int]:
    return [day.day for (day,) in collect_sorted(df, "extraction_date")]


@pytest.mark.parametrize("days_back", [1, 0, -5])
def test_lookback_window_always_includes_yesterday(exchanges, days_back):
    assert collect_extraction_days(
        calendar.date_spine(exchanges, jan(17), days_back)
    ) == [16]


@pytest.mark.parametrize(
    ("today", "expected"), [(13, []), (14, []), (15, []), (16, [16])]
)
def test_today_is_a_candidate_only_on_trading_days(
    exchanges, holidays, today, expected
):
    assert (
        collect_extraction_days(
            calendar.build_exchange_days_for_today(exchanges, holidays, jan(today))
        )
        == expected
    )


def test_null_holiday_excludes_all_days_only_in_strict_mode(exchanges, holidays):
    days_df = calendar.date_spine(exchanges, jan(17), 2)
    assert collect_extraction_days(calendar.exclude_holidays(days_df, holidays)) == [16]
    assert collect_extraction_days(
        calendar.exclude_holidays(days_df, holidays.dropna("all"), strict=True)
    ) == [16]
    assert (
        collect_extraction_days(
            calendar.exclude_holidays(days_df, holidays, strict=True)
        )
        == []
    )


NONSTANDARD_EXTRACTION_ID = "20240110-16:00:00X"


def test_sequence_numbers_follow_id_order_with_skewed_dates(spark):
    session = make_skew_session(spark, rows_per_task=20)
    ids = [f"20240117-{code}" for code in range(150)] + ["20240116-z", "20240118-a"]
    ids_df = session.createDataFrame(zip(ids), "id string")
    numbered_df = assign_sequence_numbers(
        ids_df, make_df(session, FILE_LOG, [file_log_row(40, jan(2), "Y")]), "id"
    )
    assert collect_sorted(numbered_df, "seq_no", "id") == list(
        enumerate(sorted(ids), start=41)
    )


def test_processed_date_is_preserved_when_requeued_or_marked_twice(
    store, exchanges, holidays
):
    def read_log_state():
        columns = ["file_processed_flag", "file_processed_date", "file_modified_flag"]
        return collect_sorted(store[FILE_LOG].read(), "seq_no", *columns)

    today_df = calendar.build_exchange_days_for_today(exchanges, holidays, jan(17))
    file_log.upsert_file_log(store, today_df, EARLIER, "test")
    assert read_log_state() == [(1, "N", None, "N")]
    file_log.mark_file_log_processed(store, today_df, NOW)
    file_log.mark_file_log_processed(store, today_df, LATER)
    assert read_log_state() == [(1, "Y", NOW, "N")]
    file_log.upsert_file_log(store, today_df, LATER, "test")
    assert read_log_state() == [(1, "N", NOW, "Y")]


def test_day_loaded_only_before_market_close_is_requeued_once(spark, store):
    load_times = {
        jan(11): at(jan(11), 15, 59),
        jan(12): at(jan(12), 16),
        jan(17): at(jan(17), 10),
    }
    store[HISTORY].append(
        make_df(spark, HISTORY, [quote(d, 1, loaded=t) for d, t in load_times.items()])
    )
    store[FILE_LOG].append(
        make_df(
            spark, FILE_LOG, [file_log_row(day.day, day, "Y") for day in load_times]
        )
    )
    assert [requeue_intraday_only_days(store, NOW).count() for _ in range(2)] == [1, 0]
    flags = collect_sorted(store[FILE_LOG].read(), "seq_no", "file_processed_flag")
    assert flags == [(11, "N"), (12, "Y"), (17, "Y")]
