"""Edge-case tests for queries, using small synthetic inputs and hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from closebell.catalog import discover_queries
from closebell.tables import EXPORTED_TABLES
from tests.builders import (
    make_arrow_table,
    at,
    jan,
    file_log_row,
    price,
    quote,
    response,
    collect_sorted,
    run_log_row,
    weekdays,
    xml,
)

QUERIES = discover_queries()
# Unless a test overrides these, X is the only exchange and Monday, January 15 the only holiday.
DEFAULT_TABLES = {
    "exchanges": [{"se": "X"}],
    "bank_holidays": [{"se_bank_holiday": at(jan(15), 9)}] * 2
    + [{"se_bank_holiday": None}],
}


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        for spec in EXPORTED_TABLES:
            rows = (DEFAULT_TABLES | tables).get(spec.name, [])
            pq.write_table(
                make_arrow_table(spec, rows), spec.export_path(str(tmp_path))
            )
        return collect_sorted(QUERIES[query_name](spark, str(tmp_path)), *columns)

    return run_query


def utc_ms(*datetime_parts) -> int:
    return int(datetime(*datetime_parts, tzinfo=UTC).timestamp()) * 1000


def series(*closes, symbol="AAA"):
    return [
        quote(day, close, symbol)
        for day, close in zip(weekdays(jan(2), len(closes)), closes)
    ]


def rule(rule_id, kind, threshold, symbol="AAA", **overrides):
    condition = {
        "se": "X",
        "symbol": symbol,
        "rule_kind": kind,
        "threshold": price(threshold),
    }
    return {"rule_id": rule_id, "subscriber_id": 1, **condition, **overrides}


def test_calendar_ends_yesterday_and_flags_non_trading_days(ask):
    rows = ask("trading_calendar")
    assert rows[0] == (
        "X",
        1,
        jan(16),
        3,
        False,
        True,
        "20240116-00:00:00X",
        "20240116STOCKALERT",
    )
    assert [row[3:6] for row in rows[1:4]] == [
        (2, True, False),
        (1, False, False),
        (7, False, False),
    ]
    assert (len(rows), rows[-1][2]) == (180, date(2023, 7, 21))


def test_coverage_counts_each_of_127_trading_days_once(ask):
    log = [
        file_log_row(1, jan(16), "Y"),
        file_log_row(2, jan(16), "N", file_extraction_id="20240116-12:00:00X"),
        file_log_row(3, jan(12), "N"),
        file_log_row(4, jan(11), None),
        file_log_row(5, jan(17), "Y"),
        file_log_row(6, date(2023, 7, 20), "N"),
    ]
    assert ask(
        "load_coverage", src_file_log=log, exchanges=[{"se": "X"}, {"se": "x"}]
    ) == [
        ("X", 1, 1, 1, 124, jan(17), date(2023, 7, 20)),
        ("x", 0, 0, 0, 127, None, None),
    ]


def test_gaps_span_non_trading_days_and_count_days_before_lookback_as_lost(ask):
    july_log = [
        file_log_row(day, date(2023, 7, day), flag)
        for day, flag in [(18, "N"), (24, "Y")]
    ]
    assert ask(
        "load_gap_ranges", src_file_log=[*july_log, file_log_row(1, jan(11), "Y")]
    ) == [
        ("X", date(2023, 7, 18), date(2023, 7, 21), 4, 1, 2),
        ("X", date(2023, 7, 25), jan(10), 122, 0, 0),
        ("X", jan(12), jan(16), 2, 0, 0),
    ]


def test_latency_rounds_down_and_exactly_one_day_is_not_late(ask):
    log = [
        file_log_row(
            day,
            jan(day),
            "Y",
            file_processed_date=at(jan(day), 16) + timedelta(seconds=delay),
        )
        for day, delay in [(2, -0.5), (3, -0.5), (4, 86_400.9), (5, 86_401)]
    ]
    assert ask("load_latency", src_file_log=[*log, file_log_row(8, jan(8), "Y")]) == [
        ("X", jan(1), 4, -1, 86_401, 86_401, 1)
    ]


def test_reconciliation_reports_days_where_log_fetches_and_quotes_disagree(ask):
    assert ask(
        "log_quote_reconciliation",
        src_file_log=[
            file_log_row(day, jan(day), flag) for day, flag in zip([2, 3, 4, 5], "YYNN")
        ],
        applied_fetches=[
            response(jan(2), 1, None),
            {"se": "X", "quote_date": "2024-1-8", "fetch_ms": 1},
        ],
        eod_quotes=[
            quote(jan(2), 1),
            quote(jan(4), None),
            quote(jan(4), 1, loaded=at(jan(5), 9)),
        ],
    ) == [("X", jan(3), True, False, 0, False), ("X", jan(4), False, False, 1, True)]


def test_run_is_stale_only_if_quotes_are_loaded_strictly_later(ask):
    runs = [
        run_log_row(day, jan(day), "Y", db_processed_date=at(jan(day), 17))
        for day in (2, 3)
    ]
    runs += [
        run_log_row(4, jan(4), "Y"),
        run_log_row(5, jan(5), "Y", data_package_id="DP009"),
    ]
    quotes = [*series(1, 1, 1, 1), quote(jan(3), 1, "LATE", loaded=at(jan(3), 17, 1))]
    result = ask("alert_run_audit", src_db_log=runs, eod_quotes=quotes)
    assert [row[2:] for row in result] == [
        ("current", 0),
        ("stale", 1),
        ("open", 1),
        ("never_run", 1),
    ]


def test_file_log_audit_reports_all_faults_per_row(ask):
    log = [
        file_log_row(1, jan(2), "N"),
        file_log_row(2, jan(3), "Y"),
        file_log_row(3, jan(4), "n", file_extraction_date=jan(3)),
        file_log_row(4, jan(5), "N", "", file_extraction_date=None),
    ]
    assert ask("file_log_audit", "seq_no", "fault", src_file_log=log) == [
        *((2, fault) for fault in ("done_without_time", "shared_day")),
        *((3, fault) for fault in ("bad_flag", "date_mismatch", "shared_day")),
        *((4, fault) for fault in ("bad_id", "no_date", "unknown_exchange")),
    ]


def test_diagnosis_assigns_reason_to_each_pending_row(ask):
    log = [file_log_row(day, jan(day), "N") for day in (2, 3, 4, 5, 15)]
    log += [
        file_log_row(16, jan(16), "N", "GONE"),
        file_log_row(17, jan(17), "N", file_extraction_date=None),
    ]
    payloads = [response(jan(2), 1, xml(A=1)), response(jan(3), 1, xml(A=1))]
    payloads += [response(jan(3), 2, "<cut"), response(jan(4), 1, "")]
    tables = {
        "src_file_log": log,
        "quote_payloads": payloads * 2,
        "applied_fetches": payloads[:1],
    }
    assert [row[3:] for row in ask("pending_day_diagnosis", **tables)] == [
        ("already_loaded", 1, "valid"),
        ("loadable", 2, "malformed"),
        ("no_valid_response", 1, "empty"),
        *(
            (reason, 0, None)
            for reason in (
                "never_fetched",
                "closed_day",
                "unlisted_exchange",
                "no_date",
            )
        ),
    ]


def test_retention_keeps_latest_valid_response_for_pending_day_even_if_applied(ask):
    payloads = [response(jan(day), ms, xml(A=1)) for day in (2, 3, 4) for ms in (1, 2)]
    result = ask(
        "landing_retention",
        quote_payloads=[*payloads, response(jan(4), 3, None)],
        applied_fetches=[response(jan(day), 2, None) for day in (2, 3)],
        src_file_log=[file_log_row(1, jan(2), "Y"), file_log_row(2, jan(3), "N")],
    )
    assert [row[3] for row in result] == [
        *["superseded", "loaded"],
        *["superseded", "needed"],
        *["superseded", "needed", "invalid"],
    ]


def test_rejects_distinguish_non_numeric_values_from_overflow(ask):
    closes = {
        "A": "99999999999999.99994",
        "B": "99999999999999.99995",
        "C": "",
        "D": " 1.2E3 ",
    }
    payload = xml(**closes, E="1,204.50", F="1e2147483647", G="1234567890e2147483640")
    result = ask(
        "quote_number_rejects",
        "quote_no",
        "reason",
        quote_payloads=[response(jan(2), 1, payload)] * 2,
    )
    assert result == [
        (2, "overflow"),
        (3, "not_numeric"),
        (5, "not_numeric"),
        (6, "overflow"),
        (7, "overflow"),
    ]


def test_market_hours_use_new_york_time_and_include_last_millisecond(ask):
    open_ms = utc_ms(2024, 1, 16, 9)
    close_ms = utc_ms(2024, 1, 16, 22)
    poll_times = [
        open_ms - 1,
        open_ms,
        close_ms - 1,
        close_ms,
        utc_ms(2024, 7, 13, 13),
        utc_ms(2024, 7, 15, 13),
    ]
    payloads = [response(jan(2), ms, None) for ms in poll_times]
    result = ask(
        "market_hours_filter",
        "local_time",
        "regular_hours",
        quote_payloads=payloads * 2,
    )
    assert result == [
        (at(jan(16), 4), False),
        (datetime(2024, 1, 16, 16, 59, 59, 999_000), True),
        (datetime(2024, 7, 13, 9), False),
        (datetime(2024, 7, 15, 9), True),
    ]


def test_reverting_to_earlier_payload_counts_as_change(ask):
    payloads = [
        response(jan(2), ms, text) for ms, text in enumerate(["é", None, "é", "", "é"])
    ]
    assert [
        row[2:6] for row in ask("payload_change_chain", quote_payloads=payloads * 2)
    ] == [
        (0, None, 2, "first"),
        (2, 0, 2, "same"),
        (3, 2, 0, "changed"),
        (4, 3, 2, "changed"),
    ]


def test_increments_skip_polls_missing_symbol_or_after_midnight(ask):
    def make_poll(day, hour, symbol, close, volume):
        payload = (
            f'<R><L><Q Symbol="{symbol}" Close="{close}" Volume="{volume}"/></L></R>'
        )
        return response(jan(2), utc_ms(2024, 1, day, hour), payload)

    polls = [
        make_poll(2, 15, "A", 5, 100),
        make_poll(2, 16, "B", 1, 7),
        make_poll(3, 4, "A", 4, 90),
        make_poll(3, 5, "A", 9, 999),
    ]
    assert [row[4:] for row in ask("intraday_increments", quote_payloads=polls)] == [
        (None, 5, None, 100),
        (polls[0]["fetch_ms"], 4, -1, -10),
        (None, 1, None, 7),
    ]


def test_snapshot_is_flagged_only_if_over_20_percent_of_symbols_are_missing(ask):
    symbols_by_day = {2: "A", 3: "ABCDZ", 4: "ABC"}
    payloads = [
        response(jan(day), 1, xml(**dict.fromkeys(symbols, 1)))
        for day, symbols in symbols_by_day.items()
    ]
    quotes = [quote(jan(2), 1, symbol) for symbol in "ABCDEE"]
    result = ask("short_snapshot_check", quote_payloads=payloads, eod_quotes=quotes)
    assert [row[3:] for row in result] == [
        (None, 0, 0, 1, False),
        (jan(2), 5, 1, 1, False),
        (jan(2), 5, 2, 0, True),
    ]


def test_as_of_cutoff_is_inclusive_and_reverted_quote_is_still_current(ask):
    day = date(2023, 12, 1)
    loads = [
        ("A", 11, 1),
        ("A", 12, None),
        ("A", 13, None),
        ("A", 14, 3),
        ("A", 15, None),
    ]
    loads += [("B", 11, 1), ("B", 13, 2), ("C", 13, 1)]
    quotes = [
        quote(day, close, symbol, loaded=at(day, hour)) for symbol, hour, close in loads
    ]
    columns = ["symbol", "close", "changed_at", "still_current"]
    assert ask("quotes_as_known", *columns, eod_quotes=quotes) == [
        ("A", None, at(day, 14), True),
        ("B", 1, at(day, 13), False),
    ]


def test_restatements_start_at_market_close_and_ignore_unchanged_reloads(ask):
    loads = [
        ("A", 15, 9),
        ("A", 16, 1),
        ("A", 17, 2),
        ("A", 18, 1),
        ("A", 19, 1),
        ("B", 15, 1),
        ("B", 16, 2),
    ]
    quotes = [
        quote(jan(2), close, symbol, loaded=at(jan(2), hour))
        for symbol, hour, close in loads
    ]
    assert ask("quote_restatements", eod_quotes=quotes) == [
        ("X", "A", jan(2), 2, 1, 1, at(jan(2), 18), True)
    ]


def test_listing_is_delisted_after_ten_exchange_dates_without_quotes(ask):
    days = weekdays(jan(2), 26)[::2]
    dates_by_symbol = {"ALWAYS": days, "NINE": [days[1], days[3]], "TEN": days[:3]}
    quotes = [
        quote(day, None, symbol)
        for symbol, dates in dates_by_symbol.items()
        for day in dates
    ]
    assert [row[4:] for row in ask("listing_lifecycle", eod_quotes=quotes)] == [
        (13, 0, False, False),
        (2, 1, True, False),
        (3, 0, False, True),
    ]


def test_forward_fill_uses_weekend_quotes_but_outputs_only_trading_days(ask):
    quotes = [
        quote(jan(day), close) for day, close in [(11, 1), (12, 0), (13, 2), (17, 3)]
    ]
    assert [row[2:] for row in ask("quote_gap_fill", eod_quotes=quotes)] == [
        (jan(11), 1, jan(11), False),
        (jan(12), 1, jan(11), True),
        (jan(16), 2, jan(13), True),
        (jan(17), 3, jan(17), False),
    ]


RULE_TABLES = {
    "eod_quotes": series(10, 11, 10, 9, 11),
    "alert_rules": [
        rule(1, "above", 10),
        rule(2, "above", 10, valid_from=jan(3), valid_to=jan(3)),
        rule(3, "below", 10),
        rule(4, "volume", 100),
        rule(5, "volume", 99, valid_to=jan(2)),
        rule(6, "Above", 10),
    ],
}


def test_price_rule_fires_on_crossing_threshold_not_on_reaching_it(ask):
    result = ask("rule_alerts", "rule_id", "eod_date", **RULE_TABLES)
    assert result == [(1, jan(3)), (1, jan(8)), (2, jan(3)), (3, jan(5)), (5, jan(2))]


def test_digest_deduplicates_rules_with_same_threshold(ask):
    assert ask("subscriber_alert_digest", **RULE_TABLES) == [
        (1, jan(2), 1, 0, 0, 1),
        (1, jan(3), 1, 1, 0, 0),
        (1, jan(5), 1, 0, 1, 0),
        (1, jan(8), 1, 1, 0, 0),
    ]


def test_rule_audit_reports_fault_for_each_invalid_rule(ask):
    rules_by_fault = {
        None: rule(0, "below", "0.0002", valid_from=jan(2), valid_to=jan(2)),
        "duplicate": rule(1, "below", "0.0002", valid_from=jan(2), valid_to=jan(2)),
        "unreachable_level": rule(2, "below", 0),
        "empty_period": rule(3, "above", 1, valid_from=jan(3), valid_to=jan(2)),
        "ends_before_listing": rule(4, "above", 1, valid_to=jan(1)),
        "unknown_listing": rule(5, "above", 1, "aaa"),
        "unknown_kind": rule(6, None, 1),
        "no_threshold": rule(7, "volume", None),
    }
    result = ask(
        "rule_audit",
        "rule_id",
        "fault",
        alert_rules=rules_by_fault.values(),
        eod_quotes=series(1),
    )
    assert result == list(enumerate(rules_by_fault))[1:]


def test_correction_also_updates_next_day_alert(ask):
    corrections = [
        quote(jan(3), 105, "A", loaded=at(jan(9), 8)),
        quote(jan(3), 130, "B", loaded=at(jan(9), 8)),
    ]
    quotes = (
        series(100, 110, 120, symbol="A") + series(100, 120, symbol="B") + corrections
    )
    assert [row[1:] for row in ask("alert_corrections", eod_quotes=quotes)] == [
        ("A", jan(3), "withdrawn", 110, 100, None, None),
        ("A", jan(4), "added", None, None, 120, 105),
        ("B", jan(3), "amended", 120, 100, 130, 100),
    ]


def test_backtest_does_not_count_unchanged_price_as_continuation(ask):
    result = ask("alert_backtest", eod_quotes=series(100, 110, 110, "104.5", 100))
    assert [row[1:] for row in result if row[3] == 1] == [
        (5, "down", 1, 1, 1, 1, pytest.approx(100 / 104.5)),
        (5, "up", 1, 1, 1, 0, 1),
        (10, "up", 1, 1, 1, 0, 1),
    ]
    assert {row[4:] for row in result if row[3] > 1} == {(1, 0, 0, None)}


def test_year_extremes_require_200_quotes_in_364_day_window(ask):
    def make_history(symbol, prior_days, last_close, peak_age_days):
        prior_quotes = [
            quote(jan(17) - timedelta(age), 10, symbol)
            for age in range(1, prior_days + 1)
        ]
        return [
            *prior_quotes,
            quote(jan(17) - timedelta(peak_age_days), 20, symbol),
            quote(jan(17), last_close, symbol),
        ]

    quotes = make_history("HIGH", 200, 11, 365) + make_history("TOO_FEW", 199, 11, 365)
    quotes += make_history("EQUAL", 199, 20, 364) + make_history("LOW", 199, 9, 364)
    assert [row[1:] for row in ask("year_extreme_alerts", eod_quotes=quotes)] == [
        ("HIGH", jan(17), "high", 11, 10, jan(16)),
        ("LOW", jan(17), "low", 9, 10, jan(16)),
    ]


def test_bars_ignore_nulls_and_weeks_end_on_sunday(ask):
    closes = [(5, None), (6, 3), (7, -1), (8, None)]
    quotes = [quote(jan(day), close, volume=close and 10) for day, close in closes]
    assert [row[2:] for row in ask("period_bars", eod_quotes=quotes)] == [
        ("month", jan(1), 3, 3, -1, -1, 20, 4),
        ("week", jan(1), 3, 3, -1, -1, 20, 3),
        ("week", jan(8), None, None, None, None, None, 1),
    ]


def test_first_quote_counts_as_neither_advance_nor_decline(ask):
    quotes = (
        series(1, 2, 2, symbol="A")
        + series(5, 0, 4, symbol="B")
        + [quote(jan(4), 7, "C", volume=-5)]
    )
    assert [row[2:] for row in ask("exchange_daily_summary", eod_quotes=quotes)] == [
        (2, 0, 0, 0, 200, 600, 0),
        (1, 1, 0, 0, 100, 200, 1),
        (3, 0, 1, 1, 200, 600, 0),
    ]
