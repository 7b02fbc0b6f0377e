"""Tests for jobs that update the file log in place, in a store or a database."""

import pytest

from closebell.control.file_log import upsert_file_log
from closebell.control.repair import REPAIR_TYPES, repair_file_log
from closebell.sources.store import Store
from closebell.tables import APPLIED_FETCHES, EXCHANGES, FILE_LOG, HISTORY
from closebell.vault.business import CONSOLIDATED_QUOTES, business_vault_refresh
from tests.builders import (
    NOW,
    at,
    make_df,
    jan,
    file_log_row,
    price,
    quote,
    response,
    collect_sorted,
)


def fill(store, *table_rows):
    for spec, rows in table_rows:
        store[spec].append(make_df(store.spark, spec, rows))


def test_repair_recovers_from_interruption_and_is_idempotent(spark, store):
    log_rows = [
        file_log_row(1, jan(2), "Y", file_extraction_date=None),
        file_log_row(2, jan(3), "Y", file_processed_date=at(jan(3), 18)),
        file_log_row(3, jan(4), None),
        file_log_row(4, jan(3), "Y", "UNLISTED"),
        file_log_row(9, jan(3), "Y", data_package_id="DP002"),
    ]
    applied_fetches = [response(jan(day), 1, None) for day in (2, 3, 4)]
    fill(
        store,
        (FILE_LOG, log_rows),
        (APPLIED_FETCHES, applied_fetches),
        (HISTORY, [quote(jan(d), 1) for d in (2, 4, 5)]),
    )
    exchanges_df = make_df(spark, EXCHANGES, [{"se": "X"}])
    original_rows = collect_sorted(store[FILE_LOG].read())

    def interrupt_on_commit(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        repair_file_log(
            Store(spark, store.root, on_commit=interrupt_on_commit), exchanges_df, NOW
        )
    changes_df = repair_file_log(store, exchanges_df, NOW)
    assert [
        REPAIR_TYPES[row[1:].index(True)] for row in collect_sorted(changes_df)
    ] == [*["redated", "rearmed", "rearmed", "inserted"]]
    repaired_df = store[FILE_LOG].read()
    state_columns = [
        "seq_no",
        "file_extraction_date",
        "file_processed_flag",
        "file_processed_date",
        "load_date",
    ]
    assert collect_sorted(
        repaired_df.filter("seq_no NOT IN (4, 9)"), *state_columns
    ) == [
        (1, jan(2), "Y", None, None),
        (2, jan(3), "N", at(jan(3), 18), NOW),
        (3, jan(4), "N", None, NOW),
        (10, jan(5), "Y", at(jan(5), 17), NOW),
    ]
    assert collect_sorted(repaired_df)[3:5] == original_rows[3:]
    assert collect_sorted(store[APPLIED_FETCHES].read(), "quote_date") == [
        ("20240102",),
        ("20240104",),
    ]
    assert repair_file_log(store, exchanges_df, NOW).isEmpty()


def test_business_vault_rebuilds_only_dates_processed_since_last_refresh(store):
    fill(
        store,
        (
            FILE_LOG,
            [
                file_log_row(n, jan(2), flag, se)
                for n, (se, flag) in enumerate(zip("ABCD", "YYYN"))
            ],
        ),
        (
            FILE_LOG,
            [file_log_row(5, jan(3), "Y", "A", file_processed_date=at(jan(17), 18))],
        ),
        (
            HISTORY,
            [
                quote(jan(2), 2, se="A", volume=2**62),
                quote(jan(2), 3, se="B", volume=2**62),
            ],
        ),
        (
            HISTORY,
            [
                quote(jan(2), 4, se="C", volume=-1, low=price(0)),
                quote(jan(2), 9, se="D"),
            ],
        ),
        (HISTORY, [quote(jan(3), 5, se="A")]),
    )
    business_vault_refresh(store, NOW)
    expected_jan_2 = ("AAA", jan(2), 3, "A", 2, 4, 2, 2, 2**63)
    assert collect_sorted(store[CONSOLIDATED_QUOTES].read()) == [
        expected_jan_2,
        ("AAA", jan(3), 1, "A", 5, 5, 5, 5, 100),
    ]

    fill(
        store, (HISTORY, [quote(jan(day), None, se="A", loaded=NOW) for day in (2, 3)])
    )
    business_vault_refresh(store, at(jan(17), 19))
    assert collect_sorted(store[CONSOLIDATED_QUOTES].read()) == [expected_jan_2]
    log_rows = collect_sorted(store[FILE_LOG].read(), "seq_no", "bv_refresh_end_date")
    assert [refreshed_at for _, refreshed_at in log_rows] == [
        NOW,
        NOW,
        NOW,
        None,
        at(jan(17), 19),
    ]


def stored(spark, connection):
    log_df = spark.read.jdbc(connection.url, "src_file_log")
    return collect_sorted(
        log_df.selectExpr(
            "seq_no", "substr(file_extraction_id, 18)", "file_processed_flag", "remark"
        )
    )
