"""Tests for streaming jobs: late and duplicate rows, restarts, and mid-batch failures."""

import os
import time
from contextlib import suppress
from datetime import date
from itertools import count
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from closebell.sources.landing import land_payloads, payload_stream
from closebell.sources.store import Store
from closebell.streaming import feed, loader, quotes
from closebell.streaming.runner import read_inbox, replay, replay_table, start
from closebell.tables import ALERT_RULES, APPLIED_FETCHES, FILE_LOG, HISTORY, PAYLOADS
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    parallel_map,
    jan,
    price,
    quote,
    response,
    collect_sorted,
    xml,
)

MINUTE_MS = 60_000


def make_failing_store(store: Store, fail_after_writes: int) -> Store:
    write_counter = count(1)

    def inject_failure(_):
        if next(write_counter) == fail_after_writes:
            raise InterruptedError

    return Store(store.spark, store.root, on_commit=inject_failure)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write rows to an inbox, fail the job after its first write, then rerun it to completion."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_with_restart(job, spec, rows):
        pq.write_table(make_arrow_table(spec, rows), inbox / f"{uuid4().hex}.parquet")
        stream = read_inbox(spark, str(inbox), spec)
        with pytest.raises(StreamingQueryException):
            start(make_failing_store(store, 1), "job", stream, job).awaitTermination()
        start(store, "job", stream, job).awaitTermination()

    return run_with_restart


def test_replay_delivers_all_rows_in_multiple_batches(spark, store):
    batch_sizes = []
    history_df = make_df(spark, HISTORY, [quote(jan(day), day) for day in range(1, 31)])
    stream = replay(history_df, HISTORY)
    start(
        store, "count", stream, lambda _, batch: batch_sizes.append(batch.count())
    ).awaitTermination()
    assert len(batch_sizes) > 1 and sum(batch_sizes) == 30


@pytest.mark.parametrize("reader", ["inbox", "landing"])
def test_reads_new_file_with_year_old_modification_time(spark, store, tmp_path, reader):
    source_dir, received = tmp_path / reader, []
    source_dir.mkdir()
    for fetch_ms, age_days in [(1, 0), (2, 400)]:
        rows = [response(jan(2), fetch_ms, xml(A=1))]
        existing_paths = set(source_dir.rglob("*"))
        if reader == "inbox":
            pq.write_table(
                make_arrow_table(PAYLOADS, rows), source_dir / f"{fetch_ms}.parquet"
            )
        else:
            land_payloads(make_df(spark, PAYLOADS, rows), str(source_dir))
        for path in set(source_dir.rglob("*")) - existing_paths:
            os.utime(path, (time.time() - age_days * 86_400,) * 2)
        inbox_stream = read_inbox(spark, str(source_dir), PAYLOADS)
        stream = (
            inbox_stream
            if reader == "inbox"
            else payload_stream(spark, str(source_dir))
        )
        query = start(
            store, "job", stream, lambda _, batch: received.extend(batch.collect())
        )
        query.awaitTermination()
    assert [row.fetch_ms for row in received] == [1, 2]


def test_multi_file_export_is_replayed_in_place(spark, store, tmp_path):
    history_df = make_df(spark, HISTORY, [quote(jan(day), day) for day in range(1, 31)])
    history_df.repartition(4).write.parquet(HISTORY.export_path(str(tmp_path)))
    batches = []
    stream = replay_table(spark, str(tmp_path), HISTORY).selectExpr("input_file_name()")
    start(
        store, "job", stream, lambda _, batch: batches.append(batch.collect())
    ).awaitTermination()
    files = [name for batch in batches for (name,) in batch]
    assert (
        len(batches) == 2
        and len(files) == 30
        and all(str(tmp_path) in name for name in files)
    )


def test_loader_retry_is_idempotent_after_failure_at_any_write(spark):
    batch_df = make_df(
        spark, PAYLOADS, [response(jan(2), 1, xml(A=1)), response(jan(3), 1, None)]
    )

    def fail_and_retry(fail_after_writes: int):
        store = Store.scratch(spark)
        with suppress(InterruptedError):
            loader.load_responses(
                make_failing_store(store, fail_after_writes), batch_df
            )
        loader.load_responses(store, batch_df)
        tables = (loader.STAGED_SNAPSHOTS, HISTORY, APPLIED_FETCHES)
        row_counts = [store[table].read().count() for table in tables]
        return row_counts, collect_sorted(store[FILE_LOG].read(), "file_processed_flag")

    assert parallel_map(fail_and_retry, range(1, 8)) == [([1, 1, 1], [("Y",)])] * 7


def test_late_arriving_older_load_does_not_overwrite_newer_quote(store, deliver):
    newer = quote(jan(2), None, loaded=at(jan(9), 8))
    older = quote(jan(2), 10)
    deliver(quotes.merge_current_quotes, HISTORY, [newer])
    deliver(quotes.merge_current_quotes, HISTORY, [older, older])
    current_df = store[quotes.CURRENT_QUOTES].read()
    assert collect_sorted(current_df, "close", "load_date", "first_load_date") == [
        (None, at(jan(9), 8), at(jan(2), 17))
    ]


def test_move_alerts_are_updated_for_late_data_and_corrections(store, deliver):
    def process_quotes(*rows):
        deliver(quotes.maintain_move_alerts, HISTORY, rows)
        return collect_sorted(
            store[quotes.MOVE_ALERTS].read(), "symbol", "eod_date", "prev_close"
        )

    june = date(2023, 6, 1)
    october = date(2023, 10, 2)
    b_alert = ("B", jan(3), 1)
    initial_rows = [
        quote(june, 100),
        quote(jan(2), 112),
        quote(jan(2), 1, "B"),
        quote(jan(3), 2, "B"),
    ]
    assert process_quotes(*initial_rows) == [("AAA", jan(2), 100), b_alert]
    assert process_quotes(quote(october, 106)) == [b_alert]
    assert process_quotes(quote(october, 0, loaded=at(jan(5), 8))) == [
        ("AAA", jan(2), 100),
        b_alert,
    ]
    assert process_quotes(quote(jan(2), None, loaded=at(jan(5), 8))) == [b_alert]


def test_keeps_earliest_hit_per_rule(spark, store, deliver):
    rule = {
        "rule_id": 1,
        "se": "X",
        "symbol": "AAA",
        "rule_kind": "below",
        "threshold": price(10),
    }
    store[ALERT_RULES].append(make_df(spark, ALERT_RULES, [rule]))
    for rows in (
        [quote(jan(5), 9)],
        [quote(jan(2), 0), quote(jan(3), 8), quote(jan(8), 7)],
    ):
        deliver(quotes.record_first_rule_hits, HISTORY, rows)
    assert collect_sorted(
        store[quotes.FIRST_RULE_HITS].read(), "eod_date", "close"
    ) == [(jan(3), 8)]


def test_feed_health_deduplicates_responses_across_batches(store, deliver):
    failed = response(jan(2), MINUTE_MS, None)
    valid = response(jan(2), 59 * MINUTE_MS, xml(A=1, B=2))
    deliver(feed.update_feed_health, PAYLOADS, [failed])
    assert collect_sorted(store[feed.FEED_HEALTH].read()) == [(0, 1, 0, 0, 0, 1, 1)]
    deliver(feed.update_feed_health, PAYLOADS, [failed, valid])
    assert collect_sorted(store[feed.FEED_HEALTH].read()) == [
        (0, 2, 1, 2, len(valid["payload"]), 1, 0)
    ]


def test_late_poll_merges_sessions_across_month_boundary(store, deliver):
    def process_polls(*minutes):
        polls = [response(jan(2), minute * MINUTE_MS, None) for minute in minutes]
        deliver(feed.update_poll_sessions, PAYLOADS, polls)
        sessions = collect_sorted(
            store[feed.POLL_SESSIONS].read(), "first_fetch_ms", "responses"
        )
        return [
            (start_ms // MINUTE_MS, response_count)
            for start_ms, response_count in sessions
        ]

    feb_start = 31 * 24 * 60
    assert process_polls(feb_start - 10, feb_start + 80) == [
        (feb_start - 10, 1),
        (feb_start + 80, 1),
    ]
    assert process_polls(feb_start + 30, feb_start + 80) == [(feb_start - 10, 3)]
