"""Test that streaming micro-batches avoid unnecessary shuffles of the quotes."""

from datetime import date
from closebell.streaming import quotes
from closebell.tables import HISTORY
from tests.builders import at, make_df, jan, quote, collect_sorted
from tests.shuffles import track_write_shuffles

JUNE = date(2023, 6, 1)


def test_batch_is_merged_and_written_with_one_shuffle(spark, store, monkeypatch):
    shuffle_counts = track_write_shuffles(monkeypatch)
    correction = quote(jan(2), 3, loaded=at(jan(9), 1))
    for batch in ([quote(JUNE, 1), quote(jan(2), 1), quote(jan(3), 2)], [correction]):
        quotes.merge_current_quotes(store, make_df(spark, HISTORY, batch))
    current = store[quotes.CURRENT_QUOTES].read()
    assert collect_sorted(current, "eod_date", "close") == [
        (JUNE, 1),
        (jan(2), 3),
        (jan(3), 2),
    ]
    assert shuffle_counts[quotes.CURRENT_QUOTES.name] == [1, 1]
