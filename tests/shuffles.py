"""Helpers for inspecting shuffles in physical plans."""

import io
import re
from collections import defaultdict
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from closebell.sources.store import Table


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return re.findall(r"\bExchange (.*)", plan.getvalue())


def track_write_shuffles(monkeypatch) -> dict[str, list[int]]:
    """Record the shuffle count of each subsequent table write, keyed by table name."""
    shuffle_counts = defaultdict(list)
    original_write = Table._write_parts

    def write_spy(table, df, column):
        shuffle_counts[table.spec.name].append(len(get_shuffle_partitionings(df)))
        return original_write(table, df, column)

    monkeypatch.setattr(Table, "_write_parts", write_spy)
    return shuffle_counts
