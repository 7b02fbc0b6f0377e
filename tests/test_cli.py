"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebell.catalog import discover_queries
from closebell.cli import main


def make_client():
    """Create a fake quote client with one symbol whose close price is the day of the month.

    The client is a closure so it is pickled by value and executors need not import the tests.
    """
    return (
        lambda se, quote_date: f"<R><L><Q Symbol='A' Close='{quote_date[-2:]}'/></L></R>"
    )


client = make_client()


def test_every_query_is_listed_and_documented_with_its_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert all(
        f"### {name}\n\n{description}" in query_docs
        for name, description in descriptions.items()
    )


@pytest.mark.parametrize("command", [["query", "nothing", "--data"]])
def test_invalid_command_exits_with_usage_hint(store, command):
    with pytest.raises(SystemExit, match="closebell"):
        main([*command, store.root])
