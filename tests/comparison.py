"""Comparing a query's result with that of its SQL statement in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            database.read_parquet(str(path)).create_view(path.stem)
        return pa.table(database.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Same columns, types and rows in any order; doubles may differ in their last digits."""
    actual, expected = result.toArrow(), run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    exact = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    with duckdb.connect() as database:
        ours, theirs = (
            database.from_arrow(table.select(exact)) for table in (actual, expected)
        )
        surplus = ours.except_(theirs).limit(3).fetchall()
        missing = theirs.except_(ours).limit(3).fetchall()
    assert (
        not surplus and not missing
    ), f"surplus rows: {surplus}, missing rows: {missing}"
    assert actual.num_rows == expected.num_rows

    order = [(name, "ascending") for name in exact]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in set(actual.column_names) - set(exact):
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
