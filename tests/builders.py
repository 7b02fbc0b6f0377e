"""Test data builders. All exchanges, symbols, prices and responses are synthetic."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closebell.operators.skew import ROWS_PER_TASK_SETTING
from closebell.tables import HISTORY, TableSpec

NOW = datetime(2024, 1, 17, 17)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def jan(day: int) -> date:
    return date(2024, 1, day)


def at(day: date, hour: int, minute: int = 0) -> datetime:
    return datetime.combine(day, time(hour, minute))


def weekdays(start_date: date, count: int) -> list[date]:
    days = (start_date + timedelta(days=n) for n in range(count * 2 + 7))
    return [day for day in days if day.weekday() < 5][:count]


def price(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def quote(
    day: date, close, symbol="AAA", se="X", loaded: datetime | None = None, **overrides
) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close"], price(close))
    key = {
        "se": se,
        "symbol": symbol,
        "eod_date": day,
        "load_date": loaded or at(day, 17),
    }
    return {**key, **prices, "volume": 100, **overrides}


def make_history(
    spark: SparkSession, closes: dict[tuple[str, str], Sequence]
) -> DataFrame:
    """Build a quote history with each (exchange, symbol)'s closes on consecutive weekdays."""
    rows = [
        quote(day, close, symbol, se)
        for (se, symbol), series in closes.items()
        for day, close in zip(weekdays(date(2023, 1, 2), len(series)), series)
    ]
    return make_df(spark, HISTORY, rows)


def file_log_row(seq_no: int, day: date, flag: str | None, se="X", **columns) -> dict:
    return {
        "seq_no": seq_no,
        "data_package_id": "DP001",
        "file_extraction_id": f"{day:%Y%m%d}-00:00:00{se}",
        "file_extraction_date": day,
        "file_processed_flag": flag,
        **columns,
    }


def run_log_row(seq_no: int, day: date, flag: str | None, **columns) -> dict:
    return {
        "seq_no": seq_no,
        "data_package_id": "DP003",
        "db_extraction_id": f"{day:%Y%m%d}STOCKALERT",
        "db_processed_flag": flag,
        **columns,
    }


def xml(**closes) -> str:
    quotes = "".join(
        f'<Q Symbol="{symbol}" Close="{close}"/>' for symbol, close in closes.items()
    )
    return f"<R><L>{quotes}</L></R>"


def response(day: date, fetch_ms: int, payload: str | None, se="X") -> dict:
    return {
        "se": se,
        "quote_date": f"{day:%Y%m%d}",
        "fetch_ms": fetch_ms,
        "payload": payload,
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def make_skew_session(spark: SparkSession, rows_per_task: int) -> SparkSession:
    """Create a session that mimics large-table plans: a low skew threshold, no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, rows_per_task)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def parallel_map(func: Callable, items: Iterable) -> list:
    """Map over independent cases concurrently, since tiny Spark jobs leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(func, items))
