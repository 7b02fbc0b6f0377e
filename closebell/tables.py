"""The loader's core tables. Tables written by a single job are defined in that job's module."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import parse_date_key
from closebell.functions.log_ids import day_in_id
from closebell.functions.numbers import PRICE

LISTING = ["se", "symbol"]
EXCHANGE_DAY = ["se", "eod_date"]
QUOTE_KEY = ["se", "symbol", "eod_date"]
REQUEST_KEY = ["se", "quote_date"]
RESPONSE_KEY = ["se", "quote_date", "fetch_ms"]
PRICES = ["open", "high", "low", "close"]
VALUES = [*PRICES, "volume"]

QUOTE_KEY_TYPES = {"se": "string", "symbol": "string", "eod_date": "date"}
RESPONSE_KEY_TYPES = {"se": "string", "quote_date": "string", "fetch_ms": "bigint"}
VALUE_TYPES = {**dict.fromkeys(PRICES, PRICE), "volume": "bigint"}
QUOTE_TYPES = {**QUOTE_KEY_TYPES, **VALUE_TYPES}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and optional partition date expression.

    ``day_column`` holds the partition date, either as a date or as a string with a ``yyyyMMdd``
    prefix. Within a partition, rows are sorted by the ``clustered_by`` columns and then by date.
    """

    name: str
    types: Mapping[str, str]
    day: Callable[[], Column] | None = None
    day_column: str | None = None
    clustered_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def export_path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def within(self, ranges: Collection[tuple[date, date]]) -> Column:
        """Build a Parquet pushdown predicate that matches any of the inclusive date ranges."""
        if self.day_column is None:
            return F.lit(True)
        bounds = [(f"DATE '{start}'", f"DATE '{end}'") for start, end in ranges]
        template = "{0} >= {1} AND {0} <= {2}"
        if self.types[self.day_column] != "date":
            bounds = [
                (f"'{_date_key(start):08}'", f"'{_date_key(end) + 1:08}'")
                for start, end in ranges
            ]
            template = "{0} >= {1} AND {0} < {2}"
        return F.expr(
            " OR ".join(template.format(self.day_column, *pair) for pair in bounds)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which Spark prunes from joins and unions."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*nulls).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.types.items()
        )
        return df.selectExpr(*casts)


def _date_key(day: date) -> int:
    return int(day.isoformat().replace("-", ""))


def trading_day() -> Column:
    return F.col("eod_date")


def requested_day() -> Column:
    return parse_date_key(F.col("quote_date"))


def logged_day() -> Column:
    return day_in_id(F.col("file_extraction_id"))


EXCHANGES = TableSpec("exchanges", {"se": "string", "se_name": "string"})

HOLIDAYS = TableSpec(
    "bank_holidays", {"se_bank_holiday": "timestamp_ntz", "holiday_name": "string"}
)

# Raw quote service responses, each a snapshot of one exchange-day.
PAYLOADS = TableSpec(
    "quote_payloads",
    {**RESPONSE_KEY_TYPES, "payload": "string"},
    requested_day,
    "quote_date",
)

# The last fetch that was loaded for each exchange-day.
APPLIED_FETCHES = TableSpec(
    "applied_fetches", RESPONSE_KEY_TYPES, requested_day, "quote_date"
)

# The batch being loaded, with the key of each quote's source response.
STAGING = TableSpec(
    "staging", {**QUOTE_TYPES, **RESPONSE_KEY_TYPES, "load_date": "timestamp_ntz"}
)

# Append-only history of every batch loaded through staging.
HISTORY = TableSpec(
    "eod_quotes", {**QUOTE_TYPES, "load_date": "timestamp_ntz"}, trading_day, "eod_date"
)

# Work queue and audit trail: one row per package and id.
FILE_LOG = TableSpec(
    "src_file_log",
    {
        "seq_no": "bigint",
        "load_date": "timestamp_ntz",
        "record_source": "string",
        "system_id": "string",
        "data_package_id": "string",
        "file_id": "string",
        "file_name": "string",
        "file_path": "string",
        "file_size": "bigint",
        "file_hk": "string",
        "file_hk_prev": "string",
        "file_modified_flag": "string",
        "file_creation_date": "date",
        "file_modification_date": "timestamp_ntz",
        "file_extraction_id": "string",
        "file_extraction_date": "date",
        "file_copied_flag": "string",
        "file_copy_date": "timestamp_ntz",
        "file_read_flag": "string",
        "file_read_date": "timestamp_ntz",
        "file_processed_flag": "string",
        "file_processed_date": "timestamp_ntz",
        "bv_processed_flag": "string",
        "bv_refresh_start_date": "timestamp_ntz",
        "bv_refresh_end_date": "timestamp_ntz",
    },
    logged_day,
    "file_extraction_id",
)

# Runs of the alert package: one row per date, shared by all exchanges.
RUN_LOG = TableSpec(
    "src_db_log",
    {
        "seq_no": "bigint",
        "load_date": "timestamp_ntz",
        "record_source": "string",
        "system_id": "string",
        "version_id": "string",
        "data_package_id": "string",
        "db_extraction_id": "string",
        "db_extraction_date": "timestamp_ntz",
        "db_read_flag": "string",
        "db_read_date": "timestamp_ntz",
        "db_processed_flag": "string",
        "db_processed_date": "timestamp_ntz",
    },
)

ALERT_RULES = TableSpec(
    "alert_rules",
    {
        "rule_id": "bigint",
        "subscriber_id": "bigint",
        "se": "string",
        "symbol": "string",
        "rule_kind": "string",
        "threshold": PRICE,
        "valid_from": "date",
        "valid_to": "date",
    },
)

EXPORTED_TABLES = (
    EXCHANGES,
    HOLIDAYS,
    PAYLOADS,
    APPLIED_FETCHES,
    HISTORY,
    FILE_LOG,
    RUN_LOG,
    ALERT_RULES,
)
