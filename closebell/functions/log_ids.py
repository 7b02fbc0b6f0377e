"""Build and parse the log IDs of exchange-days and alert runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.dates import date_key, parse_date_key

# ID formats: yyyyMMdd-00:00:00<exchange> in the file log, yyyyMMddSTOCKALERT in the run log.
MIDNIGHT = "-00:00:00"
ALERT_SYSTEM = "STOCKALERT"
DATE_KEY_LENGTH = 8
EXCHANGE_POSITION = DATE_KEY_LENGTH + len(MIDNIGHT) + 1


def file_extraction_id(day_key: Column, exchange: Column) -> Column:
    """Build the file log ID of an exchange-day from a ``yyyyMMdd`` date key and an exchange."""
    return F.concat(day_key, F.lit(MIDNIGHT), exchange)


def db_extraction_id(day: Column) -> Column:
    """Build the run log ID of the alert run for a date."""
    return F.concat(date_key(day), F.lit(ALERT_SYSTEM))


def exchange_in_id(log_id: Column) -> Column:
    """Extract the exchange suffix of a file log ID, or an empty string if the ID is too short."""
    return F.substr(log_id, F.lit(EXCHANGE_POSITION))


def date_key_in_id(log_id: Column) -> Column:
    return log_id.substr(1, DATE_KEY_LENGTH)


def day_in_id(log_id: Column) -> Column:
    """Parse the date prefix of a file log or run log ID, returning null if it is invalid."""
    return parse_date_key(date_key_in_id(log_id))
