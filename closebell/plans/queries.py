"""Dry runs of the jobs on a data directory.

Each query runs the job in a scratch store seeded from that directory and returns the stored output.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closebell.control.file_log import LOG_ID, get_quote_log_rows
from closebell.control.log_rows import PENDING
from closebell.functions.prices import moved_by
from closebell.settings import EXPORT_TIME, MOVE_ALERT_PERCENT
from closebell.sources.store import Store
from closebell.tables import (
    EXCHANGES,
    FILE_LOG,
    HISTORY,
    QUOTE_TYPES,
    RUN_LOG,
    STAGING,
    TableSpec,
)
