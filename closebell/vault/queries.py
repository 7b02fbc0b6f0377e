"""Run vault loads from a data directory into a temporary store and return the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import timestamp_ntz_literal
from closebell.settings import EXPORT_TIME
from closebell.sources.store import Store, read_table
from closebell.tables import HISTORY, LISTING, PAYLOADS
from closebell.vault import business

# The history is migrated in two runs: an initial load up to this time, then an incremental one.
CUTOVER = datetime(2023, 7, 1)


def business_vault_refresh(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Consolidate each security's daily quotes across exchanges for newly completed dates.

    One row per symbol and refreshed date, with total volume, overall high and low, and the open and
    close from the highest-volume exchange.
    """
    store = Store.scratch(spark, data_dir)
    business.business_vault_refresh(store, now)
    return store[business.CONSOLIDATED_QUOTES].read()


def _split_at_cutover(
    spark: SparkSession, data_dir: str, cutover: datetime
) -> list[DataFrame]:
    history_df = read_table(spark, data_dir, HISTORY)
    is_initial = F.col("load_date") < timestamp_ntz_literal(cutover)
    return [history_df.filter(is_initial), history_df.filter(~is_initial)]
