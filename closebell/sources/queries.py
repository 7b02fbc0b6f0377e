"""Queries that round-trip a data directory through the landing directory or a database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.hash_keys import fingerprint
from closebell.payloads.parsing import (
    get_latest_responses,
    quote_project,
    valid_responses,
)
from closebell.sources import landing
from closebell.sources.scratch import scratch_path
from closebell.sources.store import read_table
from closebell.tables import PAYLOADS, RESPONSE_KEY


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip responses through a landing directory to show that payload bytes are preserved.

    Returns one row per response with a non-empty payload, with the size and SHA-256 of its file.
    """
    landing_dir = scratch_path(spark)
    payload = F.col("payload")
    landing.land_payloads(
        read_table(spark, data_dir, PAYLOADS).filter(payload != ""), landing_dir
    )
    return landing.payload_scan(spark, landing_dir).select(
        *RESPONSE_KEY,
        F.octet_length(payload).cast("bigint").alias("file_size"),
        fingerprint(payload).alias("payload_sha256"),
    )
