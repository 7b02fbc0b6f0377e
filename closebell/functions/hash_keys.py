"""Content fingerprints and data vault hash keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the string's UTF-8 bytes."""
    return F.sha2(text, 256)


def pair_fingerprint(first: Column, second: Column) -> Column:
    """Hash two strings. The first is length-prefixed, so no delimiter needs to be reserved."""
    return fingerprint(
        F.concat(F.length(first).cast("string"), F.lit(":"), first, second)
    )
