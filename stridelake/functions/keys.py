"""Join key normalization for customers and devices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(column: str, alias: str | None = None) -> Column:
    """Lowercase an email or serial number for comparison. Whitespace is not trimmed.

    The result is named ``alias`` if given, otherwise ``column``.
    """
    return F.lower(column).alias(alias or column)
