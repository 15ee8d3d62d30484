"""Match rows by email or serial number.

Join keys are lower-cased but not trimmed, and null keys never match. Returned rows keep their
original values and duplicate counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.keys import normalize_key
from stridelake.operators.skew import lookup_join
from stridelake.sources.scratch import materialize


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return the distinct normalized, non-null values of a column."""
    return (
        df.filter(F.col(column).isNotNull())
        .select(normalize_key(column, alias))
        .distinct()
    )


def semi_join_by_key(
    df: DataFrame, key: str, other_df: DataFrame, other_key: str
) -> DataFrame:
    """Return the rows whose ``key`` matches ``other_key`` in at least one row of ``other_df``."""
    return join_by_key(df, key, distinct_keys(other_df, other_key), other_key, "semi")


def anti_join_by_key(
    df: DataFrame, key: str, other_df: DataFrame, other_key: str
) -> DataFrame:
    """Return the rows that ``semi_join_by_key`` excludes, including those with a null key."""
    return join_by_key(df, key, distinct_keys(other_df, other_key), other_key, "anti")


def keep_sharing(
    df: DataFrame, key_expr: Column, other_df: DataFrame, other_key_expr: Column
) -> DataFrame:
    """Semi-join ``df`` to ``other_df`` on computed key expressions.

    The distinct keys of ``other_df`` are materialized first so that their size is known. A small
    key set can then be broadcast to filter a large table during its scan, without a shuffle.
    """
    keys_df = materialize(other_df.select(other_key_expr.alias("_value")).distinct())
    return lookup_join(
        df.withColumn("_value", key_expr), keys_df, "_value", "semi"
    ).drop("_value")


def join_by_key(
    df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table whose key is already normalized, adding its non-key columns."""
    keyed_df = df.select("*", normalize_key(key, "_key"))
    lookup = lookup.withColumnRenamed(lookup_key, "_key")
    return lookup_join(keyed_df, lookup, "_key", how).drop("_key")
