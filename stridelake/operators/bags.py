"""Combine and compare DataFrames as bags (multisets) of rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stridelake.operators.matching import keep_sharing


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each DataFrame's key in ``dfs``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in ``existing_df`` on ``columns``."""
    conditions = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in columns
    ]
    # Spark cannot split a skewed right side of an anti join, so deduplicate it before the shuffle.
    return df.alias("new").join(
        existing_df.select(*columns).distinct().alias("stored"), conditions, "anti"
    )


def new_distinct_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute ``df.subtract(existing_df)`` in a single shuffle, with map-side deduplication."""
    tables = {False: df, True: existing_df.select(*df.columns)}
    flagged_df = union_all(
        table.withColumn("_stored", F.lit(flag)) for flag, table in tables.items()
    )
    distinct_df = flagged_df.groupBy(*df.columns).agg(
        F.bool_or("_stored").alias("_stored")
    )
    return distinct_df.filter(~F.col("_stored")).drop("_stored")


def count_differences(
    actual: DataFrame, expected: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Return one row with the ``missing_rows`` and ``surplus_rows`` counts, including duplicates.

    If ``partition_cols`` are given, partitions are first compared by row count and hash sum, as in
    ``same_rows``, and only the rows of partitions that differ are shuffled.
    """
    tables = {1: actual, -1: expected}
    signed_df = union_all(
        table.withColumn("_sign", F.lit(sign)) for sign, table in tables.items()
    )
    count_diff = F.sum("_sign")
    if partition_cols:
        partition_id = F.xxhash64(*partition_cols)
        hash_diff = F.sum(F.col("_sign") * _row_hash(expected.columns))
        differs = ((count_diff != 0) | (hash_diff != 0)).alias("differs")
        changed_df = (
            signed_df.groupBy(partition_id.alias("part")).agg(differs).filter("differs")
        )
        signed_df = keep_sharing(signed_df, partition_id, changed_df, F.col("part"))
    row_diffs = signed_df.groupBy(*expected.columns).agg(
        F.greatest(-count_diff, F.lit(0)).alias("_missing"),
        F.greatest(count_diff, F.lit(0)).alias("_surplus"),
    )
    totals = F.sum("_missing").alias("missing_rows"), F.sum("_surplus").alias(
        "surplus_rows"
    )
    return row_diffs.agg(*totals).fillna(0)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same columns and rows, including duplicate counts.

    To avoid shuffling the rows, this compares row counts and the exact sum of 64-bit row hashes,
    which misses a difference about once in 10**19 cases.
    """
    return left.dtypes == right.dtypes and fingerprint(left) == fingerprint(right)


def fingerprint(df: DataFrame) -> Row:
    """Return the row count and the sum of row hashes. The sum is null for an empty DataFrame."""
    return df.agg(F.count("*"), F.sum(_row_hash(df.columns))).first()


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include null flags to capture their positions.
    return F.xxhash64(*map(F.isnull, columns), *columns).cast("decimal(28)")
