"""Compute exact medians for groups of any size.

Spark's ``median`` holds a whole group in the memory of one task, which is fine for typical groups.
Large groups use a few distributed histogram passes instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.bags import union_all
from stridelake.operators.skew import lookup_join
from stridelake.sources.scratch import materialize


def with_median_and_mad(
    df: DataFrame, key: str, value_col: str, max_rows_in_memory: int = 100_000
) -> DataFrame:
    """Add each key's exact ``median`` and median absolute deviation (``spread``).

    Keys must not be null, and values and their differences must be finite. No task holds more
    than about ``max_rows_in_memory`` rows or bins of one key.
    """
    deviation = F.abs(F.col(value_col) - F.col("median"))

    def compute_in_memory(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key)
        with_median = groups_df.withColumn("median", F.median(value_col).over(window))
        return with_median.withColumn("spread", F.median(deviation).over(window))

    key_stats = df.groupBy(key).agg(
        F.count("*").alias("size"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    large_keys = materialize(key_stats.filter(F.col("size") > max_rows_in_memory))
    if large_keys.isEmpty():
        return compute_in_memory(df)

    large_df = materialize(lookup_join(df, large_keys, key, "semi"))
    bounds = large_keys.withColumns({"low": F.col("least"), "high": F.col("greatest")})
    medians = _search_median(
        large_df, key, F.col(value_col), bounds, "median", max_rows_in_memory
    )
    bounds = medians.withColumns(
        {"low": F.lit(0.0), "high": F.col("greatest") - F.col("least")}
    )
    with_mad = _search_median(
        large_df, key, deviation, bounds, "spread", max_rows_in_memory
    )
    small_df = compute_in_memory(lookup_join(df, large_keys, key, "anti"))
    return small_df.unionByName(
        lookup_join(large_df, with_mad.select(key, "median", "spread"), key)
    )


def _search_median(
    df: DataFrame,
    key: str,
    value: Column,
    bounds: DataFrame,
    output_col: str,
    num_bins: int,
) -> DataFrame:
    """Find the median of ``value`` per key, given each key's ``size``, ``low`` and ``high``.

    Each pass builds an equal-width histogram of the values within the bounds, or one bin per
    distinct value once few remain, and keeps the bins containing the two middle ranks. The search
    converges when those ranks fall in two separate bins, or in one bin with a single distinct value.
    """
    group_cols = bounds.drop("low", "high").columns
    num_below = F.col("below")
    num_inside = F.col("inside")
    size = F.col("size")
    bin_id = F.when(num_inside <= num_bins, value).otherwise(
        F.width_bucket(value, "low", "high", num_bins)
    )
    bin_bounds = F.min(value).alias("low"), F.max(value).alias("high")
    num_preceding = (
        F.sum(num_inside).over(Window.partitionBy(key).orderBy("bin")) - num_inside
    )
    converged = (F.count("*") == 2) | (F.min("low") == F.max("high"))

    results = []
    pending_df = bounds.withColumns({"below": F.lit(0), "inside": size})
    while not results or not pending_df.isEmpty():
        narrowed_df = materialize(
            lookup_join(df, pending_df, key)
            .filter(value.between(F.col("low"), F.col("high")))
            .groupBy(*group_cols, "below", bin_id.alias("bin"))
            .agg(F.count("*").alias("inside"), *bin_bounds)
            .withColumn("below", num_below + num_preceding)
            .filter((2 * num_below <= size) & (2 * (num_below + num_inside) >= size))
            .groupBy(*group_cols)
            .agg(
                F.when(converged, (F.min("high") + F.max("low")) / 2).alias(output_col),
                F.min(num_below).alias("below"),
                F.sum(num_inside).alias("inside"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
        )
        results.append(
            narrowed_df.filter(F.col(output_col).isNotNull()).select(
                *group_cols, output_col
            )
        )
        pending_df = narrowed_df.filter(F.col(output_col).isNull()).drop(output_col)
    return union_all(results)
