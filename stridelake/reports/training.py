"""Reports on sensor alignment and training table statistics.

The alignment reports count the rows per timestamp on each side of the join and multiply the
counts, so they never materialize the training rows that they describe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.keys import normalize_key
from stridelake.functions.measures import DISTANCE, MEASUREMENTS, is_usable_example
from stridelake.functions.statistics import correlation
from stridelake.operators.alignment import (
    DEVICE_KEY,
    PHONE_KEY,
    device_links,
    tag_with_devices,
    prepare_device_readings,
    prepare_phone_readings,
)
from stridelake.operators.skew import lookup_join
from stridelake.plans.zones import curated_devices, trusted_customers
from stridelake.sources.scratch import materialize


def find_ambiguous_timestamps(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find device timestamps that the training table attributes to more than one person."""
    links = device_links(trusted_customers(customers).distinct())
    shared_devices = links.groupBy("serialnumber").count().filter(F.col("count") > 1)
    device_df = prepare_device_readings(device_readings)
    candidates = _candidate_join_keys(
        phone_readings,
        device_df,
        lookup_join(links, shared_devices, "serialnumber", "semi"),
    )
    key_stats = candidates.groupBy(*DEVICE_KEY).agg(
        F.count_distinct("user_email").alias("people"),
        F.min("user_email").alias("first_user"),
        F.max("user_email").alias("last_user"),
        F.sum("records").alias("partners"),
    )
    ambiguous_keys = materialize(key_stats.filter(F.col("people") > 1))
    grouped = device_df.join(ambiguous_keys, DEVICE_KEY).groupBy(
        *ambiguous_keys.drop("partners").columns
    )
    return grouped.agg(F.sum("partners").alias("aligned_rows"))


def coverage(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count total readings, phone-matched readings and training rows per trusted device."""
    links = device_links(trusted_customers(customers).distinct())
    candidates = _candidate_join_keys(
        phone_readings, prepare_device_readings(device_readings), links
    )
    match_counts = candidates.groupBy(*DEVICE_KEY).agg(
        F.sum("records").alias("partners")
    )
    reading_counts = device_readings.groupBy(
        normalize_key("serialnumber"), "sensorreadingtime"
    ).count()
    return (
        reading_counts.join(match_counts, DEVICE_KEY, "left")
        .fillna({"partners": 0})
        .groupBy("serialnumber")
        .agg(
            F.sum("count").alias("readings"),
            F.sum(F.col("count") * F.least("partners", F.lit(1))).alias(
                "matched_readings"
            ),
            F.sum(F.col("count") * F.col("partners")).alias("aligned_rows"),
        )
        .join(curated_devices(customers, phone_readings), "serialnumber", "semi")
        .withColumn("coverage", F.col("matched_readings") / F.col("readings"))
    )


def compute_column_statistics(aligned: DataFrame) -> DataFrame:
    """Compute each measurement's range, mean, stddev and distance correlation over usable rows."""

    def build_stats_struct(column_name: str) -> Column:
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.min(column_name).cast("double").alias("min_value"),
            F.max(column_name).cast("double").alias("max_value"),
            F.avg(column_name).alias("mean_value"),
            F.stddev_pop(column_name).alias("std_value"),
            correlation(column_name, DISTANCE).alias("distance_correlation"),
        )

    column_stats = F.array(*map(build_stats_struct, MEASUREMENTS)).alias("columns")
    return (
        aligned.filter(is_usable_example())
        .agg(column_stats)
        .select(F.inline("columns"))
    )


def _candidate_join_keys(
    phone_readings: DataFrame, device_df: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the candidate device join key for each phone reading and device link."""
    phone_keys = prepare_phone_readings(phone_readings).select(*PHONE_KEY)
    tagged = tag_with_devices(phone_keys, device_df, links)
    return tagged.withColumnRenamed("timestamp_ms", "sensorreadingtime")
