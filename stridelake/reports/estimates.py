"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.keys import normalize_key
from stridelake.functions.measures import MEASUREMENTS, is_finite
from stridelake.functions.times import utc_date
from stridelake.operators.alignment import prepare_phone_readings
from stridelake.operators.bags import union_with_label
from stridelake.plans.zones import consenting_people
from stridelake.sources.lake import Table
from stridelake.sources.schemas import Source

DAILY_ACTIVITY = Table("daily_activity", "accelerometer/daily_activity")

# A HyperLogLog sketch of 2**14 bytes has a standard error of 0.8%.
_PEOPLE_SKETCH_BITS = 14

# A KLL sketch of this size has a standard rank error of about 0.01%.
_PERCENTILE_SKETCH_SIZE = 12_000

# Per-task sketches are first merged in this many groups, so that no single task reads them all.
_MERGE_GROUPS = 512


def daily_activity(phone_readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the trusted ``readings`` count and an HLL ``sketch`` of distinct people per date."""
    return (
        prepare_phone_readings(phone_readings)
        .groupBy("user_email", utc_date("timestamp_ms").alias("reading_date"))
        .count()
        .filter(F.col("reading_date").isNotNull())
        .join(consenting_people(customers), "user_email", "semi")
        .groupBy("reading_date")
        .agg(
            F.sum("count").alias("readings"),
            # Hash the emails first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("user_email"), _PEOPLE_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_active_people(daily: DataFrame) -> DataFrame:
    """Roll up ``daily_activity`` to readings and estimated people per day, per week and overall."""
    date = F.col("reading_date")
    week_start = F.date_sub(date, F.weekday(date))
    totals = [
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
    ]
    rollups = {
        "day": daily.groupBy(date.alias("period_start")).agg(*totals),
        "week": daily.groupBy(week_start.alias("period_start")).agg(*totals),
        "all": daily.agg(F.min(date).alias("period_start"), *totals).filter(
            F.col("readings") > 0
        ),
    }
    return union_with_label("grain", rollups)


def estimate_percentiles(
    aligned: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each measurement's finite values in a single pass."""

    def build_column_sketch(name: str) -> Column:
        value = F.col(name).cast("double")
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite_value).alias("value_count"),
            F.kll_sketch_agg_double(finite_value, _PERCENTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )

    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), ranks
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        aligned.withColumn("group", _merge_group())
        .groupBy("group")
        .agg(F.array(*map(build_column_sketch, MEASUREMENTS)).alias("columns"))
        .select(F.inline("columns"))
        .filter(F.col("value_count") > 0)
        .groupBy("column_name")
        .agg(F.sum("value_count").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("column_name", "percent", "value_count", "estimate")
    )


def find_heavy_hitters(
    readings: Mapping[Source, DataFrame], min_share: float = 0.001
) -> DataFrame:
    """Find accounts and devices with at least ``min_share`` of their source's readings.

    There are no false negatives, no result has less than half that share, and the count error is at
    most a quarter of it. Each task builds one frequent-items sketch, so keys are never shuffled.
    """
    # The sketch's error is below 3.5 times the number of rows divided by its size.
    sketch_size = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    keys = {
        source.name: df.select(normalize_key(source.key, "key"))
        for source, df in readings.items()
    }
    return (
        union_with_label("source", keys)
        .filter(F.col("key").isNotNull())
        .withColumn("group", _merge_group())
        .groupBy("source", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {sketch_size})").alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("source")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(
            "source",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
            "total",
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .toDF("source", "sensor_key", "readings", "total_readings")
    )


def _merge_group() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS
