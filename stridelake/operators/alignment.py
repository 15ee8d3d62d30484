"""Align each device reading with the phone readings of the device's owners.

The customers table is a many-to-many mapping of users to devices. Joining device readings to it
first would fan out every reading of a shared default serial number to all its owners. Instead, each
*phone* reading is tagged with its user's few devices, then joined to the device readings on serial
number and a time bucket of a few seconds. This join key distributes even the busiest device across
all partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.keys import normalize_key
from stridelake.functions.measures import AXES, DISTANCE
from stridelake.functions.times import (
    HOUR_MS,
    SECOND_MS,
    truncate_time,
    time_bucket,
    buckets_in_range,
)
from stridelake.operators.skew import lookup_join, reusable
from stridelake.operators.stretches import by_stretch
from stridelake.sources.scratch import materialize

PHONE_KEY = ["user_email", "timestamp_ms"]
DEVICE_KEY = ["serialnumber", "sensorreadingtime"]
ALIGNED_COLUMNS = [*PHONE_KEY, *AXES, *DEVICE_KEY, DISTANCE]
ALIGNED_SCHEMA = (
    "user_email string, timestamp_ms bigint, x double, y double, z double,"
    " serialnumber string, sensorreadingtime bigint, distancefromobject int"
)

# For accounts with up to this many devices, phone readings are replicated once per device.
SMALL_ACCOUNT_MAX_DEVICES = 8

# Bucket width: wide enough for a dozen samples, narrow enough to keep the largest set small.
_PACK_MS = 5 * SECOND_MS

# With this many cells per block, one phone timestamp in sixteen is replicated to a second block.
_CELLS_PER_BLOCK = 32


def device_links(customers: DataFrame) -> DataFrame:
    """Count the customer ``records`` per normalized ``user_email`` and ``serialnumber``."""
    pairs = customers.select(
        normalize_key("email", "user_email"), normalize_key("serialnumber")
    ).dropna()
    return pairs.groupBy("user_email", "serialnumber").agg(
        F.count("*").alias("records")
    )


def prepare_phone_readings(readings: DataFrame) -> DataFrame:
    """Drop phone readings with a null email or timestamp, and normalize the email."""
    has_key = F.col("user_email").isNotNull() & F.col("timestamp_ms").isNotNull()
    return readings.filter(has_key).select(
        normalize_key("user_email"), "timestamp_ms", *AXES
    )


def prepare_device_readings(readings: DataFrame) -> DataFrame:
    """Drop device readings with a null serial number or time, and normalize the serial number."""
    has_key = F.col("serialnumber").isNotNull() & F.col("sensorreadingtime").isNotNull()
    return readings.filter(has_key).select(
        "sensorreadingtime", normalize_key("serialnumber"), DISTANCE
    )


def min_distance_per_timestamp(readings: DataFrame) -> DataFrame:
    """Return the minimum distance for each device and timestamp.

    The result is partitioned by device and ``_hour``, so a window over those needs no shuffle.
    """

    def aggregate_min_distance(df: DataFrame) -> DataFrame:
        return df.groupBy(*DEVICE_KEY, "_hour").agg(F.min(DISTANCE).alias(DISTANCE))

    valid_df = prepare_device_readings(readings).filter(F.col(DISTANCE).isNotNull())
    hourly_df = valid_df.withColumn("_hour", time_bucket("sensorreadingtime", HOUR_MS))
    return by_stretch(hourly_df, ["serialnumber", "_hour"], aggregate_min_distance)


def pack_times(
    readings: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Collect the distinct timestamps per normalized key and time bucket into ``output_col``.

    ``time_col`` is truncated to a bucket of a few seconds, so packed rows can be tagged and joined
    like readings at a fraction of the cost. Each set has at most one element per millisecond,
    regardless of duplicates in the input.
    """
    buckets = readings.groupBy(
        normalize_key(key), truncate_time(time_col, _PACK_MS).alias(time_col)
    )
    return buckets.agg(F.collect_set(time_col).alias(output_col))


def tag_with_devices(
    phone_df: DataFrame, device_df: DataFrame, links: DataFrame, tolerance_ms: int = 0
) -> DataFrame:
    """Join phone rows to their user's device links, at least where the device has a nearby reading.

    Accounts with many devices, such as showrooms, must not fan out their readings to every device.
    Their links are joined from the device side and match only at times when the device reports.
    """
    links = reusable(links)
    device_counts = links.groupBy("user_email").agg(F.count("*").alias("_devices"))
    large_accounts = device_counts.filter(F.col("_devices") > SMALL_ACCOUNT_MAX_DEVICES)
    if large_accounts.isEmpty():
        return lookup_join(phone_df, links, "user_email")

    large_accounts = materialize(large_accounts)
    device_side_links = materialize(_select_device_side_links(links, large_accounts))
    phone_side_links = links.join(
        device_side_links, ["user_email", "serialnumber"], "anti"
    )

    width_ms = max(2 * tolerance_ms, 1)
    nearby_cells = buckets_in_range(
        "sensorreadingtime", width_ms, tolerance_ms, tolerance_ms
    )
    device_cells = device_df.select(
        "serialnumber", F.explode(nearby_cells).alias("_cell")
    )
    active_links = lookup_join(
        device_cells, device_side_links, "serialnumber"
    ).distinct()
    large_tagged_df = (
        lookup_join(phone_df, large_accounts, "user_email", "semi")
        .withColumn("_cell", time_bucket("timestamp_ms", width_ms))
        .join(active_links, ["user_email", "_cell"])
    )
    return lookup_join(phone_df, phone_side_links, "user_email").unionByName(
        large_tagged_df.drop("_cell")
    )


def join_on_timestamp(tagged_phone_df: DataFrame, device_df: DataFrame) -> DataFrame:
    """Join tagged phone rows to device rows on serial number and exact timestamp."""
    return _join_by_time_bucket(tagged_phone_df, device_df).drop("_span")


def count_lags(
    tagged_phone_df: DataFrame, device_df: DataFrame, max_lag_ms: int
) -> DataFrame:
    """Count the ``pairs`` of distinct device and phone timestamps per device and ``lag_ms``.

    Lag is device time minus phone time, up to ``max_lag_ms`` in either direction. The row with a
    null lag counts the device's distinct timestamps. Timestamps from both sensors are collected
    into sets per time block, with at most one element per millisecond in range. They are paired
    per cell (a subdivision of a block), and cells are narrow enough that two thirds of the
    candidate pairs are in range. All but the busiest devices are aggregated in one task each, which
    avoids shuffling their many lags.
    """
    width_ms = max(max_lag_ms, 1)
    block_ms = _CELLS_PER_BLOCK * width_ms
    timestamps = _assign_cell(device_df.select(*DEVICE_KEY), block_ms).unionByName(
        _explode_nearby_cells(
            tagged_phone_df.select("serialnumber", "timestamp_ms"), block_ms, max_lag_ms
        ),
        allowMissingColumns=True,
    )

    def to_block_offset(time_col: str) -> Column:
        return (time_bucket(time_col, block_ms) - F.col("_cell")) * block_ms + F.pmod(
            time_col, F.lit(block_ms)
        )

    def filter_to_cell(times_col: str, margin_ms: int) -> Column:
        lower = F.col("start_ms") - margin_ms
        upper = F.col("start_ms") + (width_ms - 1 + margin_ms)
        return F.filter(times_col, lambda time: time.between(lower, upper))

    def count_pairs(blocks: DataFrame) -> DataFrame:
        starts = F.array_distinct(
            F.transform("device_times", lambda time: time - time % width_ms)
        )
        cells = blocks.withColumn("start_ms", F.explode(starts)).select(
            "serialnumber",
            filter_to_cell("device_times", 0).alias("device_times"),
            F.array_append(
                filter_to_cell("phone_times", max_lag_ms), F.lit(None)
            ).alias("phone_times"),
        )
        lag = F.col("device_ms") - F.col("phone_ms")
        # Both arrays are non-empty. A plain explode would re-evaluate them for its emptiness check.
        return (
            cells.withColumn("device_ms", F.explode_outer("device_times"))
            .withColumn("phone_ms", F.explode_outer("phone_times"))
            .filter(lag.isNull() | (F.abs(lag) <= max_lag_ms))
            .groupBy("serialnumber", lag.alias("lag_ms"))
            .agg(F.count("*").alias("pairs"))
        )

    packed_df = timestamps.groupBy("serialnumber", "_cell").agg(
        F.collect_set(to_block_offset("sensorreadingtime")).alias("device_times"),
        F.collect_set(to_block_offset("timestamp_ms")).alias("phone_times"),
    )
    reading_count = F.size("device_times")
    active_blocks = materialize(packed_df.filter(reading_count > 0).drop("_cell"))
    return by_stretch(active_blocks, ["serialnumber"], count_pairs, reading_count)


def align_readings(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each device reading to its owners' phone readings from the same millisecond.

    Nothing is deduplicated: duplicate readings multiply the output, as do customer rows with the
    same email and serial number. The latter are carried as a count and exploded in the last step.
    """
    phone_df = prepare_phone_readings(phone_readings)
    device_df = prepare_device_readings(device_readings)
    pairs = join_on_timestamp(
        tag_with_devices(phone_df, device_df, device_links(customers)), device_df
    )
    replicated_df = pairs.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "records"))
    )
    return replicated_df.select(*ALIGNED_COLUMNS)


def align_distinct_readings(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the distinct rows of ``align_readings``.

    Device readings are deduplicated before the join so that duplicates cannot multiply. Phone
    readings are deduplicated afterwards, reusing the join's partitioning to avoid a shuffle.
    """
    phone_df = prepare_phone_readings(phone_readings)
    device_df = prepare_device_readings(device_readings)
    tagged_df = tag_with_devices(
        phone_df, device_df, device_links(customers).drop("records")
    )
    pairs = _join_by_time_bucket(
        tagged_df, _deduplicate_device_readings(device_df).drop("_pack")
    )
    return pairs.distinct().select(*ALIGNED_COLUMNS)


def align_one_per_instant(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row of ``align_readings`` per user, timestamp and device.

    Keeps the first row ordered by x, y, z and distance, nulls last, so the result does not depend
    on input order or duplicates.
    """
    phone_df = prepare_phone_readings(phone_readings)
    device_df = prepare_device_readings(device_readings)
    tagged_df = tag_with_devices(
        phone_df, device_df, device_links(customers).drop("records")
    )
    by_timestamp = _deduplicate_device_readings(device_df).groupBy("_pack", *DEVICE_KEY)
    pairs = _join_by_time_bucket(
        tagged_df, by_timestamp.agg(F.min(DISTANCE).alias(DISTANCE))
    )
    return _deduplicate_by_timestamp(pairs, "_span", *DEVICE_KEY, DISTANCE).select(
        *ALIGNED_COLUMNS
    )


def align_nearest(
    device_readings: DataFrame,
    phone_readings: DataFrame,
    customers: DataFrame,
    tolerance_ms: int = 100,
) -> DataFrame:
    """Join each distinct device reading to each owner's nearest phone reading within a tolerance.

    Ties are broken by the earlier timestamp, then by ascending x, y and z, nulls last. ``lag_ms``
    is device time minus phone time. The range join runs as an equi-join on time buckets (cells).
    """
    phone_df = prepare_phone_readings(phone_readings)
    device_df = prepare_device_readings(device_readings)
    links = device_links(customers)
    width_ms = _cell_width(tolerance_ms)
    tagged_df = tag_with_devices(
        _deduplicate_by_timestamp(phone_df), device_df, links, tolerance_ms
    )
    pairs = (
        _assign_cell(device_df.distinct(), width_ms)
        .join(
            _explode_nearby_cells(tagged_df, width_ms, tolerance_ms),
            ["serialnumber", "_cell"],
        )
        .withColumn("lag_ms", F.col("sensorreadingtime") - F.col("timestamp_ms"))
        .filter(F.abs("lag_ms") <= tolerance_ms)
    )
    # Rank lags in the order 0, 1, -1, 2, -2, ...; a positive lag is the earlier phone reading.
    rank = 2 * F.abs("lag_ms") - (F.col("lag_ms") > 0).cast("long")
    nearest_aggs = [
        F.min_by(name, rank).alias(name) for name in ("timestamp_ms", *AXES, "lag_ms")
    ]
    # Include the cell in the grouping key to reuse the join's partitioning and avoid a shuffle.
    nearest_df = pairs.groupBy("_cell", *DEVICE_KEY, DISTANCE, "user_email").agg(
        *nearest_aggs
    )
    return nearest_df.select(*ALIGNED_COLUMNS, "lag_ms")


def _select_device_side_links(links: DataFrame, large_accounts: DataFrame) -> DataFrame:
    """Return the links whose account has more devices than their device has large accounts.

    Joining each link from its lower-degree side bounds the fan-out of any reading by about the
    square root of the number of links.
    """
    large_account_links = lookup_join(links, large_accounts, "user_email")
    counts = large_account_links.groupBy("serialnumber").agg(
        F.count("*").alias("_accounts")
    )
    with_counts = lookup_join(large_account_links, counts, "serialnumber")
    return with_counts.filter(F.col("_devices") > F.col("_accounts")).select(
        *links.columns
    )


def _join_by_time_bucket(tagged_phone_df: DataFrame, device_df: DataFrame) -> DataFrame:
    """Join on exact timestamp, partitioned by ``serialnumber`` and a ``_span`` of a few seconds.

    Shuffling by time bucket keeps consecutive readings adjacent, so their email and serial number
    compress very well. Shuffling by the exact timestamp would scatter them.
    """
    phone_df = tagged_phone_df.withColumn(
        "_span", truncate_time("timestamp_ms", _PACK_MS)
    )
    device_df = device_df.withColumn(
        "_span", truncate_time("sensorreadingtime", _PACK_MS)
    )
    # Use between() because an equality predicate would become part of the shuffle key.
    device_time = F.col("sensorreadingtime")
    timestamps_match = F.col("timestamp_ms").between(device_time, device_time)
    return phone_df.join(device_df, ["serialnumber", "_span"]).filter(timestamps_match)


def _deduplicate_device_readings(device_df: DataFrame) -> DataFrame:
    """Deduplicate device readings, shuffling one set per device and ``_pack`` time bucket."""
    buckets = device_df.groupBy(
        "serialnumber", time_bucket("sensorreadingtime", _PACK_MS).alias("_pack")
    )
    packed_df = buckets.agg(
        F.collect_set(F.struct("sensorreadingtime", DISTANCE)).alias("readings")
    )
    return packed_df.select("serialnumber", "_pack", F.inline("readings"))


def _deduplicate_by_timestamp(phone_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the first reading per user, timestamp and ``extra_keys``, ordered by x, y and z.

    Numbers sort first, then NaN, then null.
    """
    sort_cols = [
        col
        for axis in AXES
        for col in (F.isnull(axis).alias(f"no_{axis}"), F.col(axis))
    ]
    keys = [*PHONE_KEY, *extra_keys]
    deduplicated_df = phone_df.groupBy(*keys).agg(
        F.min(F.struct(*sort_cols)).alias("reading")
    )
    return deduplicated_df.select(*keys, *(f"reading.{axis}" for axis in AXES))


def _cell_width(tolerance_ms: int) -> int:
    """Return eight times the tolerance, which replicates a quarter of phone rows to a second cell."""
    return max(8 * tolerance_ms, 1)


def _assign_cell(device_df: DataFrame, width_ms: int) -> DataFrame:
    return device_df.withColumn("_cell", time_bucket("sensorreadingtime", width_ms))


def _explode_nearby_cells(
    phone_df: DataFrame, width_ms: int, tolerance_ms: int
) -> DataFrame:
    cells = buckets_in_range("timestamp_ms", width_ms, tolerance_ms, tolerance_ms)
    return phone_df.withColumn("_cell", F.explode(cells))
