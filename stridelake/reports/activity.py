"""Activity reports: exercise sessions, steps, acceleration outliers, sway and stuck sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.keys import normalize_key
from stridelake.functions.measures import (
    DISTANCE,
    MAX_BODY_ACCELERATION,
    SESSION_GAP_MS,
    STRIDE_GAP_MS,
    has_valid_distance,
    is_on_step,
    magnitude,
)
from stridelake.functions.times import utc_date
from stridelake.operators.alignment import (
    DEVICE_KEY,
    min_distance_per_timestamp,
    prepare_phone_readings,
)
from stridelake.operators.medians import with_median_and_mad
from stridelake.operators.sequences import constant_runs, with_previous
from stridelake.operators.sessions import cut_sessions
from stridelake.plans.zones import (
    consenting_people,
    curated_devices,
    trusted_customers,
    trusted_phone_readings,
)
from stridelake.sources.scratch import materialize


def sessionize_phone_readings(
    phone_readings: DataFrame, customers: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each consenting person's exercise sessions with mean and peak acceleration."""
    measurements = prepare_phone_readings(phone_readings).withColumns(
        {
            "total": magnitude(),
            "measured": magnitude().isNotNull().cast("long"),
            "peak_magnitude": magnitude(),
        }
    )
    aggregations = {"total": F.sum, "measured": F.sum, "peak_magnitude": F.max}
    sessions = cut_sessions(
        measurements, "user_email", "timestamp_ms", gap_ms, aggregations
    )
    mean = F.try_divide("total", "measured").alias("mean_magnitude")
    return sessions.join(consenting_people(customers), "user_email", "semi").select(
        "user_email", "start_ms", "end_ms", "readings", mean, "peak_magnitude"
    )


def count_daily_steps(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count steps per trusted device and date. A step is a transition from off-step to on-step."""
    min_distances = min_distance_per_timestamp(
        device_readings.filter(has_valid_distance())
    )
    return (
        with_previous(min_distances, *DEVICE_KEY, DISTANCE, STRIDE_GAP_MS)
        .groupBy("serialnumber", utc_date("sensorreadingtime").alias("reading_date"))
        .agg(
            F.count("*").alias("instants"),
            F.count_if(is_on_step() & ~is_on_step("previous")).alias("steps"),
        )
        .join(curated_devices(customers, phone_readings), "serialnumber", "semi")
    )


def find_stuck_runs(device_readings: DataFrame, min_run_length: int = 10) -> DataFrame:
    """Find runs of consecutive timestamps at which a device reports the same distance."""
    return constant_runs(
        min_distance_per_timestamp(device_readings),
        *DEVICE_KEY,
        DISTANCE,
        min_run_length
    )


def find_acceleration_outliers(
    phone_readings: DataFrame, customers: DataFrame, mad_threshold: float = 10
) -> DataFrame:
    """Find trusted readings more than ``mad_threshold`` MADs from the person's median magnitude."""
    magnitudes = materialize(
        prepare_phone_readings(trusted_phone_readings(phone_readings, customers))
        .select("user_email", "timestamp_ms", magnitude().alias("magnitude"))
        .filter(F.col("magnitude").isNotNull())
    )
    deviation = F.abs(F.col("magnitude") - F.col("median"))
    mad = F.col("spread")
    return (
        with_median_and_mad(magnitudes, "user_email", "magnitude")
        .filter((mad > 0) & (deviation > mad_threshold * mad))
        .withColumnRenamed("median", "median_magnitude")
    )


def sway_by_decade(
    phone_readings: DataFrame, customers: DataFrame, min_readings: int = 20
) -> DataFrame:
    """Compute curated customers' mean lateral sway per birth decade, weighting people equally."""
    sway = (
        prepare_phone_readings(phone_readings)
        .filter(F.col("x").between(-MAX_BODY_ACCELERATION, MAX_BODY_ACCELERATION))
        .groupBy("user_email")
        .agg(F.stddev_pop("x").alias("sway"), F.count("*").alias("readings"))
        .filter(F.col("readings") >= min_readings)
    )
    people = trusted_customers(customers).groupBy(normalize_key("email", "user_email"))
    return (
        sway.join(
            people.agg(F.min(_birth_decade()).alias("birth_decade")), "user_email"
        )
        .groupBy("birth_decade")
        .agg(F.count("*").alias("people"), F.avg("sway").alias("mean_sway"))
    )


def _birth_decade() -> Column:
    """Return the decade of a YYYY-MM-DD birthday from 1900 to 2099, or null otherwise."""
    year_prefix = F.regexp_extract(
        "birthday", r"\A((?:19|20)[0-9])[0-9]-[0-9]{2}-[0-9]{2}\z", 1
    )
    return year_prefix.try_cast("int") * 10
