"""Incremental updates to the zone tables from streams of readings.

The results match the batch jobs as long as the customer records do not change. Readings that
arrive before the customer consents are dropped; ``backfill_late_consent`` recovers them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import HOUR_MS, SECOND_MS, time_bucket, utc_date
from stridelake.operators.alignment import (
    ALIGNED_SCHEMA,
    prepare_device_readings,
    prepare_phone_readings,
)
from stridelake.operators.bags import new_distinct_rows, union_all
from stridelake.operators.matching import distinct_keys, keep_sharing
from stridelake.operators.partitions import Touched
from stridelake.operators.skew import lookup_join
from stridelake.operators.stretches import by_stretch
from stridelake.plans import zones
from stridelake.sources.lake import Lake, Table
from stridelake.sources.schemas import (
    ACCELEROMETER,
    CUSTOMER,
    SENSORS,
    STEP_TRAINER,
    Source,
)
from stridelake.sources.scratch import materialize
from stridelake.streaming.batches import MicroBatch, run_stream

# Join state: the readings seen so far from both sensors. Each row populates one sensor's columns
# and records its batch ID and number of occurrences in that batch.
SEEN_READINGS = Table(
    "seen_readings", "step_trainer/seen_readings", partition_by=("reading_date",)
)


def follow_phone_readings(
    lake: Lake, phone_stream: DataFrame, customers: DataFrame
) -> None:
    """Append the new readings of consenting customers to ``accelerometer_trusted``."""
    table = zones.ACCELEROMETER_TRUSTED

    def process_batch(batch: MicroBatch) -> None:
        batch.append(table, zones.trusted_phone_readings(batch.rows, customers))

    run_stream(
        lake, table.name, phone_stream, {table: ACCELEROMETER.schema}, process_batch
    )


def follow_curated_customers(
    lake: Lake, phone_stream: DataFrame, customers: DataFrame
) -> None:
    """Add records with consent to ``customer_curated`` on the customer's first reading."""
    table = zones.CUSTOMER_CURATED

    def process_batch(batch: MicroBatch) -> None:
        active_customers = zones.curated_customers(customers, batch.rows)
        batch.append(
            table, new_distinct_rows(active_customers, batch.lake.read(table.name))
        )

    stream = phone_stream.select("user_email", "timestamp_ms")
    run_stream(lake, table.name, stream, {table: CUSTOMER.schema}, process_batch)


def follow_device_readings(
    lake: Lake, device_stream: DataFrame, curated: DataFrame
) -> None:
    """Append the new readings of curated customers' devices to ``step_trainer_trusted``."""
    table = zones.STEP_TRAINER_TRUSTED

    def process_batch(batch: MicroBatch) -> None:
        batch.append(table, zones.trusted_device_readings(batch.rows, curated))

    run_stream(
        lake, table.name, device_stream, {table: STEP_TRAINER.schema}, process_batch
    )


def follow_training_rows(
    lake: Lake, device_stream: DataFrame, phone_stream: DataFrame, customers: DataFrame
) -> None:
    """Append to ``machine_learning_curated`` each pair of readings when its second half arrives.

    Consenting people's readings wait in ``seen_readings``, of which a batch scans only its own
    dates and joins only its own seconds. They stay after they have met a partner, since a repeat
    may still follow.
    """
    table = zones.MACHINE_LEARNING_CURATED
    second_bucket = F.coalesce(
        *(time_bucket(sensor.time, SECOND_MS) for sensor in SENSORS)
    )

    def join_readings(device_side: DataFrame, phone_side: DataFrame) -> DataFrame:
        device = _select_sensor_readings(STEP_TRAINER, device_side)
        phone = _select_sensor_readings(ACCELEROMETER, phone_side)
        return zones.training_rows(device, phone, customers)

    def process_batch(batch: MicroBatch) -> None:
        reading_counts = _count_duplicates(_filter_by_consent(batch.rows, customers))
        batch_no = F.lit(batch.number).cast("long").alias("batch_no")
        incoming = materialize(reading_counts.select("*", batch_no))
        joined = join_readings(incoming, incoming)
        if batch.number:
            existing = batch.stored(
                SEEN_READINGS, Touched.by(incoming, F.col("reading_date"))
            )
            prior_readings = existing.filter(F.col("batch_no") < batch.number)
            # Deduplicate, since a replayed batch may have appended the same rows twice.
            candidates = materialize(
                keep_sharing(
                    prior_readings, second_bucket, incoming, second_bucket
                ).distinct()
            )
            joined = union_all(
                [
                    joined,
                    join_readings(incoming, candidates),
                    join_readings(candidates, incoming),
                ]
            )
        batch.append(table, joined)
        batch.lake.append(SEEN_READINGS, incoming)

    readings = union_all(
        [prepare_device_readings(device_stream), prepare_phone_readings(phone_stream)]
    )
    stream = readings.withColumn(
        "reading_date", F.coalesce(*(utc_date(s.time) for s in SENSORS))
    )
    table_schemas = {
        table: ALIGNED_SCHEMA,
        SEEN_READINGS: f"{ALIGNED_SCHEMA}, copies bigint, batch_no bigint, reading_date date",
    }
    run_stream(lake, table.name, stream, table_schemas, process_batch)


def _filter_by_consent(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep readings whose email or serial number matches a customer record with consent."""
    trusted = zones.trusted_customers(customers)
    sender_key = F.struct("user_email", "serialnumber")
    trusted_keys = union_all(
        [zones.consenting_people(customers), distinct_keys(trusted, "serialnumber")]
    )
    trusted_senders = trusted_keys.select(sender_key.alias("sender"))
    filtered = lookup_join(
        readings.withColumn("sender", sender_key), trusted_senders, "sender", "semi"
    )
    return filtered.drop("sender")


def _count_duplicates(readings: DataFrame) -> DataFrame:
    """Count ``copies`` of each distinct reading, clustering by sender and hour for compression."""

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    with_hour = readings.withColumn(
        "_hour", F.coalesce(*(time_bucket(s.time, HOUR_MS) for s in SENSORS))
    )
    return by_stretch(
        with_hour, [*(s.key for s in SENSORS), "_hour"], count_copies
    ).drop("_hour")


def _select_sensor_readings(sensor: Source, readings: DataFrame) -> DataFrame:
    sensor_readings = readings.filter(F.col(sensor.key).isNotNull())
    exploded = sensor_readings.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded.select(*sensor.columns)
