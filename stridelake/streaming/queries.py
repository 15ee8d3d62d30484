"""Entry points that run each incremental job on an export folder, writing to a new scratch lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from stridelake.operators.matching import semi_join_by_key
from stridelake.plans.zones import (
    ACCELEROMETER_TRUSTED,
    CUSTOMER_CURATED,
    MACHINE_LEARNING_CURATED,
    STEP_TRAINER_TRUSTED,
    curated_devices,
)
from stridelake.sources.export import Export
from stridelake.sources.lake import Lake, Table
from stridelake.sources.records import read_records
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, SOURCES, STEP_TRAINER
from stridelake.sources.scratch import materialize
from stridelake.streaming import ingest, monitors, scores, zones

log = logging.getLogger(__name__)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines into typed landing tables and return the per-file ledger."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.ingest_lines(
        lake, {source: export.lines_stream(source) for source in SOURCES}
    )
    return ingest.read_ledger(lake)


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate device readings, regardless of how often or how late they are resent."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest.drop_resent_readings(lake, export.landing_stream(STEP_TRAINER))
    return _read_without_layout_columns(lake, ingest.DISTINCT_READINGS)


def stream_accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep accelerometer_trusted up to date from the stream of phone readings."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    zones.follow_phone_readings(
        lake, export.landing_stream(ACCELEROMETER), export.customers
    )
    return _read_without_layout_columns(lake, ACCELEROMETER_TRUSTED)


def stream_customer_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each consenting customer to customer_curated when their first reading arrives."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    zones.follow_curated_customers(
        lake, export.landing_stream(ACCELEROMETER), export.customers
    )
    return _read_without_layout_columns(lake, CUSTOMER_CURATED)


def stream_step_trainer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep step_trainer_trusted up to date from the stream of device readings."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    curated = materialize(curated_devices(export.customers, export.phone_readings))
    zones.follow_device_readings(lake, export.landing_stream(STEP_TRAINER), curated)
    return _read_without_layout_columns(lake, STEP_TRAINER_TRUSTED)


def stream_machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table by joining both sensor streams, regardless of arrival order."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    streams = export.landing_stream(STEP_TRAINER), export.landing_stream(ACCELEROMETER)
    zones.follow_training_rows(lake, *streams, export.customers)
    return _read_without_layout_columns(lake, MACHINE_LEARNING_CURATED)


def stream_hourly_consent_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly counts of all phone readings and of those that pass the consent filter."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    monitors.monitor_hourly_consent(
        lake, export.landing_stream(ACCELEROMETER), export.customers
    )
    return _read_without_layout_columns(lake, monitors.HOURLY_CONSENT)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each device's usage sessions from its stream of readings."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    monitors.monitor_device_sessions(lake, export.landing_stream(STEP_TRAINER))
    return _read_without_layout_columns(lake, monitors.DEVICE_SESSIONS)


def stream_consent_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each person's current research consent from the raw customer lines."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    monitors.monitor_consent(
        lake, read_records(export.lines_stream(CUSTOMER), CUSTOMER)
    )
    return monitors.get_current_consent(lake)


def _read_without_layout_columns(lake: Lake, table: Table) -> DataFrame:
    """Read a table and drop its partition columns."""
    return lake.read(table.name).drop(*table.partition_by)
