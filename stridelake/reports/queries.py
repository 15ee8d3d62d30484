"""Report entry points that run on an export directory."""

from pyspark.sql import DataFrame, SparkSession
from stridelake.plans.zones import training_rows
from stridelake.reports import (
    activity,
    consent,
    estimates,
    identity,
    privacy,
    quality,
    training,
)
from stridelake.sources.export import Export
from stridelake.sources.lake import Lake
from stridelake.sources.schemas import CUSTOMER, SENSORS, SOURCES


def landing_consent_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty research consent values in the raw customer lines."""
    return quality.count_missing_consent(Export(spark, data_dir).lines(CUSTOMER))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and value types of the raw lines with the declared schemas."""
    return quality.detect_schema_drift(Export(spark, data_dir).lines_by_source())


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of sensor readings by source and arrival date."""
    return quality.summarize_late_deliveries(
        Export(spark, data_dir).lines_by_source(SENSORS)
    )


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in every landing column."""
    export = Export(spark, data_dir)
    tables = {source.landing_table: export.landing(source) for source in SOURCES}
    return quality.profile_columns(tables)


def repeated_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phones and devices with duplicate timestamps, and whether the values conflict."""
    return quality.find_duplicate_readings(
        Export(spark, data_dir).landing_by_source(SENSORS)
    )


def device_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's readings with a missing value, an error code or a reset clock."""
    return quality.count_device_faults(Export(spark, data_dir).device_readings)


def key_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor join keys that fail to match a customer only because of surrounding spaces."""
    export = Export(spark, data_dir)
    return quality.find_whitespace_key_mismatches(
        export.landing_by_source(SENSORS), export.customers
    )


def customers_missing_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer records without consent, and whether the person consents in another record."""
    return consent.find_missing_consent(Export(spark, data_dir).customers)


def trusted_customers_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer records that have consent but no usable phone reading."""
    export = Export(spark, data_dir)
    return consent.customers_without_readings(export.customers, export.phone_readings)


def accelerometer_since_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the phone readings taken at or after the person's consent."""
    export = Export(spark, data_dir)
    return consent.readings_since_consent(export.phone_readings, export.customers)


def accelerometer_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone readings by date and outcome: trusted, or the reason they were dropped."""
    export = Export(spark, data_dir)
    return consent.phone_reading_outcomes(export.phone_readings, export.customers)


def orphan_step_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose readings match no curated customer, and report the reason."""
    return consent.find_orphan_devices(
        *Export(spark, data_dir).readings_and_customers()
    )


def consent_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who reach each stage from registration to the training table."""
    return consent.build_consent_funnel(
        *Export(spark, data_dir).readings_and_customers()
    )


def sharing_choices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opt-ins to research, public and friend sharing by registration month."""
    return consent.count_sharing_choices(Export(spark, data_dir).customers)


def person_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's consent and stored data volume for subject access requests."""
    return privacy.build_data_inventory(
        *Export(spark, data_dir).readings_and_customers()
    )


def readings_outside_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's trusted readings from before their consent or after its withdrawal."""
    export = Export(spark, data_dir)
    return privacy.find_readings_outside_consent(
        export.phone_readings, export.customers
    )


def sql_over_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consenting person's devices and readings using SQL over aliased tables."""
    export = Export(spark, data_dir)
    return identity.devices_per_person(export.customers, export.device_readings)


def conflicting_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with conflicting customer records."""
    return identity.find_conflicting_records(Export(spark, data_dir).customers)


def shared_serial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared devices, and flag those that are trusted although one owner never consented."""
    return identity.find_shared_devices(
        *Export(spark, data_dir).readings_and_customers()
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people who are linked through shared devices, directly or transitively."""
    return identity.find_linked_groups(Export(spark, data_dir).customers)


def unregistered_device_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an owner for each unregistered device based on timestamps shared with a phone."""
    return identity.suggest_owners(*Export(spark, data_dir).readings_and_customers())


def ml_ambiguous_step_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device timestamps that the training table attributes to more than one person."""
    return training.find_ambiguous_timestamps(
        *Export(spark, data_dir).readings_and_customers()
    )


def alignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of aligned readings and the join fan-out for each trusted device."""
    return training.coverage(*Export(spark, data_dir).readings_and_customers())


def ml_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training table's measurements and their correlation with distance."""
    aligned = training_rows(*Export(spark, data_dir).readings_and_customers())
    return training.compute_column_statistics(aligned)


def exercise_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each consenting person's phone readings into exercise sessions."""
    export = Export(spark, data_dir)
    return activity.sessionize_phone_readings(export.phone_readings, export.customers)


def daily_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps per trusted device and date from the distance signal."""
    return activity.count_daily_steps(*Export(spark, data_dir).readings_and_customers())


def stuck_distance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a device reports the same distance."""
    return activity.find_stuck_runs(Export(spark, data_dir).device_readings)


def motion_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag acceleration outliers in each person's trusted phone readings."""
    export = Export(spark, data_dir)
    return activity.find_acceleration_outliers(export.phone_readings, export.customers)


def sway_by_birth_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lateral sway across the birth decades of curated customers."""
    export = Export(spark, data_dir)
    return activity.sway_by_decade(export.phone_readings, export.customers)


def approx_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries and use them to estimate daily, weekly and total active users."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    daily_summaries = estimates.daily_activity(export.phone_readings, export.customers)
    lake.publish(estimates.DAILY_ACTIVITY, daily_summaries)
    return estimates.estimate_active_people(lake.read(estimates.DAILY_ACTIVITY.name))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measurement in the training table."""
    return estimates.estimate_percentiles(
        training_rows(*Export(spark, data_dir).readings_and_customers())
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts and devices in the landing zone, with estimated counts."""
    return estimates.find_heavy_hitters(
        Export(spark, data_dir).landing_by_source(SENSORS)
    )
