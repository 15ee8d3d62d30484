"""Run the zone jobs on an export folder. Jobs that write tables use a new scratch lake."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT
from stridelake.operators import alignment
from stridelake.operators.bags import union_with_label
from stridelake.plans import (
    build,
    deliveries,
    layout,
    merge,
    release,
    validation,
    withdrawal,
    zones,
)
from stridelake.sources.export import Export
from stridelake.sources.lake import Lake
from stridelake.sources.landing import (
    create_lake_from_export,
    land_delivery,
    register_landing,
)
from stridelake.sources.records import read_records
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, SOURCES
from stridelake.sources.summaries import create_summary_df

# 8 April 2024, UTC: the cutoff that splits an export's two weeks of lines into weekly deliveries.
_SECOND_WEEK_MS = 1_712_534_400_000

# A fixed, non-secret key keeps trial releases comparable. The release command takes a real key.
_TRIAL_PSEUDONYM_KEY = "trial release"


def customer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer_trusted: the customer records with research consent."""
    return _run_job_with_upstream(
        Export(spark, data_dir), "customer_landing_to_trusted"
    )


def accelerometer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build accelerometer_trusted: the phone readings of consenting customers."""
    return _run_job_with_upstream(
        Export(spark, data_dir), "accelerometer_landing_to_trusted"
    )


def customer_trusted_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer_curated: the distinct consenting records of people with phone readings."""
    return _run_job_with_upstream(
        Export(spark, data_dir), "customer_trusted_to_curated"
    )


def step_trainer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build step_trainer_trusted: the readings of curated customers' devices."""
    return _run_job_with_upstream(
        Export(spark, data_dir), "step_trainer_landing_to_trusted"
    )


def machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: device and phone readings joined on owner and exact timestamp."""
    return _run_job_with_upstream(Export(spark, data_dir), "machine_learning_curated")


def zone_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones and validate the stored tables."""
    lake = create_lake_from_export(Export(spark, data_dir))
    build.build_zones(lake)
    return validation.validate_zones(lake)


def zones_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivery as JSON files and build a validated training table from them alone."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    land_delivery(lake, export.lines_by_source())
    return build.build_from_files(spark, str(lake.root), lake.database)


def zones_refresh_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zones, land the delivery, run a full refresh, and compare row counts."""
    export = Export(spark, data_dir)
    lake = _build_pre_delivery_lake(export)
    return merge.refresh_after_delivery(lake, export.lines_by_source())


def zones_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and purge the zones, merge two deliveries, and count the rows each adds and removes."""
    export = Export(spark, data_dir)
    lake = _build_pre_delivery_lake(export)
    withdrawal.purge_withdrawn(lake)
    is_first_week = F.col("landed_ms") < _SECOND_WEEK_MS
    reports = {}
    for delivery_no, predicate in ((1, is_first_week), (2, ~is_first_week)):
        lines = {source: export.lines(source).filter(predicate) for source in SOURCES}
        reports[delivery_no] = merge.merge_delivery(lake, lines)
    return union_with_label("delivery_no", reports)


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zones, land the delivery, and count each table's missing and surplus rows."""
    export = Export(spark, data_dir)
    lake = _build_pre_delivery_lake(export)
    land_delivery(lake, export.lines_by_source())
    return validation.reconcile_zones(lake)


def zone_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 25 rows of each landing table and of customer_trusted."""
    export = Export(spark, data_dir)
    tables = {source.landing_table: export.landing(source) for source in SOURCES}
    tables[zones.CUSTOMER_TRUSTED.name] = zones.trusted_customers(export.customers)
    return validation.preview(spark, tables)


def customer_trusted_text_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter incoming customers on consent read as a string, dropping only null or empty values."""
    lines = Export(spark, data_dir).lines(CUSTOMER)
    return zones.trusted_customers(
        read_records(lines, CUSTOMER, as_text=[RESEARCH_CONSENT])
    )


def ml_distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with exact duplicates removed from each input."""
    return alignment.align_distinct_readings(
        *_get_alignment_inputs(Export(spark, data_dir))
    )


def ml_one_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with one row per person, timestamp and device."""
    return alignment.align_one_per_instant(
        *_get_alignment_inputs(Export(spark, data_dir))
    )


def ml_job_duplicate_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table with each deduplication strategy and count its rows and keys."""
    lake = _build_upstream_lake(Export(spark, data_dir), "machine_learning_curated")
    counts = []
    for strategy in zones.DEDUP_STRATEGIES:
        training = zones.run_job(lake, "machine_learning_curated", strategy)
        counts.append((strategy, *validation.count_row_keys(training).first()))
    return create_summary_df(
        spark,
        counts,
        "setting string, row_count long, row_keys long, repeated_keys long",
    )


def ml_pseudonymized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a pseudonymized trial release of the training table using a non-secret key."""
    lake = create_lake_from_export(Export(spark, data_dir))
    build.build_zones(lake)
    return release.publish_release(lake, _TRIAL_PSEUDONYM_KEY)


def ml_nearest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows joining each device reading to the nearest phone reading within 100 ms."""
    return alignment.align_nearest(*_get_alignment_inputs(Export(spark, data_dir)))


def catalog_schema_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer_trusted, then republish it without names, phone numbers and birthdays."""
    lake = Lake.scratch(spark)
    trusted = zones.trusted_customers(Export(spark, data_dir).customers)
    lake.publish(zones.CUSTOMER_TRUSTED, trusted)
    shares_publicly = (
        F.col("sharewithpublicasofdate").isNotNull().alias("shares_publicly")
    )
    projected = trusted.select(
        "email", "serialnumber", RESEARCH_CONSENT, shares_publicly
    )
    lake.publish(zones.CUSTOMER_TRUSTED, projected)
    return lake.read(zones.CUSTOMER_TRUSTED.name)


def trusted_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accelerometer_trusted as JSON, then convert it to Parquet under the same name."""
    lake = _build_lake_with_trusted_readings(Export(spark, data_dir))
    layout.convert_to_parquet(lake, zones.ACCELEROMETER_TRUSTED)
    return lake.read(zones.ACCELEROMETER_TRUSTED.name)


def ml_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table partitioned by date, then rebuild the latest partition."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    landing = export.readings_and_customers()
    layout.publish_by_day(lake, zones.training_rows(*landing))
    if date := layout.get_latest_partition_date(lake):
        layout.rebuild_date_partition(lake, date, *landing)
    return lake.read(layout.TRAINING_BY_DAY.name)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incoming lines that fail schema validation, recording location and reason."""
    lake = Lake.scratch(spark)
    deliveries.quarantine_delivery(lake, Export(spark, data_dir).lines_by_source())
    return lake.read(deliveries.QUARANTINE.name)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's latest record, then upsert the incoming records."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    deliveries.initialize_customer_latest(lake, export.customers)
    deliveries.upsert_customers(lake, export.delivered(CUSTOMER))
    return lake.read(deliveries.CUSTOMER_LATEST.name)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history, then merge in the incoming records."""
    export = Export(spark, data_dir)
    lake = Lake.scratch(spark)
    deliveries.initialize_customer_history(lake, export.customers)
    deliveries.merge_customer_history(lake, export.delivered(CUSTOMER))
    return lake.read(deliveries.CUSTOMER_HISTORY.name)


def accelerometer_merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accelerometer_trusted, then append the incoming readings not already present."""
    export = Export(spark, data_dir)
    lake = _build_lake_with_trusted_readings(export)
    return deliveries.merge_phone_readings(
        lake, export.delivered(ACCELEROMETER), export.customers
    )


def late_consent_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accelerometer_trusted, then backfill readings for newly consenting customers."""
    export = Export(spark, data_dir)
    lake = _build_lake_with_trusted_readings(export)
    return deliveries.backfill_late_consent(
        lake, export.phone_readings, export.customers, export.delivered(CUSTOMER)
    )


def consent_withdrawal_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all zones, then purge customers whose latest record withdraws consent."""
    lake = create_lake_from_export(Export(spark, data_dir))
    build.build_zones(lake)
    return withdrawal.purge_withdrawn(lake)


def _run_job_with_upstream(export: Export, job_name: str) -> DataFrame:
    """Run the named job after its upstream jobs."""
    return zones.run_job(_build_upstream_lake(export, job_name), job_name)


def _build_upstream_lake(export: Export, job_name: str) -> Lake:
    """Create a lake and run all jobs that precede ``job_name``."""
    lake = create_lake_from_export(export)
    for job in takewhile(lambda job: job.name != job_name, zones.JOBS):
        job.run(lake)
    return lake


def _build_pre_delivery_lake(export: Export) -> Lake:
    """Create a lake with zones built from the loaded data and landing folders for deliveries."""
    lake = Lake.scratch(export.spark)
    for source in SOURCES:
        register_landing(lake, source, loaded=export)
    build.build_zones(lake)
    return lake


def _build_lake_with_trusted_readings(export: Export) -> Lake:
    lake = Lake.scratch(export.spark)
    readings = zones.trusted_phone_readings(export.phone_readings, export.customers)
    lake.publish(zones.ACCELEROMETER_TRUSTED, readings)
    return lake


def _get_alignment_inputs(export: Export) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        export.device_readings,
        export.phone_readings,
        zones.trusted_customers(export.customers),
    )
