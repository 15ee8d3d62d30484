"""Tests for building, resuming, validating, converting, merging and purging zone tables."""

import datetime
import hashlib
import json
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stridelake.operators.matching import anti_join_by_key
from stridelake.operators.versions import find_withdrawn_people
from stridelake.plans import (
    build,
    deliveries,
    layout,
    release,
    validation,
    withdrawal,
    zones,
)
from stridelake.plans.queries import zone_previews
from stridelake.sources.lake import Lake
from stridelake.sources.landing import open_with_landing, register_landing
from stridelake.sources.records import read_records
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, SOURCES
from tests.support import assert_same_rows, list_data_files, physical_plan


@pytest.fixture(scope="module")
def built_root(spark, sample, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    lake = Lake.open(spark, str(root), "built_once")
    for source in SOURCES:
        register_landing(lake, source, loaded=sample)
    build.build_zones(lake)
    return root


@pytest.fixture
def built(lake, built_root):
    """Return a copy of a lake with zones built from the sample data."""
    shutil.copytree(
        built_root, str(lake.root).removeprefix("file:"), dirs_exist_ok=True
    )
    return open_with_landing(lake.spark, str(lake.root), lake.database)


@pytest.fixture
def with_readings(lake, odd):
    readings = zones.trusted_phone_readings(odd.phone_readings, odd.customers)
    lake.publish(zones.ACCELEROMETER_TRUSTED, readings)
    return lake


def list_zone_files(lake):
    return {
        table.name: list_data_files(lake, lake.current(table).folder)
        for table in zones.ZONE_TABLES
    }


def assert_zones_match_rebuild(lake, export, customers=None):
    landing = {source.landing_table: export.landing(source) for source in SOURCES}
    expected = zones.derive_zones(
        landing | {"customer_landing": customers or export.customers}
    )
    for table in zones.ZONE_TABLES:
        assert_same_rows(lake.read(table.name), expected[table.name])


def test_each_job_writes_only_its_target_and_is_idempotent(built, sample):
    for job in zones.JOBS:
        before = list_zone_files(built)
        zones.run_job(built, job.name)
        after = list_zone_files(built)
        assert [name for name in before if before[name] != after[name]] == [
            job.target.name
        ]
        suffix = ".snappy.parquet" if job is zones.JOBS[-1] else ".json"
        assert all(
            file.match(f"{job.target.folder}/*{suffix}")
            for file in after[job.target.name]
        )
    assert_zones_match_rebuild(built, sample)
    with pytest.raises(ValueError, match="unknown job"):
        zones.run_job(built, "customer_trusted")


def test_build_resumes_from_job_that_failed_mid_write(built, sample):
    # Simulate a corrupt gzip upload, which makes the fourth job fail when it reads the file.
    upload = built.root / "step_trainer/landing/upload.json.gz"
    upload.write_text("this is not gzip")
    readings = built.read("step_trainer_trusted").collect()
    with pytest.raises(Exception, match="upload.json.gz"):
        build.build_zones(built)
    assert_same_rows(built.read("step_trainer_trusted"), readings)
    (built.root / "step_trainer/trusted/part-left-over.json").write_text("{}\n")
    before = list_zone_files(built)

    (built.root / "set_aside").make_folder()
    (built.root / "step_trainer/landing").move_files_to(built.root / "set_aside")
    assert list(build.resume_zones(built).values()) == [1, 1, 1, 2, 2]
    after = list_zone_files(built)
    assert [before[name] == after[name] for name in after] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert_zones_match_rebuild(built, sample)
    assert list(build.resume_zones(built).values()) == [1, 1, 1, 2, 2]
    assert list_zone_files(built) == after


def test_invalid_rows_fail_zone_validation(built, sample):
    validation.require_valid_zones(built)
    missing_email = sample.customers.limit(2).withColumn(
        "email", F.lit(None).cast("string")
    )
    orphans = sample.device_readings.limit(3).withColumn(
        "serialnumber", F.lit("nobody's")
    )
    missing_consent = sample.customers.filter(
        "sharewithresearchasofdate IS NULL"
    ).limit(1)
    built.append(zones.CUSTOMER_TRUSTED, missing_consent)
    built.append(zones.CUSTOMER_CURATED, missing_email)
    built.append(zones.STEP_TRAINER_TRUSTED, orphans)
    before = list_zone_files(built)
    failed = (
        validation.validate_zones(built)
        .filter("NOT passed")
        .select("check_name", "observed")
    )
    assert dict(failed.collect()) == dict(zip(validation.ZERO_COUNT_CHECKS, (1, 2, 3)))
    with pytest.raises(validation.InvalidZones, match="orphan_step_rows"):
        validation.require_valid_zones(built)
    assert list_zone_files(built) == before


def test_reconciliation_counts_missing_and_duplicate_rows(built):
    training = built.read("machine_learning_curated")
    num_missing = training.filter("x > 1").count()
    num_duplicates = training.filter("x < -1").count()
    corrupted = training.filter("(x > 1) IS NOT TRUE").union(training.filter("x < -1"))
    built.rewrite(zones.MACHINE_LEARNING_CURATED, corrupted)
    stale = validation.reconcile_zones(built).filter("NOT up_to_date")
    assert stale.collect() == [
        ("machine_learning_curated", num_missing, num_duplicates, False)
    ]


def test_previews_return_numbered_rows_from_each_table(spark, sample):
    tables = {source.landing_table: sample.landing(source) for source in SOURCES}
    tables["customer_trusted"] = zones.trusted_customers(sample.customers)
    previews = zone_previews(spark, sample.folder).collect()
    for name, table in tables.items():
        records = {
            row.row_no: json.loads(row.row_json)
            for row in previews
            if row.table_name == name
        }
        assert sorted(records) == list(range(1, 26))
        row_counts = Counter(
            tuple(map(record.get, table.columns)) for record in records.values()
        )
        assert row_counts <= Counter(map(tuple, table.collect()))


def test_ordered_preview_returns_first_rows_in_sort_order(spark):
    preview = validation.preview(
        spark, {"t": spark.range(99, 0, -1)}, size=2, ordered=True
    )
    assert preview.collect() == [("t", 1, '{"id":1}'), ("t", 2, '{"id":2}')]


def test_converted_table_stays_parquet_after_rebuild(built, sample):
    layout.convert_to_parquet(built, zones.ACCELEROMETER_TRUSTED)
    rebuilt = zones.run_job(built, "accelerometer_landing_to_trusted")
    assert all(file.endswith(".snappy.parquet") for file in rebuilt.inputFiles())
    assert_zones_match_rebuild(built, sample)


def test_parquet_conversion_keeps_original_table_on_row_mismatch(
    with_readings, monkeypatch
):
    monkeypatch.setattr(layout, "same_rows", lambda *tables: False)
    with pytest.raises(RuntimeError, match="differs"):
        layout.convert_to_parquet(with_readings, zones.ACCELEROMETER_TRUSTED)
    assert with_readings.read("accelerometer_trusted").inputFiles()[0].endswith(".json")


def test_rebuilding_date_partition_leaves_other_partitions_unchanged(lake, odd):
    device, phone, customers = odd.readings_and_customers()
    table = layout.TRAINING_BY_DAY
    date = datetime.date(2024, 3, 18)
    layout.publish_by_day(lake, zones.training_rows(device, phone, customers))

    def list_other_partition_files():
        files = list_data_files(lake, table.folder)
        return {
            file: mtime
            for file, mtime in files.items()
            if str(date) not in file.parent.name
        }

    def read_partition():
        return lake.read(table.name).filter(F.col("reading_date") == date)

    before = list_other_partition_files()
    rows = read_partition().collect()
    assert rows and "PartitionFilters: [isnotnull(reading_date" in physical_plan(
        read_partition()
    )
    layout.rebuild_date_partition(lake, date, device, phone, customers.limit(0))
    assert read_partition().isEmpty()
    layout.rebuild_date_partition(lake, date, device, phone, customers)
    assert_same_rows(read_partition(), rows)
    assert list_other_partition_files() == before


def test_every_line_is_accepted_quarantined_or_blank(lake, odd):
    deliveries.quarantine_delivery(lake, odd.lines_by_source())
    for source in SOURCES:
        rejected = lake.read("landing_quarantine").filter(
            F.col("source") == source.name
        )
        remaining_lines = odd.lines(source).join(
            rejected, ["file_path", "line_no"], "anti"
        )
        accepted = lake.read(deliveries.accepted_table(source).name)
        assert (
            accepted.count()
            == remaining_lines.filter(F.col("raw_line").rlike("[^ \t]")).count()
        )
        assert_same_rows(accepted, read_records(remaining_lines, source))


def test_customer_upsert_is_idempotent(lake, odd):
    deliveries.initialize_customer_latest(lake, odd.customers)
    deliveries.upsert_customers(lake, odd.delivered(CUSTOMER))
    expected = (
        lake.read("customer_latest").withColumn("outcome", F.lit("unchanged")).collect()
    )
    deliveries.upsert_customers(lake, odd.delivered(CUSTOMER).union(odd.customers))
    assert_same_rows(lake.read("customer_latest"), expected)


def test_phone_readings_merge_is_idempotent(with_readings, odd):
    args = with_readings, odd.delivered(ACCELEROMETER), odd.customers
    initial_files = list_data_files(with_readings, "accelerometer/trusted")
    first_run = deliveries.merge_phone_readings(*args).collect()
    assert any(row.added for row in first_run)
    assert_same_rows(
        deliveries.merge_phone_readings(*args), [(*r[:-1], False) for r in first_run]
    )
    assert (
        initial_files.items()
        <= list_data_files(with_readings, "accelerometer/trusted").items()
    )


def test_late_consent_backfill_matches_rebuild_and_is_idempotent(with_readings, odd):
    phone = odd.phone_readings
    delivered = odd.delivered(CUSTOMER)
    rebuilt = zones.trusted_phone_readings(phone, odd.customers.union(delivered))
    for _ in range(2):
        deliveries.backfill_late_consent(with_readings, phone, odd.customers, delivered)
        assert_same_rows(with_readings.read("accelerometer_trusted"), rebuilt)


def test_history_merge_handles_out_of_order_records_idempotently(lake, odd):
    deliveries.initialize_customer_history(
        lake, odd.customers.union(odd.delivered(CUSTOMER))
    )
    expected = lake.read("customer_history").collect()
    deliveries.initialize_customer_history(lake, odd.delivered(CUSTOMER))
    for _ in range(2):
        deliveries.merge_customer_history(lake, odd.customers)
        assert_same_rows(lake.read("customer_history"), expected)


def test_purge_removes_withdrawn_customers_from_all_zones(built, sample):
    layout.convert_to_parquet(built, zones.ACCELEROMETER_TRUSTED)
    layout.publish_by_day(built, built.read("machine_learning_curated"))
    withdrawn = find_withdrawn_people(sample.customers)

    report = withdrawal.purge_withdrawn(built)
    assert all(row.rows_removed > 0 for row in report.collect())
    remaining = anti_join_by_key(sample.customers, "email", withdrawn, "email")
    assert_zones_match_rebuild(built, sample, remaining)
    by_day = built.read(layout.TRAINING_BY_DAY.name).drop("reading_date")
    assert_same_rows(by_day, built.read("machine_learning_curated"))
    text = "".join(
        file.read_text()
        for file in list_data_files(built, ".")
        if file.suffix == ".json"
    )
    text = text.lower()
    assert not [email for (email,) in withdrawn.collect() if f'"{email}"' in text]

    before = list_zone_files(built)
    assert all(
        row.rows_removed == 0 for row in withdrawal.purge_withdrawn(built).collect()
    )
    assert list_zone_files(built) == before
    assert_same_rows(built.read("customer_landing"), sample.customers)

    build.build_zones(built)
    assert_zones_match_rebuild(built, sample, remaining)


def test_pseudonyms_are_stable_keyed_hashes_and_key_is_not_in_query_plan(lake, odd):
    lake.publish(
        zones.MACHINE_LEARNING_CURATED,
        zones.training_rows(*odd.readings_and_customers()),
    )
    aligned = lake.read("machine_learning_curated")
    first_release = release.publish_release(lake).collect()
    (stored_key,) = lake.read("pseudonym_key").first()

    def build_expected_rows(key):
        def hash_id(kind, value):
            return hashlib.sha256(f"{key}:{kind}_id:{value}".encode()).hexdigest()[:32]

        return [
            (
                hash_id("user", email),
                *phone,
                hash_id("device", serial),
                timestamp,
                distance,
            )
            for email, *phone, serial, timestamp, distance in aligned.collect()
        ]

    assert_same_rows(first_release, build_expected_rows(stored_key))
    assert_same_rows(release.publish_release(lake), first_release)
    # Dummy key for this test only.
    assert_same_rows(
        release.publish_release(lake, "another"), build_expected_rows("another")
    )
    assert (
        stored_key
        not in release.pseudonymize(aligned, stored_key)
        ._jdf.queryExecution()
        .toString()
    )
