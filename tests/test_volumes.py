"""Storage and shuffle bytes per row stay low for large tables. All readings are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F
from stridelake.operators import alignment, bags
from stridelake.operators.versions import find_withdrawn_people
from stridelake.plans import build, merge, release, validation, withdrawal, zones
from stridelake.reports.activity import find_stuck_runs
from stridelake.sources import lake as lake_module
from stridelake.sources.landing import register_landing
from stridelake.sources.schemas import SOURCES
from stridelake.streaming.zones import _count_duplicates
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    measure_shuffle_bytes,
    list_data_files,
    settings,
)

SIZE = 20_000


@pytest.fixture
def readings(spark):
    """Yield training rows in 40-sample sessions, with broadcasts off and 64 shuffle partitions."""
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "64"}):
        yield spark.range(SIZE, numPartitions=2).selectExpr(
            "md5(string(id div 40)) AS user_email",
            "id * 400 AS timestamp_ms",
            *(f"double(id % 7) AS {axis}" for axis in "xyz"),
            "sha1(string(id div 40)) AS serialnumber",
            "id * 400 AS sensorreadingtime",
            "int(id div 20) AS distancefromobject",
        )


@pytest.fixture
def every_write_is_large(monkeypatch):
    monkeypatch.setattr(lake_module, "_PLAIN_BYTES", 0)


def suffixes(lake, folder):
    return {file.suffix for file in list_data_files(lake, folder)}


def test_large_json_writes_are_compressed_and_limit_records_per_file(spark, lake):
    table = zones.STEP_TRAINER_TRUSTED
    row_count = 1_100_000
    df = spark.range(row_count, numPartitions=2)
    for write in (lake.publish, lake.rewrite, lake.append):
        write(table, df)
        assert suffixes(lake, table.folder) == {".gz"}
    rows_per_file = lake.read(table.name).groupBy(F.input_file_name()).count()
    assert_same_rows(
        rows_per_file.agg(F.sum("count"), F.max("count")), [(2 * row_count, 250_000)]
    )


def test_timestamp_join_shuffles_consecutive_readings_compactly(readings):
    phone = readings.drop("sensorreadingtime", "distancefromobject")
    device = readings.select("serialnumber", "sensorreadingtime", "distancefromobject")
    joined = alignment.join_on_timestamp(phone, device).select(*readings.columns)
    assert measure_shuffle_bytes(joined) < 80 * SIZE
    assert_same_rows(joined, readings)


@pytest.mark.parametrize("setting", ["distinct_inputs", "one_row_per_key"])
def test_deduplication_adds_little_shuffle_overhead(readings, setting):
    owners = readings.selectExpr("user_email AS email", "serialnumber").distinct()
    deduplicated = zones.DEDUP_STRATEGIES[setting](readings, readings, owners)
    baseline = alignment.align_readings(readings, readings, owners)
    assert (
        measure_shuffle_bytes(deduplicated)
        < measure_shuffle_bytes(baseline) + 30 * SIZE
    )
    assert_same_rows(deduplicated, readings)


def test_row_keys_are_counted_with_low_shuffle_volume(readings):
    counts = validation.count_row_keys(
        readings.union(readings.filter("timestamp_ms < 4000"))
    )
    assert measure_shuffle_bytes(counts) < 30 * SIZE
    assert counts.collect() == [(SIZE + 10, SIZE, 10)]


def test_only_mismatched_buckets_are_compared_row_by_row(readings):
    altered = readings.withColumn("x", F.expr("IF(timestamp_ms = 400, NULL, x)"))
    duplicate = readings.filter("timestamp_ms = 80000")
    actual = altered.filter("timestamp_ms != 80400").union(duplicate).union(duplicate)
    differences = bags.count_differences(actual, readings, "user_email")
    with settings(
        readings.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    ):
        assert measure_shuffle_bytes(differences) < 2 * SIZE
    assert differences.collect() == [(2, 3)]


@pytest.fixture
def compressed(lake, odd, every_write_is_large):
    for source in SOURCES:
        register_landing(lake, source, loaded=odd)
    build.build_zones(lake)
    return lake


def test_large_delivery_is_compressed_and_preserves_rows(compressed, odd):
    merge.refresh_after_delivery(compressed, odd.lines_by_source())
    for source in SOURCES:
        for zone in ("landing", "trusted"):
            assert suffixes(compressed, f"{source.name}/{zone}") == {".gz"}
        expected = odd.landing(source).union(odd.delivered(source))
        assert_same_rows(compressed.read(source.landing_table), expected)


def test_lags_are_counted_across_time_blocks_with_low_shuffle_volume(readings):
    phone = readings.selectExpr(
        "serialnumber", "timestamp_ms - 4000000 AS timestamp_ms"
    )
    device = phone.selectExpr(
        "serialnumber", "timestamp_ms + hash(*) % 200 AS sensorreadingtime"
    )
    lags = alignment.count_lags(phone, device, 1_000)
    assert measure_shuffle_bytes(lags) < 30 * SIZE
    lag = F.expr("sensorreadingtime - timestamp_ms")
    pairs = phone.join(device, "serialnumber").filter(F.abs(lag) <= 1_000)
    assert_same_rows(lags.dropna(), pairs.groupBy("serialnumber", lag).count())


def test_purge_removes_withdrawn_emails_from_compressed_files(compressed, odd):
    withdrawn_emails = [
        email for (email,) in find_withdrawn_people(odd.customers).collect() if email
    ]

    def find_unpurged_emails():
        files = [
            file for file in list_data_files(compressed, ".") if file.suffix == ".gz"
        ]
        text = (
            b"".join(gzip.decompress(file.read_bytes()) for file in files)
            .decode()
            .lower()
        )
        return [email for email in withdrawn_emails if f'email":"{email}"' in text]

    assert find_unpurged_emails()
    withdrawal.purge_withdrawn(compressed)
    assert suffixes(compressed, "accelerometer/trusted") == {".gz"}
    assert not find_unpurged_emails()


def test_stream_counts_duplicates_with_low_shuffle_volume(readings):
    counts = _count_duplicates(readings.union(readings.filter("timestamp_ms = 0")))
    assert measure_shuffle_bytes(counts) < 50 * SIZE
    assert_same_rows(counts, readings.selectExpr("*", "IF(timestamp_ms = 0, 2, 1)"))


def test_resumed_build_replaces_truncated_gzip_file(compressed):
    table = zones.STEP_TRAINER_TRUSTED
    expected = compressed.read(table.name).collect()
    assert suffixes(compressed, table.folder) == {".gz"}
    # Simulate a crash during the fourth job.
    for completed_table in zones.ZONE_TABLES[:3]:
        (
            (compressed.root / "_builds").numbered(2).numbered(1) / completed_table.name
        ).write_text("")
    (compressed.root / table.folder / "cut-off.json.gz").write_bytes(
        gzip.compress(b"{}\n")[:12]
    )
    assert list(build.resume_zones(compressed).values()) == [1, 1, 1, 2, 2]
    assert_same_rows(compressed.read(table.name), expected)


def test_release_from_compressed_zones_includes_all_training_rows(compressed, odd):
    assert suffixes(compressed, "accelerometer/trusted") == {".gz"}
    # Dummy key for this test only.
    expected = release.pseudonymize(
        zones.training_rows(*odd.readings_and_customers()), "key"
    )
    assert_same_rows(release.publish_release(compressed, "key"), expected)
