"""Skewed keys are distributed across tasks, and shared join keys do not cause row explosion."""

import pytest
from pyspark.sql import functions as F

from stridelake.operators.alignment import (
    align_readings,
    count_lags,
    device_links,
    tag_with_devices,
)
from stridelake.operators.overlaps import count_overlaps
from stridelake.operators.partitions import MAX_LISTED, Touched
from stridelake.operators.skew import lookup_join, reusable
from stridelake.plans.zones import trusted_phone_readings
from stridelake.reports.identity import devices_per_person
from stridelake.sources.schemas import STEP_TRAINER
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    measure_max_output_rows,
    physical_plan,
    settings,
)

FIXED_PARTITIONS = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}

# Adaptive query execution (AQE) with size thresholds scaled down to the test data.
SMALL_SPLITS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def largest_task_share(df):
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "session", [FIXED_PARTITIONS, SMALL_SPLITS], ids=["salted", "adaptive"]
)
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, how, session
):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key"
    )
    df = spark.range(20_000, numPartitions=8).selectExpr(key_expr, "id")
    lookup = spark.range(10_000).selectExpr("id div 2 AS key", "id AS extra")
    with settings(spark, session):
        joined = lookup_join(df, lookup, "key", how)
        assert_same_rows(joined, df.join(lookup, "key", how))
        assert largest_task_share(joined) < 0.25


@pytest.mark.parametrize(
    "session", [FIXED_PARTITIONS, SMALL_SPLITS], ids=["salted", "adaptive"]
)
def test_consent_filter_distributes_duplicate_readings_across_tasks(spark, session):
    readings = spark.range(300_000, numPartitions=32).selectExpr(
        "IF(id % 16 > 0, 'flood', string(id)) AS user_email", "1L AS timestamp_ms"
    )
    customers = readings.selectExpr(
        "user_email AS email", "1L AS sharewithresearchasofdate"
    )
    with settings(
        spark, session | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    ):
        assert largest_task_share(trusted_phone_readings(readings, customers)) < 0.4


def test_devices_per_person_uses_aqe_skew_join_for_shared_serial(spark):
    customers = spark.range(30_000, numPartitions=8).selectExpr(
        "string(id) AS email",
        "IF(id % 3 = 0, 'stock', string(id)) AS serialnumber",
        "1L AS sharewithresearchasofdate",
    )
    with settings(spark, SMALL_SPLITS):
        result = devices_per_person(customers, customers.select("serialnumber"))
        assert len(result.collect()) == 30_000
        assert "skew=true" in physical_plan(result)


@pytest.mark.parametrize(("key_length", "is_broadcast"), [(20, True), (2_000, False)])
def test_broadcast_uses_measured_size_when_estimate_is_too_large(
    spark, key_length, is_broadcast
):
    def generate_keys(count):
        return spark.range(count).selectExpr(
            f"lpad(string(id), {key_length}, '0') AS key"
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined = lookup_join(generate_keys(5_000), generate_keys(1_000), "key", "semi")
        assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
        assert joined.count() == 1_000


@pytest.mark.parametrize(
    "prepare", [lambda lookup: lookup, reusable], ids=["as_given", "reusable"]
)
def test_measuring_lookup_size_does_not_recompute_it(spark, prepare):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def to_key(number):
        udf_calls.add(1)
        return str(number)

    df = spark.range(50_000).selectExpr("string(id) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        lookup = prepare(
            spark.range(1_000, numPartitions=1).select(to_key("id").alias("key"))
        )
        assert lookup_join(df, lookup, "key").count() == 1_000
    assert udf_calls.value == 1_000


def test_partition_values_are_not_listed_above_limit(spark):
    part = F.col("part")
    df = spark.range(MAX_LISTED + 1).selectExpr("nullif(id, 0) AS part")
    under_limit = Touched.by(df.filter(part < 3), part)
    over_limit = Touched.by(df, part)
    assert (under_limit.values, over_limit.values) == ({1, 2}, None)
    assert df.filter(~under_limit.includes(part)).count() == MAX_LISTED - 1
    assert df.filter(under_limit.with_null().includes(part)).count() == 3
    assert df.filter(over_limit.with_null().includes(part)).count() == MAX_LISTED + 1


def test_readings_are_not_shuffled_when_customers_can_be_broadcast(sample):
    plan = physical_plan(
        trusted_phone_readings(sample.phone_readings, sample.customers)
    )
    assert (
        "BroadcastHashJoin" in plan
        and "LeftSemi" in plan
        and "SortMergeJoin" not in plan
    )
    assert "struct<email:string,sharewithresearchasofdate:bigint>" in plan
    assert "IsNotNull(timestamp_ms)" in plan


@pytest.mark.parametrize("interval_ms", [1, 60_000])
def test_shared_serial_and_multi_device_account_do_not_fan_out_readings(
    spark, interval_ms
):
    size = 3_000
    events = spark.range(2 * size).selectExpr(
        f"IF(id < {size}, 'showroom', concat('person', id)) AS email",
        f"IF(id < {size}, concat('device', id), 'stock') AS serialnumber",
        f"id * {interval_ms} AS time",
    )
    phone = events.selectExpr(
        "email AS user_email", "time AS timestamp_ms", "0d x", "0d y", "0d z"
    )
    device = events.selectExpr(
        "time AS sensorreadingtime", "serialnumber", "0 AS distancefromobject"
    )
    assert tag_with_devices(phone, device, device_links(events)).count() == 2 * size
    aligned = align_readings(device, phone, events)
    assert_same_rows(
        aligned.select("user_email", "serialnumber", "timestamp_ms"), events
    )


def test_alignment_keeps_all_matches_for_large_accounts_sharing_devices(spark):
    customers = spark.range(900).filter("id div 30 + id % 30 < 30")
    customers = customers.selectExpr(
        "string(id div 30) email", "string(id % 30) serialnumber"
    )
    readings = spark.range(3_000).selectExpr(
        "string(id % 30) key", "pmod(xxhash64(id), 500) time"
    )
    phone = readings.selectExpr(
        "key user_email", "time timestamp_ms", "0d x", "0d y", "0d z"
    )
    device = readings.selectExpr("time", "key", "0").toDF(*STEP_TRAINER.columns)
    expected = phone.join(customers, F.expr("user_email = email")).join(
        device, "serialnumber"
    )
    aligned = align_readings(device, phone, customers)
    assert_same_rows(
        aligned, expected.filter("timestamp_ms = sensorreadingtime")[aligned.columns]
    )


@pytest.mark.parametrize("flooded", ["phone", "device"])
def test_alignment_uses_aqe_skew_join_for_hot_timestamp(spark, flooded):
    def generate_timestamps(sensor):
        time_expr = "IF(id % 3 = 0, 0, id)" if sensor == flooded else "id"
        return spark.range(60_000, numPartitions=8).selectExpr(
            "id", f"{time_expr} AS time"
        )

    phone = generate_timestamps("phone").selectExpr(
        "'a' AS user_email", "time AS timestamp_ms", "sin(id) x", "0d y", "0d z"
    )
    device = generate_timestamps("device").selectExpr(
        "time AS sensorreadingtime",
        "'b' AS serialnumber",
        "hash(id) AS distancefromobject",
    )
    owner = spark.range(1).selectExpr("'a' AS email", "'b' AS serialnumber")
    with settings(spark, SMALL_SPLITS | {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        aligned = align_readings(device, phone, owner)
        assert len(aligned.collect()) == 60_000
        assert "skew=true" in physical_plan(aligned)


def test_element_shared_by_all_sets_does_not_cause_cartesian_product(spark):
    size = 100_000
    sets = spark.range(size).selectExpr("id", "explode(array(-1, id)) AS element")
    overlaps = count_overlaps(
        sets.toDF("a", "element"), sets.toDF("b", "element"), "element", 2
    )
    assert overlaps.groupBy(F.col("a") == F.col("b")).count().collect() == [
        (True, size)
    ]


def test_coincidental_overlaps_do_not_cause_row_explosion(spark):
    # 2,000 sets of 10 elements. Each element of a left set appears in about four right sets.
    members = spark.range(20_000)
    left, right = (
        members.selectExpr(
            f"id div 10 AS {name}", f"pmod(hash(id, '{name}'), 5000) AS element"
        )
        for name in "ab"
    )
    overlaps = count_overlaps(left.distinct(), right.distinct(), "element", 5)
    assert measure_max_output_rows(overlaps) < 4.2 * 20_000


def test_count_lags_limits_candidate_pairs_for_high_frequency_device(spark):
    device = spark.range(8_000).selectExpr(
        "'s' AS serialnumber", "id AS sensorreadingtime"
    )
    lags = count_lags(device.toDF("serialnumber", "timestamp_ms"), device, 100)
    assert measure_max_output_rows(lags) < 1.6 * 8_000 * 201
    assert {row.pairs + abs(row.lag_ms or 0) for row in lags.collect()} == {8_000}
