"""Check the error bounds of approximate aggregates against exact values computed in Python."""

import datetime
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from stridelake.functions.measures import MEASUREMENTS
from stridelake.functions.times import DAY_MS, LAST_CALENDAR_MS
from stridelake.plans.zones import training_rows, trusted_phone_readings
from stridelake.reports import estimates, queries
from stridelake.sources.schemas import ACCELEROMETER, SENSORS


@pytest.fixture(params=["sample", "odd"])
def export(request):
    return request.getfixturevalue(request.param)


def assert_heavy_keys(heavy_hitters, keys):
    counts = Counter(key.lower() for key in keys if key is not None)
    total = counts.total()
    assert {row.sensor_key for row in heavy_hitters} >= {
        k for k in counts if counts[k] >= total / 1_000
    }
    for row in heavy_hitters:
        assert row.total_readings == total
        assert (
            abs(row.readings - counts[row.sensor_key])
            <= total / 2_000
            <= counts[row.sensor_key]
        )


def test_approx_active_people_by_day_week_and_overall(spark, export):
    trusted_df = trusted_phone_readings(export.phone_readings, export.customers)
    dated_emails = [
        (
            datetime.date(1970, 1, 1) + datetime.timedelta(timestamp_ms // DAY_MS),
            email.lower(),
        )
        for email, timestamp_ms, *_ in trusted_df.collect()
        if 0 <= timestamp_ms <= LAST_CALENDAR_MS
    ]
    emails_by_period = defaultdict(list)
    first_date = min(dated_emails)[0]
    for date, email in dated_emails:
        week_start = date - datetime.timedelta(date.weekday())
        for period in (("day", date), ("week", week_start), ("all", first_date)):
            emails_by_period[period].append(email)
    result = queries.approx_active_people(spark, export.folder).collect()
    assert sorted(row[:2] for row in result) == sorted(emails_by_period)
    for grain, start, reading_count, user_count in result:
        assert reading_count == len(emails_by_period[grain, start])
        assert user_count == pytest.approx(
            len(set(emails_by_period[grain, start])), rel=0.05, abs=2
        )


def test_daily_sketches_stay_small_and_deduplicate_users_across_days(spark):
    user_count = 200_000
    readings_df = spark.range(3 * user_count).selectExpr(
        f"string(id % {user_count}) AS user_email",
        f"id div {user_count} * {DAY_MS} AS timestamp_ms",
        *("0d AS x", "0d AS y", "0d AS z"),
    )
    customers_df = spark.range(user_count).selectExpr(
        "string(id) email", "id sharewithresearchasofdate"
    )
    daily_df = estimates.daily_activity(readings_df, customers_df)
    assert all(len(day.sketch) < 20_000 for day in daily_df.collect())
    for row in estimates.estimate_active_people(daily_df).collect():
        assert row.people == pytest.approx(user_count, rel=0.05)


def assert_percentiles(result, rows):
    assert len(result) == 7 * len(MEASUREMENTS)
    for name in MEASUREMENTS:
        values = sorted(
            r[name] for r in rows if r[name] is not None and math.isfinite(r[name])
        )
        percentiles = sorted(row[1:] for row in result if row.column_name == name)
        assert [e for *_, e in percentiles] == sorted(e for *_, e in percentiles)
        for percent, count, estimate in percentiles:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            rank_tolerance = count / 1_000 + 1
            assert count == len(values) and min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= count * percent / 100
                <= max_rank + rank_tolerance
            )


def test_training_table_percentiles_are_within_error_bounds(spark, export):
    result = queries.approx_sensor_quantiles(spark, export.folder).collect()
    assert_percentiles(
        result, training_rows(*export.readings_and_customers()).collect()
    )


def test_percentiles_merged_across_partitions_are_within_error_bounds(spark):
    df = spark.range(200_000, numPartitions=40).selectExpr(
        "double(id) x",
        "double(hash(id)) y",
        "sin(id) z",
        "int(id % 7) distancefromobject",
    )
    assert_percentiles(estimates.estimate_percentiles(df).collect(), df.collect())


def test_finds_heavy_hitters_for_both_sensors(spark, export):
    result = queries.approx_heavy_keys(spark, export.folder).collect()
    for source in SENSORS:
        keys = [row[source.key] for row in export.landing(source).collect()]
        assert_heavy_keys([row for row in result if row.source == source.name], keys)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "string(IF(id % 4 = 0, -int(1e6 / (1 + pmod(hash(id), 1000000))), id)) AS user_email"
    readings_df = spark.range(600_000, numPartitions=12).selectExpr(key_expr)
    heavy_hitters = estimates.find_heavy_hitters({ACCELEROMETER: readings_df}).collect()
    assert len(heavy_hitters) > 10
    assert_heavy_keys(heavy_hitters, readings_df.toArrow()["user_email"].to_pylist())
