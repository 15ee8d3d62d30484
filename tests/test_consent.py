"""Tests for consent changes over time, using synthetic customers and hand-computed results."""

import json

import pytest

from stridelake.plans import build, merge, validation, withdrawal
from stridelake.reports.privacy import find_readings_outside_consent
from stridelake.sources.lake import Lake
from stridelake.sources.landing import land_delivery, register_landing
from stridelake.sources.schemas import ACCELEROMETER, LINES_SCHEMA, SOURCES
from tests.support import assert_same_rows, list_data_files, make_df


def delivery(spark, customers=(), phone=(), device=()):
    """Build a DataFrame of raw JSON lines for each source.

    ``customers`` holds (email, serial, update time, consent time) tuples, ``phone`` holds
    (email, timestamp) and ``device`` holds (serial, timestamp).
    """
    source_fields = (
        ("email", "serialNumber", "lastUpdateDate", "shareWithResearchAsOfDate"),
        ("user", "timestamp"),
        ("serialNumber", "sensorReadingTime"),
    )
    lines = {}
    for source, fields, records in zip(
        SOURCES, source_fields, (customers, phone, device)
    ):
        rows = [
            ("f", i, 0, json.dumps(dict(zip(fields, record))))
            for i, record in enumerate(records)
        ]
        lines[source] = make_df(spark, rows, LINES_SCHEMA)
    return lines


@pytest.fixture
def with_ann(spark, lake):
    """Build a lake where Ann has consented and Bob has not. Each has one reading per sensor."""
    for source in SOURCES:
        register_landing(lake, source)
    customers = [("ann", "a", 1, 1), ("bob", "b", 1, None)]
    land_delivery(
        lake, delivery(spark, customers, [("ann", 5), ("bob", 6)], [("a", 5), ("b", 6)])
    )
    build.build_zones(lake)
    return lake


def phone_readings(lake):
    return lake.read("accelerometer_trusted").select("user_email", "timestamp_ms")


def test_merge_persists_consent_and_purge_removes_withdrawn_customers(spark, with_ann):
    first = delivery(
        spark, [("Bob", "b", 2, 2), ("ann", "a", 2, None)], [("bob", 10)], [("b", 20)]
    )
    second = delivery(spark, phone=[("bob", 20)])

    def merge_and_count_added(lines):
        return [
            row.rows_added for row in merge.merge_delivery(with_ann, lines).collect()
        ]

    assert merge_and_count_added(first) == [1, 2, 1, 2, 1]
    assert merge_and_count_added(second) == [0, 1, 0, 0, 1]

    files_before = list_data_files(with_ann, ".")
    assert merge_and_count_added(first) == [0] * 5
    assert list_data_files(with_ann, ".") == files_before

    bob_readings = [("bob", 6), ("bob", 10), ("bob", 20)]
    assert [
        row.rows_removed for row in withdrawal.purge_withdrawn(with_ann).collect()
    ] == [1] * 5
    assert_same_rows(phone_readings(with_ann), bob_readings)
    build.build_zones(with_ann)
    assert_same_rows(phone_readings(with_ann), bob_readings)


def test_interrupted_merge_completes_on_retry(spark, with_ann, monkeypatch):
    lines = delivery(spark, [("bob", "b", 2, 2)])
    with monkeypatch.context() as patch:
        patch.setattr(Lake, "append", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge.merge_delivery(with_ann, lines)
    reconciliation_df = validation.reconcile_zones(with_ann).drop("table_name")
    assert reconciliation_df.collect() == [(1, 0, False)] * 5
    assert (
        merge.merge_delivery(with_ann, lines).drop("table_name").collect()
        == [(1, 0, 2)] * 5
    )
    assert with_ann.read("customer_landing").count() == 3


def test_counts_readings_between_consent_withdrawal_and_renewal(spark):
    history = {
        "edited": [(10, 10), (100, None), (1000, None)],
        "renewed": [(10, 10), (100, None), (1000, 1000)],
        "twice": [(10, 10), (100, None), (300, 300), (400, None)],
        "tied": [(300, 10), (300, None)],
        "undated": [(None, 10), (None, None), (300, 10)],
        "late": [(None, None), (10, None), (250, 250)],
        "steady": [(10, 10), (100, 10)],
        "never": [(10, None)],
    }
    schema = "email string, lastupdatedate bigint, sharewithresearchasofdate bigint"
    customers_df = make_df(
        spark, [(email, *row) for email in history for row in history[email]], schema
    )
    readings = [
        (email, ts, 0, 0, 0) for email in history for ts in (50, 200, 300, 400, 1000)
    ]
    assert_same_rows(
        find_readings_outside_consent(
            make_df(spark, readings, ACCELEROMETER.schema), customers_df
        ),
        [
            ("edited", 10, 100, 5, 0, 4),
            ("renewed", 10, 100, 5, 0, 3),
            ("twice", 10, 100, 5, 0, 3),
            ("tied", 10, 300, 5, 0, 3),
            ("undated", 10, None, 5, 0, 2),
            ("late", 250, None, 5, 2, 0),
        ],
    )
