"""Streams match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import math
import os
import random
from collections.abc import Callable
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from stridelake.definitions import load_query_sql
from stridelake.functions.times import DAY_MS, MINUTE_MS
from stridelake.operators import partitions
from stridelake.operators.matching import keep_sharing
from stridelake.plans.zones import (
    ACCELEROMETER_TRUSTED,
    curated_customers,
    trusted_phone_readings,
)
from stridelake.sources.export import Export
from stridelake.sources.lake import Lake, Table
from stridelake.sources.landing import register_landing, stream_landing
from stridelake.sources.records import classify_lines, read_records
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, SOURCES, STEP_TRAINER
from stridelake.streaming import batches, ingest, monitors, scores, zones
from tests.odd_export import MIDNIGHT, generate_edge_case_tables
from tests.support import (
    append_to_export,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    physical_plan,
)


@dataclass(frozen=True)
class StreamCase:
    """``run`` takes the lake, the incremental export, and the full export for static tables."""

    table: str
    run: Callable[[Lake, Export, Export], None]


def phone(export):
    return export.landing_stream(ACCELEROMETER)


def device(export):
    return export.landing_stream(STEP_TRAINER)


STREAM_CASES = {
    "stream_accelerometer_trusted": StreamCase(
        "accelerometer_trusted",
        lambda lake, incoming, full: zones.follow_phone_readings(
            lake, phone(incoming), full.customers
        ),
    ),
    "stream_customer_curated": StreamCase(
        "customer_curated",
        lambda lake, incoming, full: zones.follow_curated_customers(
            lake, phone(incoming), full.customers
        ),
    ),
    "stream_step_trainer_trusted": StreamCase(
        "step_trainer_trusted",
        lambda lake, incoming, full: zones.follow_device_readings(
            lake,
            device(incoming),
            curated_customers(full.customers, full.phone_readings),
        ),
    ),
    "stream_machine_learning_curated": StreamCase(
        "machine_learning_curated",
        lambda lake, incoming, full: zones.follow_training_rows(
            lake, device(incoming), phone(incoming), full.customers
        ),
    ),
    "stream_distinct_readings": StreamCase(
        "step_trainer_distinct",
        lambda lake, incoming, full: ingest.drop_resent_readings(
            lake, device(incoming)
        ),
    ),
    "stream_hourly_consent_monitor": StreamCase(
        "hourly_consent",
        lambda lake, incoming, full: monitors.monitor_hourly_consent(
            lake, phone(incoming), full.customers
        ),
    ),
    "stream_device_sessions": StreamCase(
        "device_sessions",
        lambda lake, incoming, full: monitors.monitor_device_sessions(
            lake, device(incoming)
        ),
    ),
    "stream_consent_state": StreamCase(
        "consent_changes",
        lambda lake, incoming, full: monitors.monitor_consent(
            lake, read_records(incoming.lines_stream(CUSTOMER), CUSTOMER)
        ),
    ),
}


def fail_before_commit(patch):
    """Make every stream fail after a micro-batch writes its output but before Spark commits it."""

    def run_failing_stream(lake, name, stream, tables, handle):
        def handle_then_fail(batch):
            handle(batch)
            raise RuntimeError("power cut")

        batches.run_stream(lake, name, stream, tables, handle_then_fail)

    for module in (ingest, monitors, scores, zones):
        patch.setattr(module, "run_stream", run_failing_stream)


def deliver_with_restart(lake, folder, run):
    """Stream randomly ordered edge-case rows in two halves; fail and restart during the second."""
    tables = {
        name: random.Random(7).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    export = Export(
        lake.spark, append_to_export(folder, {n: r[::2] for n, r in tables.items()})
    )
    run(export)
    append_to_export(folder, {name: rows[1::2] for name, rows in tables.items()})
    with pytest.MonkeyPatch.context() as patch:
        fail_before_commit(patch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run(export)
    run(export)
    before = list_data_files(lake, ".")
    run(export)
    assert list_data_files(lake, ".") == before


@pytest.mark.parametrize(
    "name", ["stream_hourly_consent_monitor", "stream_device_sessions"]
)
def test_batch_over_date_limit_recomputes_all_partitions(
    name, lake, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "MAX_LISTED", 1)
    case = STREAM_CASES[name]
    deliver_with_restart(lake, tmp_path, lambda export: case.run(lake, export, odd))
    result = lake.read(case.table).drop(*lake.layout(case.table).partition_by)
    assert_matches_sql(result, load_query_sql("streaming", name), odd.folder)


def test_ingest_processes_every_line_exactly_once(lake, odd, tmp_path):
    def run_ingest(export):
        ingest.ingest_lines(
            lake, {source: export.lines_stream(source) for source in SOURCES}
        )

    deliver_with_restart(lake, tmp_path, run_ingest)
    expected_ledger = load_query_sql("streaming", "stream_landing_ingest")
    assert_matches_sql(ingest.read_ledger(lake), expected_ledger, odd.folder)
    for source in SOURCES:
        register_landing(lake, source)
        assert_same_rows(lake.read(source.landing_table), odd.delivered(source))
        lines = odd.lines(source)
        malformed = classify_lines(lines, source).filter("status = 'malformed'")
        quarantined = lake.read("landing_malformed_lines").filter(
            f"source = '{source.name}'"
        )
        assert_same_rows(quarantined.drop("source"), malformed.select(*lines.columns))


@pytest.mark.parametrize(
    ("name", "module", "stored_rows"),
    [
        ("stream_distinct_readings", ingest, 1),
        ("stream_machine_learning_curated", zones, 2),
    ],
)
def test_late_reading_joins_only_nearby_rows_instead_of_full_day(
    spark, lake, tmp_path, monkeypatch, name, module, stored_rows
):
    timestamps = range(0, DAY_MS, MINUTE_MS)
    join_stats = []
    full_day_tables = {
        "customer_landing": [(None, "ann", None, None, "a", None, None, 1, None, None)],
        "accelerometer_landing": [("ann", ts, 0.0, 0.0, 0.0) for ts in timestamps],
        "step_trainer_landing": [(ts, "a", 1) for ts in timestamps],
    }
    export = Export(spark, append_to_export(tmp_path, full_day_tables))
    STREAM_CASES[name].run(lake, export, export)

    def keep_sharing_spy(*args):
        nearby = keep_sharing(*args)
        join_stats.append((nearby.count(), "hashpartitioning" in physical_plan(nearby)))
        return nearby

    monkeypatch.setattr(module, "keep_sharing", keep_sharing_spy)
    append_to_export(tmp_path, {"step_trainer_landing": [(timestamps[9], "a", 2)]})
    STREAM_CASES[name].run(lake, export, export)
    assert join_stats == [(stored_rows, False)]
    assert lake.read(STREAM_CASES[name].table).count() == len(timestamps) + 1


def test_consent_updates_do_not_rewrite_files_until_compaction(spark, lake, tmp_path):
    def ingest_customers(date, consent, emails):
        records = [
            (None, e, None, None, None, None, date, consent, None, None) for e in emails
        ]
        export = Export(
            spark, append_to_export(tmp_path, {"customer_landing": records})
        )
        monitors.monitor_consent(lake, export.landing_stream(CUSTOMER), compact_every=3)
        return list_data_files(lake, "monitors").items()

    assert ingest_customers(1, 1, "abc") < ingest_customers(2, None, "a")
    ingest_customers(3, None, "d")
    states = lake.read("consent_changes").select("email", "consent_state")
    assert_same_rows(
        states, [("a", "withdrawn"), ("b", "given"), ("c", "given"), ("d", "none")]
    )


def test_landing_stream_includes_loaded_ingested_and_raw_file_rows(
    spark, lake, tmp_path
):
    reading_template = '{"serialNumber":"a","sensorReadingTime":%d}'
    tables = {
        "step_trainer_landing": [(1, "a", 0)],
        "step_trainer_lines": [("f", 1, 0, reading_template % 2)],
    }
    export = Export(spark, append_to_export(tmp_path, tables))
    register_landing(lake, STEP_TRAINER, loaded=export)
    ingest.drop_resent_readings(lake, stream_landing(lake, STEP_TRAINER))
    ingest.ingest_lines(lake, {STEP_TRAINER: export.lines_stream(STEP_TRAINER)})
    (lake.root / "step_trainer/landing/new.json").write_text(reading_template % 3)
    ingest.drop_resent_readings(lake, stream_landing(lake, STEP_TRAINER))
    assert sorted(row[0] for row in lake.read("step_trainer_distinct").collect()) == [
        1,
        2,
        3,
    ]


def test_late_reading_merges_sessions_spanning_multiple_days(spark, lake, tmp_path):
    def ingest_readings(timestamps):
        append_to_export(
            tmp_path, {"step_trainer_landing": [(ts, "a", 1) for ts in timestamps]}
        )
        monitors.monitor_device_sessions(lake, device(Export(spark, str(tmp_path))))
        return lake.read("device_sessions").drop("serialnumber", "within_date")

    long_session = range(MIDNIGHT - 2 * DAY_MS, MIDNIGHT + 4 * MINUTE_MS, MINUTE_MS)
    after_gap = MIDNIGHT + 5 * MINUTE_MS
    next_week = MIDNIGHT + 7 * DAY_MS + 5 * MINUTE_MS
    assert ingest_readings([*long_session, after_gap, next_week]).count() == 3
    unaffected_files = list_data_files(
        lake, "monitors/device_sessions/within_date=2024-03-25"
    )

    late_timestamps = [MIDNIGHT + 4 * MINUTE_MS, MIDNIGHT - DAY_MS // 2]
    merged_session = (long_session[0], after_gap, len(long_session) + 3)
    assert_same_rows(
        ingest_readings(late_timestamps), [merged_session, (next_week, next_week, 1)]
    )
    assert (
        unaffected_files
        and unaffected_files.items() <= list_data_files(lake, "monitors").items()
    )


def test_landing_file_with_old_modification_time_is_not_skipped(lake):
    reading_template = '{"serialNumber":"a","sensorReadingTime":%d}'
    (lake.root / "step_trainer/landing/new.json").write_text(reading_template % 1)
    ingest.drop_resent_readings(lake, stream_landing(lake, STEP_TRAINER))
    (lake.root / "step_trainer/landing/restored/day=01/old.json").write_text(
        reading_template % 2
    )
    os.utime(max(list_data_files(lake, "step_trainer/landing")), (1e9, 1e9))
    ingest.drop_resent_readings(lake, stream_landing(lake, STEP_TRAINER))
    assert lake.read("step_trainer_distinct").count() == 2


def test_new_stream_rejects_table_written_by_batch_job(lake, odd):
    lake.publish(
        Table("accelerometer_trusted", "accelerometer/trusted"), odd.phone_readings
    )
    with pytest.raises(ValueError, match="did not write"):
        zones.follow_phone_readings(lake, phone(odd), odd.customers)


def test_stream_resumes_after_rewrite_but_fails_after_rebuild(lake, odd):
    def run_phone_stream():
        zones.follow_phone_readings(lake, phone(odd), odd.customers)

    run_phone_stream()
    lake.rewrite(ACCELEROMETER_TRUSTED, lake.read("accelerometer_trusted").limit(3))
    run_phone_stream()
    assert lake.read("accelerometer_trusted").count() == 3
    lake.publish(ACCELEROMETER_TRUSTED, odd.phone_readings)
    with pytest.raises(ValueError, match="was replaced"):
        run_phone_stream()
