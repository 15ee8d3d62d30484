"""Incremental aggregates that handle late-arriving data: hourly counts, sessions and consent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT, has_consent
from stridelake.functions.keys import normalize_key
from stridelake.functions.measures import SESSION_GAP_MS
from stridelake.functions.times import HOUR_MS, bucket_start, utc_date
from stridelake.operators import sessions
from stridelake.operators.alignment import DEVICE_KEY, prepare_device_readings
from stridelake.operators.partitions import Touched
from stridelake.operators.versions import group_by_person, consent_state, latest_record
from stridelake.plans.zones import consenting_people
from stridelake.sources.lake import Lake, Table
from stridelake.sources.scratch import cached
from stridelake.streaming.batches import MicroBatch, run_stream

HOURLY_CONSENT = Table("hourly_consent", "monitors/hourly_consent")
HOURLY_PEOPLE = Table(
    "hourly_people", "monitors/hourly_people", partition_by=("reading_date",)
)
DEVICE_SESSIONS = Table(
    "device_sessions", "monitors/device_sessions", partition_by=("within_date",)
)
CONSENT_CHANGES = Table("consent_changes", "monitors/consent_changes")

_CONSENT_COLUMNS = ["lastupdatedate", RESEARCH_CONSENT]


def monitor_hourly_consent(
    lake: Lake, phone_stream: DataFrame, customers: DataFrame
) -> None:
    """Maintain ``hourly_consent``: total readings, trusted readings and people per event-time hour.

    An exact distinct count of people requires per-person state. ``hourly_people`` stores it, with
    one row per hour and consenting person, plus a null-person row for the hour's other readings.
    """
    people = consenting_people(customers).withColumn("person", F.col("user_email"))
    hour_start = bucket_start("timestamp_ms", HOUR_MS).alias("hour_start_ms")
    reading_date = utc_date("hour_start_ms")
    total_readings = F.sum("readings").alias("readings")
    trusted_count = F.when(F.col("person").isNotNull(), F.col("readings")).otherwise(0)

    def process_batch(batch: MicroBatch) -> None:
        counts = batch.rows.groupBy(normalize_key("user_email"), hour_start).agg(
            F.count("*").alias("readings")
        )
        with cached(counts.withColumn("reading_date", reading_date)) as incoming:
            affected_dates = Touched.by(incoming, F.col("reading_date"))
            existing = batch.stored(HOURLY_PEOPLE, affected_dates)
            enriched = incoming.join(people, "user_email", "left").drop("user_email")
            grouped = existing.unionByName(enriched).groupBy(
                "reading_date", "hour_start_ms", "person"
            )
            person_counts = batch.overwrite(HOURLY_PEOPLE, grouped.agg(total_readings))
        updated_hours = person_counts.groupBy("hour_start_ms").agg(
            total_readings,
            F.sum(trusted_count).alias("trusted_readings"),
            F.count("person").alias("trusted_people"),
        )
        unchanged_hours = batch.lake.read(HOURLY_CONSENT.name).filter(
            ~affected_dates.includes(reading_date)
        )
        batch.overwrite(HOURLY_CONSENT, unchanged_hours.unionByName(updated_hours))

    table_schemas = {
        HOURLY_PEOPLE: "hour_start_ms bigint, person string, readings bigint, reading_date date",
        HOURLY_CONSENT: "hour_start_ms bigint, readings bigint, trusted_readings bigint,"
        " trusted_people bigint",
    }
    stream = phone_stream.select("user_email", "timestamp_ms").dropna(
        subset="timestamp_ms"
    )
    run_stream(lake, HOURLY_CONSENT.name, stream, table_schemas, process_batch)


def monitor_device_sessions(lake: Lake, device_stream: DataFrame) -> None:
    """Maintain ``device_sessions``, where a late reading may extend a session or merge two.

    Sessions well inside a single day are partitioned by that date. The few near midnight go to the
    null partition. A new reading can only affect sessions in its own date partition or the null
    partition, so a batch rewrites only those.
    """
    is_within_day = sessions.enclosing_day(SESSION_GAP_MS).isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        affected_dates = Touched.by(
            batch.rows, utc_date("sensorreadingtime")
        ).with_null()
        existing = sessions.split_at_midnight(
            batch.stored(DEVICE_SESSIONS, affected_dates), "serialnumber"
        )
        incoming = sessions.reading_spans(batch.rows, *DEVICE_KEY, SESSION_GAP_MS)
        merged = sessions.merge_spans(
            existing.unionByName(incoming), "serialnumber", SESSION_GAP_MS
        )
        updated_sessions = merged.withColumn(
            "within_date", F.when(is_within_day, utc_date("start_ms"))
        )
        batch.revise(DEVICE_SESSIONS, affected_dates, updated_sessions)

    schema = "serialnumber string, start_ms bigint, end_ms bigint, readings bigint, within_date date"
    stream = prepare_device_readings(device_stream).select(*DEVICE_KEY)
    run_stream(
        lake, DEVICE_SESSIONS.name, stream, {DEVICE_SESSIONS: schema}, process_batch
    )


def monitor_consent(
    lake: Lake, customer_stream: DataFrame, compact_every: int = 32
) -> None:
    """Maintain ``consent_changes``, the changelog that ``get_current_consent`` merges on read.

    Each batch upserts by appending one row per person in the batch, leaving others untouched.
    Every ``compact_every`` batches, the table is compacted to one row per person. Duplicate rows
    do not affect the result, so a batch is safe to replay.
    """

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.withColumn("consent_state", F.lit("none"))
        batch.lake.append(CONSENT_CHANGES, _aggregate_consent_state(incoming))
        if (batch.number + 1) % compact_every == 0:
            batch.lake.rewrite(CONSENT_CHANGES, get_current_consent(batch.lake))

    schema = f"email string, lastupdatedate bigint, {RESEARCH_CONSENT} bigint, consent_state string"
    stream = customer_stream.select("email", *_CONSENT_COLUMNS)
    run_stream(lake, "consent_state", stream, {CONSENT_CHANGES: schema}, process_batch)


def get_current_consent(lake: Lake) -> DataFrame:
    """Return each person's ``consent_state``: ``given``, ``withdrawn`` or ``none``.

    The latest record takes precedence. An older record never replaces it, but can show prior
    consent, which distinguishes ``withdrawn`` from ``none``.
    """
    return _aggregate_consent_state(lake.read(CONSENT_CHANGES.name))


def _aggregate_consent_state(changes: DataFrame) -> DataFrame:
    state = consent_state(has_consent() | (F.col("consent_state") == "withdrawn"))
    latest = latest_record(_CONSENT_COLUMNS)
    person_states = group_by_person(changes).agg(
        latest.alias("latest"), state.alias("consent_state")
    )
    return person_states.select("email", "latest.*", "consent_state")
