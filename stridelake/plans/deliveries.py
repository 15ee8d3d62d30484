"""Idempotent steps for loading a delivery into individual tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT
from stridelake.functions.keys import normalize_key
from stridelake.functions.measures import AXES
from stridelake.functions.times import MINUTE_MS, time_bucket
from stridelake.operators.bags import null_safe_anti_join
from stridelake.operators.matching import (
    anti_join_by_key,
    semi_join_by_key,
    keep_sharing,
)
from stridelake.operators.skew import lookup_join
from stridelake.operators.versions import latest_record, build_scd2_history
from stridelake.plans.zones import (
    ACCELEROMETER_TRUSTED,
    trusted_customers,
    trusted_phone_readings,
)
from stridelake.sources.lake import Lake, Table
from stridelake.sources.records import classify_delivery
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, Source
from stridelake.sources.scratch import cached, materialize

QUARANTINE = Table("landing_quarantine", "quarantine")
CUSTOMER_LATEST = Table("customer_latest", "customer/latest")
CUSTOMER_HISTORY = Table("customer_history", "customer/history")

# Columns that identify duplicate phone readings; "person" is the normalized email.
_READING_DEDUP_KEY = ("person", "timestamp_ms", *AXES)


def accepted_table(source: Source) -> Table:
    """Return the table where ``quarantine_delivery`` writes a source's schema-valid records."""
    return Table(f"{source.name}_accepted", f"{source.name}/accepted")


def quarantine_delivery(lake: Lake, lines: Mapping[Source, DataFrame]) -> None:
    """Route a delivery's lines to ``<source>_accepted`` or ``landing_quarantine``.

    Lines that match their schema become typed rows. Invalid lines are stored raw with their
    location and rejection reason. Blank lines are skipped. Each line is parsed once.
    """
    status = F.col("status")
    with cached(classify_delivery(lines)) as parsed:
        rejected = parsed.filter(~status.isin("ok", "blank")).withColumnRenamed(
            "status", "reason"
        )
        lineage_columns = "source", "file_path", "line_no"
        lake.publish(
            QUARANTINE, rejected.select(*lineage_columns, "reason", "raw_line")
        )
        for source in lines:
            accepted = parsed.filter(
                (F.col("source") == source.name) & (status == "ok")
            )
            lake.publish(accepted_table(source), accepted.select(*source.columns))


def initialize_customer_latest(lake: Lake, customers: DataFrame) -> None:
    """Write ``customer_latest`` with the latest record for each ``email_key``."""
    grouped = _with_email_key(customers).groupBy("email_key")
    latest = grouped.agg(latest_record(CUSTOMER.columns).alias("latest"))
    outcome = F.lit("unchanged").alias("outcome")
    lake.publish(CUSTOMER_LATEST, latest.select("email_key", "latest.*", outcome))


def upsert_customers(lake: Lake, incoming: DataFrame) -> None:
    """Upsert customer records into ``customer_latest``, ignoring stale and duplicate records.

    ``outcome`` records the result of this upsert for each person: inserted, updated or unchanged.
    """
    existing = lake.read(CUSTOMER_LATEST.name)
    existing_record = F.when(F.col("outcome").isNotNull(), F.struct(*CUSTOMER.columns))
    merged = (
        existing.unionByName(_with_email_key(incoming), allowMissingColumns=True)
        .groupBy("email_key")
        .agg(
            latest_record(CUSTOMER.columns).alias("latest"),
            F.max(existing_record).alias("before"),
        )
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.col("latest"), "unchanged")
        .otherwise("updated")
    )
    lake.rewrite(
        CUSTOMER_LATEST,
        merged.select("email_key", "latest.*", outcome.alias("outcome")),
    )


def initialize_customer_history(lake: Lake, customers: DataFrame) -> None:
    """Write ``customer_history`` with every customer version and its validity period."""
    lake.publish(CUSTOMER_HISTORY, build_scd2_history(customers))


def merge_customer_history(lake: Lake, incoming: DataFrame) -> None:
    """Merge records into ``customer_history``, placing late-arriving versions chronologically.

    History is recomputed only for customers in the delivery. The merge is idempotent.
    """
    existing = lake.read(CUSTOMER_HISTORY.name)
    incoming = materialize(incoming)
    affected = semi_join_by_key(existing, "email", incoming, "email").select(
        *CUSTOMER.columns
    )
    unaffected = anti_join_by_key(existing, "email", incoming, "email")
    lake.rewrite(
        CUSTOMER_HISTORY,
        unaffected.unionByName(build_scd2_history(affected.union(incoming))),
    )


def merge_phone_readings(
    lake: Lake, incoming: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate incoming trusted readings and append the new ones to ``accelerometer_trusted``.

    Existing readings are pruned to the delivery's people and minute buckets before comparison.
    Returns the updated table, with ``added`` set to true on the new rows.
    """
    candidates = materialize(
        _with_person_key(trusted_phone_readings(incoming, customers))
        .groupBy(*_READING_DEDUP_KEY)
        .agg(F.min("user_email").alias("user_email"))
    )
    bucket_hash = F.xxhash64("person", time_bucket("timestamp_ms", MINUTE_MS))
    existing = _with_person_key(lake.read(ACCELEROMETER_TRUSTED.name))
    pruned = keep_sharing(existing, bucket_hash, candidates, bucket_hash)
    inserts = materialize(
        null_safe_anti_join(candidates, pruned, _READING_DEDUP_KEY).select(
            *ACCELEROMETER.columns
        )
    )
    lake.append(ACCELEROMETER_TRUSTED, inserts)

    reading = F.struct(*ACCELEROMETER.columns).alias("reading")
    merged = lake.read(ACCELEROMETER_TRUSTED.name).select(reading)
    flagged = lookup_join(
        merged, inserts.select(reading, F.lit(True).alias("added")), "reading", "left"
    )
    return flagged.select("reading.*", F.col("added").isNotNull().alias("added"))


def backfill_late_consent(
    lake: Lake, phone_readings: DataFrame, customers: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Backfill ``accelerometer_trusted`` with the landing readings of newly consenting customers.

    Incremental loads dropped these readings on arrival. ``customers`` holds the existing customer
    records and ``incoming`` the new ones. Returns the readings, including any already appended.
    """
    consents = trusted_customers(incoming).select("email", RESEARCH_CONSENT)
    new_consents = materialize(
        anti_join_by_key(consents, "email", trusted_customers(customers), "email")
    )
    backfill = materialize(trusted_phone_readings(phone_readings, new_consents))
    existing = semi_join_by_key(
        lake.read(ACCELEROMETER_TRUSTED.name), "user_email", new_consents, "email"
    )
    missing = null_safe_anti_join(
        _with_person_key(backfill), _with_person_key(existing), _READING_DEDUP_KEY
    )
    lake.append(ACCELEROMETER_TRUSTED, missing.drop("person"))
    return backfill


def _with_email_key(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("email").isNotNull()).select(
        normalize_key("email", "email_key"), "*"
    )


def _with_person_key(phone_readings: DataFrame) -> DataFrame:
    return phone_readings.select("*", normalize_key("user_email", "person"))
