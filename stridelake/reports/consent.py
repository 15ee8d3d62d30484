"""Consent reports: which people and readings pass the consent filters, and why others fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT, has_consent
from stridelake.functions.keys import normalize_key
from stridelake.functions.times import utc_date
from stridelake.operators.alignment import (
    DEVICE_KEY,
    PHONE_KEY,
    join_on_timestamp,
    device_links,
    pack_times,
    tag_with_devices,
    prepare_phone_readings,
)
from stridelake.operators.bags import union_all
from stridelake.operators.matching import (
    distinct_keys,
    anti_join_by_key,
    join_by_key,
    semi_join_by_key,
)
from stridelake.operators.versions import group_by_person
from stridelake.plans.zones import consenting_people, curated_devices, trusted_customers
from stridelake.sources.scratch import materialize

_SHARING_CHOICES = {
    "with_research": RESEARCH_CONSENT,
    "with_public": "sharewithpublicasofdate",
    "with_friends": "sharewithfriendsasofdate",
}


def find_missing_consent(customers: DataFrame) -> DataFrame:
    """Return records rejected by the consent filter, flagging people who consent on another."""
    consenting = consenting_people(customers).withColumn(
        "consents_elsewhere", F.lit(True)
    )
    rejected = join_by_key(
        customers.filter(~has_consent()), "email", consenting, "user_email", "left"
    )
    return rejected.fillna({"consents_elsewhere": False})


def customers_without_readings(
    customers: DataFrame, phone_readings: DataFrame
) -> DataFrame:
    """Return consenting records that are not curated for lack of a timestamped phone reading."""
    timestamped = prepare_phone_readings(phone_readings)
    return anti_join_by_key(
        trusted_customers(customers), "email", timestamped, "user_email"
    )


def readings_since_consent(
    phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Apply strict consent: keep phone readings at or after the person's first ``consent_ms``."""
    people = group_by_person(trusted_customers(customers))
    first_consent = people.agg(F.min(RESEARCH_CONSENT).alias("consent_ms"))
    joined = join_by_key(phone_readings, "user_email", first_consent, "email")
    return joined.filter(F.col("timestamp_ms") >= F.col("consent_ms"))


def phone_reading_outcomes(
    phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count landing phone readings by date and outcome: trusted, or the rejection reason."""
    reading_counts = phone_readings.groupBy(
        normalize_key("user_email", "email"),
        utc_date("timestamp_ms").alias("reading_date"),
        F.isnull("timestamp_ms").alias("untimed"),
    ).count()
    outcome = (
        F.when(F.isnull("email"), "no_user")
        .when(F.col("untimed"), "no_time")
        .when(F.isnull("consents"), "unknown_user")
        .when(~F.col("consents"), "no_consent")
        .otherwise("trusted")
    )
    return (
        reading_counts.join(
            aggregate_consent_by_key(customers, "email"), "email", "left"
        )
        .groupBy("reading_date", outcome.alias("outcome"))
        .agg(F.sum("count").alias("readings"))
    )


def find_orphan_devices(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find devices without a curated customer, with the reason and the dropped reading count."""
    reason = (
        F.when(F.isnull("serialnumber"), "no_serial")
        .when(F.isnull("consents"), "unregistered")
        .when(~F.col("consents"), "no_consent")
        .otherwise("no_phone_readings")
    )
    return (
        device_readings.groupBy(normalize_key("serialnumber"))
        .agg(F.count("*").alias("readings"))
        .join(curated_devices(customers, phone_readings), "serialnumber", "anti")
        .join(
            aggregate_consent_by_key(customers, "serialnumber"), "serialnumber", "left"
        )
        .select("serialnumber", reason.alias("reason"), "readings")
    )


def build_consent_funnel(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count the people who reach each funnel stage from registration to the training table."""
    links = device_links(trusted_customers(customers)).drop("records")
    phone_times = materialize(
        pack_times(prepare_phone_readings(phone_readings), *PHONE_KEY, "taken")
    )
    device_times = materialize(pack_times(device_readings, *DEVICE_KEY, "reported"))
    matched_buckets = join_on_timestamp(
        tag_with_devices(phone_times, device_times, links), device_times
    )
    stage_dfs = {
        "registered": distinct_keys(customers, "email", "user_email"),
        "consenting": consenting_people(customers),
        "curated": phone_times,
        "with_device_readings": semi_join_by_key(
            links, "serialnumber", device_times, "serialnumber"
        ),
        "aligned": matched_buckets.filter(F.arrays_overlap("taken", "reported")),
    }
    # Bitmask with one bit per stage. Reaching a stage requires its bit and all lower bits.
    stage_flags = union_all(
        df.select("user_email", F.lit(1 << bit).alias("bits"))
        for bit, df in enumerate(stage_dfs.values())
    )
    bitmasks = stage_flags.groupBy("user_email").agg(F.bit_or("bits").alias("bits"))
    stage_counts = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count_if(
                F.bitwise_not("bits").bitwiseAND((1 << stage_no) - 1) == 0
            ).alias("people"),
        )
        for stage_no, stage in enumerate(stage_dfs, start=1)
    ]
    return bitmasks.agg(F.array(*stage_counts).alias("stages")).select(
        F.inline("stages")
    )


def count_sharing_choices(customers: DataFrame) -> DataFrame:
    """Count the people opted in to each sharing type, by first registration month and overall."""
    people = group_by_person(customers).agg(
        F.min("registrationdate").alias("registered_ms"),
        *(
            F.bool_or(has_consent(column)).alias(name)
            for name, column in _SHARING_CHOICES.items()
        ),
    )
    month = F.substring(utc_date("registered_ms").cast("string"), 1, len("YYYY-MM"))
    counts = [
        F.count("*").alias("people"),
        *(F.count_if(c).alias(c) for c in _SHARING_CHOICES),
    ]
    cohorts = people.groupBy(F.coalesce(month, F.lit("unknown")).alias("cohort")).agg(
        *counts
    )
    return cohorts.union(people.agg(F.lit("all").alias("cohort"), *counts))


def aggregate_consent_by_key(customers: DataFrame, key: str) -> DataFrame:
    """Return whether any record ``consents``, per normalized non-null email or serial number."""
    grouped = customers.filter(F.col(key).isNotNull()).groupBy(normalize_key(key))
    return grouped.agg(F.bool_or(has_consent()).alias("consents"))
