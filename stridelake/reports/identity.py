"""Identity resolution reports: conflicting customer records and shared or unregistered devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.consent import has_consent
from stridelake.functions.keys import normalize_key
from stridelake.operators.alignment import (
    device_links,
    prepare_device_readings,
    prepare_phone_readings,
)
from stridelake.operators.components import connected_components
from stridelake.operators.matching import distinct_keys, join_by_key
from stridelake.operators.named_sql import run_sql_with_tables
from stridelake.operators.overlaps import count_overlaps
from stridelake.operators.skew import lookup_join
from stridelake.plans.zones import curated_devices, trusted_phone_readings
from stridelake.reports.consent import aggregate_consent_by_key
from stridelake.sources.scratch import materialize

_DEVICES_PER_PERSON_SQL = """
WITH owned AS (
    SELECT DISTINCT lower(email) AS email, lower(serialnumber) AS device
    FROM people
    WHERE email IS NOT NULL AND sharewithresearchasofdate IS NOT NULL
),
used AS (
    -- The hint lets Spark split the join below where one serial number has very many owners.
    SELECT /*+ REBALANCE */ lower(serialnumber) AS device, count(*) AS reading_count
    FROM readings
    GROUP BY ALL
)
SELECT email, count(device) AS devices, coalesce(sum(reading_count), 0) AS step_readings
FROM owned LEFT JOIN used USING (device)
GROUP BY email
"""


def devices_per_person(customers: DataFrame, device_readings: DataFrame) -> DataFrame:
    """Count the devices and device readings of each consenting person."""
    tables = {"people": customers, "readings": device_readings}
    return run_sql_with_tables(customers.sparkSession, _DEVICES_PER_PERSON_SQL, tables)


def find_conflicting_records(customers: DataFrame) -> DataFrame:
    """Find people with conflicting records, which fan out training rows or disagree on consent."""
    consenting = F.col("consenting_versions")
    versions = F.col("versions")
    return (
        customers.filter(F.col("email").isNotNull())
        .groupBy(*customers.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(normalize_key("email"))
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("versions"),
            F.count_distinct(normalize_key("serialnumber")).alias("devices"),
            F.count_if(has_consent()).alias("consenting_versions"),
        )
        .filter(versions > 1)
        .withColumn("consent_disagrees", (consenting > 0) & (consenting < versions))
    )


def find_shared_devices(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find shared devices; flag ``at_risk`` if readings are trusted but an owner never consented."""
    shared_devices = (
        join_by_key(
            device_links(customers),
            "user_email",
            aggregate_consent_by_key(customers, "email"),
            "email",
        )
        .groupBy("serialnumber")
        .agg(
            F.count("*").alias("people"),
            F.count_if(~F.col("consents")).alias("people_without_consent"),
        )
        .filter(F.col("people") > 1)
    )
    trusted_counts = (
        device_readings.groupBy(normalize_key("serialnumber"))
        .agg(F.count("*").alias("trusted_readings"))
        .join(curated_devices(customers, phone_readings), "serialnumber", "semi")
    )
    at_risk = (F.col("people_without_consent") > 0) & (F.col("trusted_readings") > 0)
    joined = shared_devices.join(trusted_counts, "serialnumber", "left").fillna(
        {"trusted_readings": 0}
    )
    return joined.withColumn("at_risk", at_risk)


def find_linked_groups(customers: DataFrame) -> DataFrame:
    """Group people into connected components, linked transitively by shared devices.

    Each device is represented by its owner with the lowest email, and every other owner gets one
    edge to that person. A single-owner device therefore adds no edge between people, and a
    default serial number causes no pairwise explosion.
    """
    links = device_links(customers).drop("records")
    representatives = links.groupBy("serialnumber").agg(
        F.min("user_email").alias("email")
    )
    edges = lookup_join(links, representatives, "serialnumber").select(
        "user_email", "email"
    )
    components = connected_components(edges).toDF("email", "root")
    members = materialize(
        aggregate_consent_by_key(customers, "email")
        .join(components, "email", "left")
        .join(
            representatives.groupBy("email").agg(F.count("*").alias("devices")),
            "email",
            "left",
        )
        .select(
            "email",
            F.coalesce("root", "email").alias("group_email"),
            "devices",
            "consents",
        )
        .fillna({"devices": 0})
    )
    group_stats = members.groupBy("group_email").agg(
        F.count("*").alias("group_people"),
        F.sum("devices").alias("group_devices"),
        F.count_if("consents").alias("group_consenting"),
    )
    joined = lookup_join(
        members.select("email", "group_email"), group_stats, "group_email"
    )
    return joined.select("email", *group_stats.columns)


def suggest_owners(
    device_readings: DataFrame,
    phone_readings: DataFrame,
    customers: DataFrame,
    min_overlap: int = 5,
) -> DataFrame:
    """Match each unregistered device to the consenting person whose phone shares most timestamps.

    ``candidates`` counts the people who share at least ``min_overlap`` timestamps with the device.
    """
    device = prepare_device_readings(device_readings).filter(
        F.col("serialnumber") != ""
    )
    device = device.select("serialnumber", F.col("sensorreadingtime").alias("instant"))
    registered = distinct_keys(customers, "serialnumber")
    unregistered = distinct_keys(device, "serialnumber").join(
        registered, "serialnumber", "anti"
    )
    device = materialize(
        lookup_join(device, materialize(unregistered), "serialnumber").distinct()
    )
    phone = prepare_phone_readings(trusted_phone_readings(phone_readings, customers))
    phone = phone.select("user_email", F.col("timestamp_ms").alias("instant"))
    phone = lookup_join(phone, device.select("instant").distinct(), "instant", "semi")

    overlaps = count_overlaps(
        device, materialize(phone.distinct()), "instant", min_overlap
    )
    best_match = F.min_by("user_email", F.struct(-F.col("overlap"), "user_email"))
    return overlaps.groupBy("serialnumber").agg(
        best_match.alias("user_email"),
        F.max("overlap").alias("shared_instants"),
        F.count("*").alias("candidates"),
    )
