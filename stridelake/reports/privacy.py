"""Per-person privacy reports for data subject access requests and consent audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT, has_consent
from stridelake.functions.keys import normalize_key
from stridelake.operators.alignment import (
    PHONE_KEY,
    device_links,
    prepare_phone_readings,
)
from stridelake.operators.skew import lookup_join
from stridelake.operators.versions import group_by_person, consent_state
from stridelake.plans.zones import training_rows


def build_data_inventory(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each registered person's consent state and row counts per dataset.

    Readings from a shared device are counted for each of its owners.
    """

    def count_by_key(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.groupBy(normalize_key(key)).agg(F.count("*").alias(alias))

    people = group_by_person(customers).agg(
        consent_state(has_consent()).alias("consent_state"),
        F.count("*").alias("customer_records"),
    )
    readings_per_device = count_by_key(device_readings, "serialnumber", "readings")
    device_stats = (
        lookup_join(
            device_links(customers), readings_per_device, "serialnumber", "left"
        )
        .groupBy("user_email")
        .agg(F.count("*").alias("devices"), F.sum("readings").alias("device_readings"))
    )
    aligned = training_rows(device_readings, phone_readings, customers)
    return (
        people.withColumnRenamed("email", "user_email")
        .join(
            count_by_key(phone_readings, "user_email", "phone_readings"),
            "user_email",
            "left",
        )
        .join(device_stats, "user_email", "left")
        .join(
            count_by_key(aligned, "user_email", "training_rows"), "user_email", "left"
        )
        .fillna(0)
    )


def find_readings_outside_consent(
    phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find people with trusted readings from before they consented or after they withdrew.

    The zones contain such readings because they only check whether any record has a consent date.
    A withdrawal is effective from its record's date until that of the next consenting record.
    It takes precedence over a consenting record with the same date, and has no lower bound if its
    date is null. ``withdrawn_ms`` is the person's first dated withdrawal.
    """
    periods = _consent_periods(customers)
    phone_times = prepare_phone_readings(phone_readings).select(*PHONE_KEY)
    timestamp = F.col("timestamp_ms")

    def is_within_gap(gap: Column) -> Column:
        has_started = gap["start"].isNull() | (timestamp >= gap["start"])
        return has_started & (gap["end"].isNull() | (timestamp < gap["end"]))

    return (
        lookup_join(phone_times, periods, "user_email")
        .groupBy("user_email", "consent_ms", "withdrawn_ms")
        .agg(
            F.count("*").alias("trusted_readings"),
            F.count_if(timestamp < F.col("consent_ms")).alias("before_consent"),
            F.count_if(F.exists("gaps", is_within_gap)).alias("after_withdrawal"),
        )
        .filter(F.col("before_consent") + F.col("after_withdrawal") > 0)
    )


def _consent_periods(customers: DataFrame) -> DataFrame:
    """Return the first consent time and withdrawal ``gaps`` of everyone who ever consented."""
    versions = customers.groupBy(
        normalize_key("email", "user_email"), "lastupdatedate"
    ).agg(
        F.min(RESEARCH_CONSENT).alias("consent_ms"),
        F.bool_and(has_consent()).alias("consents"),
    )
    window = Window.partitionBy("user_email").orderBy("lastupdatedate")
    is_withdrawn = F.col("is_out")
    updated_at = F.col("lastupdatedate")
    has_consented = F.count("consent_ms").over(window) > 0
    gap = F.struct(
        updated_at.alias("start"), F.lead(updated_at).over(window).alias("end")
    )
    return (
        versions.withColumn("is_out", ~F.col("consents") & has_consented)
        .withColumn(
            "consent_ms", F.min("consent_ms").over(Window.partitionBy("user_email"))
        )
        .withColumn("was_out", F.lag(is_withdrawn).over(window))
        .filter(
            F.col("consent_ms").isNotNull() & ~is_withdrawn.eqNullSafe(F.col("was_out"))
        )
        .withColumn("gap", F.when(is_withdrawn, gap))
        .groupBy("user_email", "consent_ms")
        .agg(
            F.min("gap.start").alias("withdrawn_ms"),
            F.collect_list("gap").alias("gaps"),
        )
    )
