"""Latest record, SCD Type 2 history and consent state for versioned customer records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT, has_consent
from stridelake.functions.keys import normalize_key


def latest_record(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of ``columns`` from the record with the latest ``lastupdatedate``.

    Null dates rank as oldest. Ties conservatively prefer a record without consent, then the
    smallest by ``columns``. The result is unaffected by row order or duplicates, so it can be
    merged incrementally with later records.
    """
    # Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
    sort_key = F.struct(
        F.isnull("lastupdatedate"),
        F.bitwise_not("lastupdatedate"),
        has_consent(),
        F.struct(*columns).alias("record"),
    )
    return F.min(sort_key)["record"]


def build_scd2_history(customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one version per ``email_key`` and ``lastupdatedate``.

    Ties are resolved by ``latest_record``. Each version is valid until ``valid_to_ms``, which is
    null for the current version. ``consent_change`` is ``given`` or ``withdrawn`` when consent
    differs from the previous version.
    """
    versions = (
        customers.filter(F.col("email").isNotNull())
        .groupBy(
            normalize_key("email", "email_key"), F.col("lastupdatedate").alias("_since")
        )
        .agg(latest_record(customers.columns).alias("record"))
        .select("email_key", "record.*")
    )
    version_window = Window.partitionBy("email_key").orderBy("lastupdatedate")
    had_consent = F.lag(has_consent(), default=False).over(version_window)
    consent_change = F.when(has_consent(), "given").otherwise("withdrawn")
    return versions.select(
        "*",
        F.lead("lastupdatedate").over(version_window).alias("valid_to_ms"),
        F.when(has_consent() != had_consent, consent_change).alias("consent_change"),
    )


def consent_state(ever_consented: Column) -> Column:
    """Aggregate a person's records to a consent state: ``given``, ``withdrawn`` or ``none``.

    The latest record determines the state. If it has no consent, the state is ``withdrawn`` only
    when ``ever_consented`` is true for at least one record.
    """
    latest_consent = latest_record([RESEARCH_CONSENT])[RESEARCH_CONSENT]
    state = F.when(latest_consent.isNotNull(), "given")
    return state.when(F.bool_or(ever_consented), "withdrawn").otherwise("none")


def group_by_person(customers: DataFrame) -> GroupedData:
    """Group customer records by normalized ``email``, excluding null emails."""
    return customers.filter(F.col("email").isNotNull()).groupBy(normalize_key("email"))


def find_withdrawn_people(customers: DataFrame) -> DataFrame:
    """Return the normalized ``email`` of everyone whose latest record lacks their prior consent."""
    consent_states = group_by_person(customers).agg(
        consent_state(has_consent()).alias("state")
    )
    return consent_states.filter(F.col("state") == "withdrawn").select("email")
