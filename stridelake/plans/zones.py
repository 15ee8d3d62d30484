"""Definitions, storage locations and build jobs for the five zone tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT, has_consent
from stridelake.operators.alignment import (
    align_distinct_readings,
    align_one_per_instant,
    align_readings,
)
from stridelake.operators.matching import distinct_keys, join_by_key, semi_join_by_key
from stridelake.operators.versions import find_withdrawn_people
from stridelake.sources.lake import Lake, Table
from stridelake.sources.scratch import materialize, scratch_scope

CUSTOMER_TRUSTED = Table("customer_trusted", "customer/trusted", "json")
ACCELEROMETER_TRUSTED = Table("accelerometer_trusted", "accelerometer/trusted", "json")
CUSTOMER_CURATED = Table("customer_curated", "customer/curated", "json")
STEP_TRAINER_TRUSTED = Table("step_trainer_trusted", "step_trainer/trusted", "json")
MACHINE_LEARNING_CURATED = Table(
    "machine_learning_curated", "step_trainer/curated", "parquet"
)

TRAINING_INPUTS = ("step_trainer_trusted", "accelerometer_trusted", "customer_curated")

# How the training job handles duplicate readings and customer records.
DEDUP_STRATEGIES = {
    "keep_all": align_readings,
    "distinct_inputs": align_distinct_readings,
    "one_row_per_key": align_one_per_instant,
}

# Empty marker file in the lake root that enables the withdrawal filter.
_WITHDRAWAL_FILTER_MARKER = "_honours_withdrawals"

# File in the lake root that records the deduplication strategy of the last training table build.
_DEDUP_STRATEGY_MARKER = "_training_duplicates"


def trusted_customers(customers: DataFrame) -> DataFrame:
    """Return customer records with research consent, evaluating each record independently."""
    return customers.filter(has_consent())


def consenting_people(customers: DataFrame) -> DataFrame:
    """Return the distinct normalized ``user_email`` of everyone with a consenting record."""
    return distinct_keys(trusted_customers(customers), "email", "user_email")


def trusted_phone_readings(
    phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return timestamped phone readings from users with research consent, whatever its date."""
    timestamped = phone_readings.filter(F.col("timestamp_ms").isNotNull())
    return semi_join_by_key(
        timestamped, "user_email", trusted_customers(customers), "email"
    )


def customers_with_readings(
    customers: DataFrame, phone_readings: DataFrame
) -> DataFrame:
    """Return distinct customer records with at least one match in ``phone_readings``."""
    return semi_join_by_key(customers, "email", phone_readings, "user_email").distinct()


def curated_customers(customers: DataFrame, phone_readings: DataFrame) -> DataFrame:
    """Return the distinct consenting records of people with a timestamped phone reading."""
    timestamped = phone_readings.filter(F.col("timestamp_ms").isNotNull())
    return customers_with_readings(trusted_customers(customers), timestamped)


def curated_devices(customers: DataFrame, phone_readings: DataFrame) -> DataFrame:
    """Return the distinct normalized ``serialnumber`` values of curated customers."""
    owners = customers.select("email", "serialnumber", RESEARCH_CONSENT)
    return distinct_keys(curated_customers(owners, phone_readings), "serialnumber")


def trusted_device_readings(
    device_readings: DataFrame, curated: DataFrame
) -> DataFrame:
    """Return readings from devices that belong to at least one curated customer."""
    return semi_join_by_key(device_readings, "serialnumber", curated, "serialnumber")


def training_rows(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the training table directly from landing data.

    The intermediate zones can be skipped because alignment keeps only readings they would keep.
    """
    return align_readings(
        device_readings, phone_readings, trusted_customers(customers).distinct()
    )


def enable_withdrawal_filter(lake: Lake) -> None:
    """Exclude people whose latest record withdraws consent from this lake's future zone builds."""
    (lake.root / _WITHDRAWAL_FILTER_MARKER).write_text("")


def apply_withdrawal_filter(lake: Lake, customers: DataFrame) -> DataFrame:
    """Drop withdrawn people's landing records if the lake's withdrawal filter is enabled."""
    if not (lake.root / _WITHDRAWAL_FILTER_MARKER).exists():
        return customers
    return join_by_key(
        customers, "email", find_withdrawn_people(customers), "email", "anti"
    )


def read_input(lake: Lake, name: str) -> DataFrame:
    """Read a job input by catalog name, applying the withdrawal filter to ``customer_landing``."""
    df = lake.read(name)
    return apply_withdrawal_filter(lake, df) if name == "customer_landing" else df


@dataclass(frozen=True)
class Job:
    """Builds ``target`` by calling ``transform`` with the tables named in ``inputs``."""

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    target: Table
    duplicates: str | None = None

    def derive(self, lake: Lake) -> DataFrame:
        """Compute the job's output from the currently stored inputs without publishing it."""
        return self.transform(*(read_input(lake, name) for name in self.inputs))

    def run(self, lake: Lake) -> None:
        """Run a full refresh of the target table."""
        with scratch_scope(lake.spark):
            lake.publish(self.target, self.derive(lake))
        if self.duplicates:
            (lake.root / _DEDUP_STRATEGY_MARKER).write_text(self.duplicates)


# Listed in execution order: each job reads the output of upstream jobs.
JOBS = (
    Job(
        name="customer_landing_to_trusted",
        inputs=("customer_landing",),
        transform=trusted_customers,
        target=CUSTOMER_TRUSTED,
    ),
    Job(
        name="accelerometer_landing_to_trusted",
        inputs=("accelerometer_landing", "customer_trusted"),
        transform=trusted_phone_readings,
        target=ACCELEROMETER_TRUSTED,
    ),
    Job(
        name="customer_trusted_to_curated",
        inputs=("customer_trusted", "accelerometer_trusted"),
        transform=customers_with_readings,
        target=CUSTOMER_CURATED,
    ),
    Job(
        name="step_trainer_landing_to_trusted",
        inputs=("step_trainer_landing", "customer_curated"),
        transform=trusted_device_readings,
        target=STEP_TRAINER_TRUSTED,
    ),
    Job(
        name="machine_learning_curated",
        inputs=TRAINING_INPUTS,
        transform=align_readings,
        target=MACHINE_LEARNING_CURATED,
        duplicates="keep_all",
    ),
)

ZONE_TABLES = tuple(job.target for job in JOBS)


def get_jobs(dedup_strategy: str) -> tuple[Job, ...]:
    """Return ``JOBS`` with the training job configured to use one of the ``DEDUP_STRATEGIES``."""
    if dedup_strategy not in DEDUP_STRATEGIES:
        raise ValueError(f"duplicates must be one of {', '.join(DEDUP_STRATEGIES)}")
    training_job = replace(
        JOBS[-1], transform=DEDUP_STRATEGIES[dedup_strategy], duplicates=dedup_strategy
    )
    return (*JOBS[:-1], training_job)


def read_dedup_strategy(lake: Lake) -> str:
    """Return the deduplication strategy used to build the lake's training table."""
    marker_path = lake.root / _DEDUP_STRATEGY_MARKER
    return marker_path.read_text() if marker_path.exists() else "keep_all"


def run_job(lake: Lake, name: str, dedup_strategy: str = "keep_all") -> DataFrame:
    """Run a single job as a full refresh of its target table and return the stored rows."""
    jobs = {job.name: job for job in get_jobs(dedup_strategy)}
    if name not in jobs:
        raise ValueError(f"unknown job {name!r}; the jobs are {', '.join(jobs)}")
    jobs[name].run(lake)
    return lake.read(jobs[name].target.name)


def derive_zones(
    landing_tables: Mapping[str, DataFrame], dedup_strategy: str = "keep_all"
) -> dict[str, DataFrame]:
    """Return the three landing tables and the five zone tables by name, computing each once.

    Does not read or modify any lake table.
    """
    tables = dict(landing_tables)
    for job in get_jobs(dedup_strategy):
        tables[job.target.name] = materialize(
            job.transform(*(tables[name] for name in job.inputs))
        )
    return tables
