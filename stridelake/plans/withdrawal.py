"""Purge the data of people who have withdrawn research consent."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stridelake.functions.keys import normalize_key
from stridelake.operators.bags import new_distinct_rows, union_with_label
from stridelake.operators.matching import join_by_key
from stridelake.operators.versions import find_withdrawn_people
from stridelake.plans.layout import json_backup_name
from stridelake.plans.zones import (
    CUSTOMER_CURATED,
    ZONE_TABLES,
    enable_withdrawal_filter,
)
from stridelake.session import run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialize, scratch_scope
from stridelake.sources.summaries import create_summary_df

# Tables restricted to consenting people's data, mapped to the column that identifies a row's owner.
_OWNER_COLUMNS = {
    "customer_trusted": "email",
    "accelerometer_trusted": "user_email",
    "customer_curated": "email",
    "step_trainer_trusted": "serialnumber",
    "machine_learning_curated": "user_email",
    "machine_learning_by_day": "user_email",
    "seen_readings": "user_email",
    "step_scores": "user_email",
}

_REPORT_SCHEMA = (
    "table_name string, rows_before long, rows_removed long, rows_after long"
)


@dataclass(frozen=True)
class _DeleteSpec:
    """Specifies a delete of the ``rows`` whose ``column`` matches a ``key`` in ``keys``."""

    rows: DataFrame
    column: str
    keys: DataFrame

    def kept(self) -> DataFrame:
        return join_by_key(self.rows, self.column, self.keys, "key", "anti")

    def sizes(self) -> DataFrame:
        key_counts = self.rows.groupBy(normalize_key(self.column, "key")).count()
        flagged = key_counts.join(
            self.keys.withColumn("listed", F.lit(1)), "key", "left"
        )
        removed = F.sum(F.col("count") * F.col("listed"))
        counts = flagged.agg(
            F.sum("count").alias("before"), removed.alias("removed")
        ).fillna(0)
        return counts.withColumn("after", F.col("before") - F.col("removed"))


def purge_withdrawn(lake: Lake) -> DataFrame:
    """Purge withdrawn people so that each stored zone table matches a rebuild without them.

    A shared device's readings are retained if another curated customer owns it. Landing data is
    unchanged, but later builds of this lake filter out withdrawn people to avoid reloading them.
    Tables with no rows to delete are not rewritten. Returns each table's before, removed and
    after row counts.
    """
    enable_withdrawal_filter(lake)
    with scratch_scope(lake.spark):
        people = materialize(
            find_withdrawn_people(lake.read("customer_landing")).toDF("key")
        )
        report = delete_rows_by_owner(
            lake, people, materialize(_find_devices_to_purge(lake, people))
        )
    return create_summary_df(lake.spark, report, _REPORT_SCHEMA)


def delete_rows_by_owner(
    lake: Lake, people: DataFrame, devices: DataFrame
) -> list[Row]:
    """Delete rows from all zones that match a normalized ``key`` in ``people`` or ``devices``.

    Returns each table's ``name`` and its ``before``, ``removed`` and ``after`` row counts.
    """
    specs = {
        name: _DeleteSpec(
            lake.read(name), column, devices if column == "serialnumber" else people
        )
        for name, column in _get_stored_owner_columns(lake).items()
    }
    report = union_with_label(
        "name", {name: spec.sizes() for name, spec in specs.items()}
    ).collect()

    def purge_table(name: str) -> None:
        with scratch_scope(lake.spark):
            lake.rewrite(lake.layout(name), specs[name].kept())

    run_concurrently(
        lake.spark, [partial(purge_table, row.name) for row in report if row.removed]
    )
    return report


def _get_stored_owner_columns(lake: Lake) -> dict[str, str]:
    """Return the owner column of each required zone table and of any existing copies."""
    required = {table.name for table in ZONE_TABLES}
    return {
        name: column
        for table, column in _OWNER_COLUMNS.items()
        for name in (table, json_backup_name(table))
        if name in required or lake.has(name)
    }


def _find_devices_to_purge(lake: Lake, people: DataFrame) -> DataFrame:
    """Return the normalized serial numbers owned by ``people`` and by no other curated customer."""

    def read_serials(table: str, how: str) -> DataFrame:
        owners = lake.read(table).select("email", "serialnumber")
        return join_by_key(owners, "email", people, "key", how).select(
            normalize_key("serialnumber", "key")
        )

    withdrawn = read_serials("customer_landing", "semi")
    retained = read_serials(CUSTOMER_CURATED.name, "anti")
    return new_distinct_rows(withdrawn, retained)
