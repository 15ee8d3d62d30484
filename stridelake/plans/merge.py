"""Load a delivery into all five zone tables by incremental merge or full refresh.

Both paths first land the delivery exactly once, so merges, purges and rebuilds all derive consent
from the same customer records and produce the same rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import MINUTE_MS, time_bucket
from stridelake.operators.alignment import align_readings
from stridelake.operators.bags import new_distinct_rows, union_all
from stridelake.operators.matching import (
    distinct_keys,
    join_by_key,
    semi_join_by_key,
    keep_sharing,
)
from stridelake.plans import zones
from stridelake.plans.build import build_zones
from stridelake.plans.validation import reconcile_zones, count_zone_rows
from stridelake.plans.withdrawal import delete_rows_by_owner
from stridelake.sources.lake import Lake, LakeError, Table
from stridelake.sources.landing import compute_delivery_id, land_if_absent
from stridelake.sources.location import Location
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Source
from stridelake.sources.scratch import materialize, scratch_scope
from stridelake.sources.summaries import create_summary_df

_REPORT_SCHEMA = (
    "table_name string, rows_added long, rows_removed long, rows_after long"
)


def refresh_after_delivery(lake: Lake, lines: Mapping[Source, DataFrame]) -> DataFrame:
    """Land a delivery, rebuild all zones in place, and return row counts before and after."""
    counts_before = count_zone_rows(lake)
    delivery_id = compute_delivery_id(lines)
    _land_tracked_delivery(lake, delivery_id, lines)
    _rebuild_zones(lake)
    report = [
        (table, counts_before[table], count)
        for table, count in count_zone_rows(lake).items()
    ]
    return create_summary_df(
        lake.spark, report, "table_name string, rows_before long, rows_after long"
    )


def merge_delivery(lake: Lake, lines: Mapping[Source, DataFrame]) -> DataFrame:
    """Land a delivery from all three sources and merge it incrementally into up-to-date zones.

    New consent backfills a person's historical readings. If the lake has been purged, a withdrawal
    deletes their rows. The merge is idempotent. If an earlier merge was interrupted, the zones are
    rebuilt instead. Returns the added, removed and final row counts for each table.
    """
    if zones.read_dedup_strategy(lake) != "keep_all":
        raise LakeError("a training table with duplicate control can only be rebuilt")
    if streaming_tables := [
        table.name for table in zones.ZONE_TABLES if lake.current(table).stream
    ]:
        raise LakeError(
            f"a stream keeps {streaming_tables[0]}, and would take the delivery a second time"
        )
    delivery_id, changes = compute_delivery_id(lines), {}
    with scratch_scope(lake.spark):
        if not _delivery_marker(lake, delivery_id, "finished").exists():
            needs_recovery = bool(_list_unfinished_deliveries(lake))
            incoming = _land_tracked_delivery(lake, delivery_id, lines)
            changes = (
                _recover_zones(lake)
                if needs_recovery
                else _merge_into_zones(lake, incoming)
            )
            _delivery_marker(lake, delivery_id, "finished").write_text("")
    row_counts = count_zone_rows(lake)
    report = [
        (table, *changes.get(table, (0, 0)), count)
        for table, count in row_counts.items()
    ]
    return create_summary_df(lake.spark, report, _REPORT_SCHEMA)


@dataclass(frozen=True)
class _Admission:
    """Diff of the person or device keys eligible for the zones before and after a delivery."""

    changes: DataFrame

    @classmethod
    def between(
        cls, before: DataFrame, after: DataFrame, key_column: str
    ) -> "_Admission":
        signed_keys = union_all(
            distinct_keys(df, key_column, "key").withColumn("change", F.lit(sign))
            for sign, df in ((-1, before), (1, after))
        )
        return cls(
            materialize(signed_keys.groupBy("key").agg(F.sum("change").alias("change")))
        )

    def _keys(self, change: int) -> DataFrame:
        return self.changes.filter(F.col("change") == change).select("key")

    def lost(self) -> DataFrame:
        return materialize(self._keys(-1))

    def new_rows(self, lake: Lake, source: Source, incoming: DataFrame) -> DataFrame:
        """Return incoming rows for retained keys and all landing rows for newly eligible keys."""
        retained_key_rows = join_by_key(
            incoming, source.key, self._keys(0), "key", "semi"
        )
        added_keys = materialize(self._keys(1))
        if added_keys.isEmpty():
            return retained_key_rows
        landing = lake.read(source.landing_table)
        return retained_key_rows.unionByName(
            join_by_key(landing, source.key, added_keys, "key", "semi")
        )


def _merge_into_zones(
    lake: Lake, incoming: Mapping[Source, DataFrame]
) -> dict[str, tuple[int, int]]:
    """Compute all changes against the current zones before applying any of them."""
    trusted, phone, curated, device = (
        lake.read(table.name) for table in zones.ZONE_TABLES[:4]
    )
    consenting = zones.trusted_customers(zones.read_input(lake, CUSTOMER.landing_table))
    email_diff = _Admission.between(trusted, consenting, "email")
    removed_emails = email_diff.lost()

    null_email_records = incoming[CUSTOMER].filter(F.col("email").isNull())
    new_records = email_diff.new_rows(lake, CUSTOMER, incoming[CUSTOMER]).unionByName(
        null_email_records
    )
    new_trusted = materialize(zones.trusted_customers(new_records))
    new_phone = email_diff.new_rows(lake, ACCELEROMETER, incoming[ACCELEROMETER])
    new_phone = materialize(new_phone.filter(F.col("timestamp_ms").isNotNull()))

    retained = join_by_key(curated, "email", removed_emails, "key", "anti")
    active_emails = new_phone.select("user_email").union(retained.select("email"))
    candidates = zones.customers_with_readings(
        trusted.unionByName(new_trusted), active_emails
    )
    new_curated = materialize(new_distinct_rows(candidates, retained))

    device_diff = _Admission.between(
        curated, retained.unionByName(new_curated), "serialnumber"
    )
    new_device = materialize(
        device_diff.new_rows(lake, STEP_TRAINER, incoming[STEP_TRAINER])
    )
    new_training = _build_incremental_training_rows(
        (device, new_device), (phone, new_phone), (retained, new_curated)
    )

    additions: dict[Table, DataFrame] = {
        zones.CUSTOMER_TRUSTED: new_trusted,
        zones.ACCELEROMETER_TRUSTED: new_phone,
        zones.CUSTOMER_CURATED: new_curated,
        zones.STEP_TRAINER_TRUSTED: new_device,
        zones.MACHINE_LEARNING_CURATED: materialize(new_training),
    }
    removals = (
        []
        if removed_emails.isEmpty()
        else delete_rows_by_owner(lake, removed_emails, device_diff.lost())
    )
    removed_counts = {row.name: row.removed for row in removals}
    for table, df in additions.items():
        lake.append(table, df)
    return {
        t.name: (df.count(), removed_counts.get(t.name, 0))
        for t, df in additions.items()
    }


def _build_incremental_training_rows(
    *existing_and_new: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Build the training rows that involve a new customer record, phone reading or device reading.

    Existing readings are pruned to the new customers, or to the minute buckets of the new
    readings, before any shuffle.
    """
    (device, new_device), (phone, new_phone), (customers, new_customers) = (
        existing_and_new
    )
    all_device = device.unionByName(new_device)
    all_phone = phone.unionByName(new_phone)
    device_minute, phone_minute = (
        time_bucket(s.time, MINUTE_MS) for s in (STEP_TRAINER, ACCELEROMETER)
    )
    device_for_new_customers = semi_join_by_key(
        all_device, "serialnumber", new_customers, "serialnumber"
    )
    phone_for_new_customers = semi_join_by_key(
        all_phone, "user_email", new_customers, "email"
    )
    pruned_device = keep_sharing(all_device, device_minute, new_phone, phone_minute)
    pruned_phone = keep_sharing(phone, phone_minute, new_device, device_minute)
    return union_all(
        [
            align_readings(
                device_for_new_customers, phone_for_new_customers, new_customers
            ),
            align_readings(pruned_device, new_phone, customers),
            align_readings(new_device, pruned_phone, customers),
        ]
    )


def _recover_zones(lake: Lake) -> dict[str, tuple[int, int]]:
    differences = reconcile_zones(lake).collect()
    _rebuild_zones(lake)
    return {row.table_name: (row.missing_rows, row.surplus_rows) for row in differences}


def _rebuild_zones(lake: Lake) -> None:
    """Rebuild the zones from all landing data and mark fully landed deliveries as finished."""
    build_zones(lake, zones.read_dedup_strategy(lake))
    for delivery_id in _list_unfinished_deliveries(lake):
        if _delivery_marker(lake, delivery_id, "landed").exists():
            _delivery_marker(lake, delivery_id, "finished").write_text("")


def _land_tracked_delivery(
    lake: Lake, delivery_id: str, lines: Mapping[Source, DataFrame]
) -> dict[Source, DataFrame]:
    _delivery_marker(lake, delivery_id, "started").write_text("")
    records = land_if_absent(lake, delivery_id, lines)
    _delivery_marker(lake, delivery_id, "landed").write_text("")
    return records


def _delivery_marker(lake: Lake, delivery_id: str, state: str) -> Location:
    """Return the location of the empty marker file recording that a delivery reached ``state``."""
    return lake.root / f"_deliveries/{state}/{delivery_id}"


def _list_unfinished_deliveries(lake: Lake) -> set[str]:
    started, finished = (
        _delivery_marker(lake, "", state).names() for state in ("started", "finished")
    )
    return set(started) - set(finished)
