"""Read-only data quality and reconciliation checks for the zone tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.consent import missing_consent_counts, has_consent
from stridelake.functions.keys import normalize_key
from stridelake.functions.times import HOUR_MS, time_bucket
from stridelake.operators.bags import count_differences, union_with_label, union_all
from stridelake.operators.stretches import by_stretch
from stridelake.plans.zones import (
    ZONE_TABLES,
    derive_zones,
    read_input,
    read_dedup_strategy,
)
from stridelake.sources.lake import Lake, schema_ddl
from stridelake.sources.location import Location
from stridelake.sources.schemas import SOURCES
from stridelake.sources.summaries import create_summary_df

log = logging.getLogger(__name__)

ZERO_COUNT_CHECKS = (
    "trusted_missing_share_with_research",
    "curated_without_accel",
    "orphan_step_rows",
)

# Entity key and timestamp columns per table. A delivery affects few hourly buckets per key.
_READING_KEY_COLUMNS = {
    "accelerometer_trusted": ("user_email", "timestamp_ms"),
    "step_trainer_trusted": ("serialnumber", "sensorreadingtime"),
    "machine_learning_curated": ("user_email", "timestamp_ms"),
}


class InvalidZones(RuntimeError):
    """Raised when the zone tables violate a build invariant."""


def validate_zones(lake: Lake) -> DataFrame:
    """Return one row per check: ``check_name``, ``observed``, ``expected`` and ``passed``.

    Row counts for all eight tables and missing-consent counts in landing are informational. Only
    the checks in ``ZERO_COUNT_CHECKS`` pass or fail. Each readings table is scanned only once.
    """

    def count_rows(table: str) -> Column:
        return F.count("*").alias(f"{table}_count")

    missing_consent = F.count_if(~has_consent()).alias(
        "trusted_missing_share_with_research"
    )
    curated = lake.read("customer_curated")
    device = lake.read("step_trainer_trusted")
    email_matches = _count_matches(
        curated, "email", lake.read("accelerometer_trusted"), "user_email"
    )
    serial_matches = _count_matches(device, "serialnumber", curated, "serialnumber")
    summaries = [
        lake.read("customer_landing").agg(
            count_rows("customer_landing"), *missing_consent_counts()
        ),
        lake.read("accelerometer_landing").agg(count_rows("accelerometer_landing")),
        lake.read("step_trainer_landing").agg(count_rows("step_trainer_landing")),
        lake.read("customer_trusted").agg(
            count_rows("customer_trusted"), missing_consent
        ),
        email_matches.select(
            F.col("other_rows").alias("accelerometer_trusted_count"),
            F.col("rows").alias("customer_curated_count"),
            F.col("unmatched").alias("curated_without_accel"),
        ),
        serial_matches.select(
            F.col("rows").alias("step_trainer_trusted_count"),
            F.col("unmatched").alias("orphan_step_rows"),
        ),
        lake.read("machine_learning_curated").agg(
            count_rows("machine_learning_curated")
        ),
    ]
    expected = F.when(F.col("check_name").isin(*ZERO_COUNT_CHECKS), 0).cast("long")
    checks = union_all(map(_unpivot_checks, summaries)).withColumn("expected", expected)
    return checks.withColumn("passed", F.col("observed") == F.col("expected"))


def require_valid_zones(lake: Lake, audit_dir: str | None = None) -> None:
    """Log checks, save them to ``audit_dir`` if set, and raise ``InvalidZones`` on failure."""
    checks = (
        record_validation(lake, audit_dir) if audit_dir else validate_zones(lake)
    ).collect()
    for check in checks:
        log.info("%s: %s", check.check_name, check.observed)
    if failed := {
        check.check_name: check.observed for check in checks if check.passed is False
    }:
        raise InvalidZones(f"expected 0 but found {failed}")


def record_validation(lake: Lake, audit_dir: str) -> DataFrame:
    """Run the checks and write all results, including failures, as a new run in ``audit_dir``."""
    audit_root = Location(lake.spark, audit_dir)
    run_no = (
        max(
            (int(name.removeprefix("run_no=")) for name in audit_root.names()),
            default=0,
        )
        + 1
    )
    checks = validate_zones(lake)
    run_dir = str(audit_root / f"run_no={run_no}")
    create_summary_df(lake.spark, checks.collect(), schema_ddl(checks)).coalesce(
        1
    ).write.parquet(run_dir)
    return lake.spark.read.parquet(run_dir)


def read_validation_history(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Return all recorded checks, each with its ``observed_change`` since the previous run."""
    previous = F.lag("observed").over(
        Window.partitionBy("check_name").orderBy("run_no")
    )
    change = (F.col("observed") - previous).alias("observed_change")
    history = spark.read.parquet(audit_dir)
    return history.select(
        "run_no", "check_name", "observed", "expected", "passed", change
    )


def reconcile_zones(lake: Lake) -> DataFrame:
    """Count the rows that a rebuild from the landing data would add and remove per zone table.

    This shows how far each table lags behind a delivery, and whether merges and streams produced
    the same rows as a full refresh. Readings are checksummed per person or device and hour, and
    compared row by row only where the checksums differ.
    """
    landing = {
        source.landing_table: read_input(lake, source.landing_table)
        for source in SOURCES
    }
    rebuilt = derive_zones(landing, read_dedup_strategy(lake))
    bucket_keys = {
        name: (key, time_bucket(time, HOUR_MS))
        for name, (key, time) in _READING_KEY_COLUMNS.items()
    }
    differences = {
        name: count_differences(
            lake.read(name), rebuilt[name], *bucket_keys.get(name, ())
        )
        for name in (table.name for table in ZONE_TABLES)
    }
    up_to_date = F.col("missing_rows") + F.col("surplus_rows") == 0
    return union_with_label("table_name", differences).withColumn(
        "up_to_date", up_to_date
    )


def count_row_keys(aligned: DataFrame) -> DataFrame:
    """Count training rows, distinct (person, time, device) keys and duplicate keys in one row."""
    hour = time_bucket("timestamp_ms", HOUR_MS).alias("_hour")
    keys = aligned.select("user_email", "timestamp_ms", "serialnumber", hour)
    key_counts = by_stretch(
        keys, ["serialnumber", "_hour"], lambda df: df.groupBy(*df.columns).count()
    )
    return key_counts.agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("row_keys"),
        F.count_if(F.col("count") > 1).alias("repeated_keys"),
    ).fillna(0)


def count_zone_rows(lake: Lake) -> dict[str, int]:
    """Return the current row count of each zone table, or 0 if it has not been built."""
    row_counts = {table.name: 0 for table in ZONE_TABLES}
    if count_dfs := {
        name: lake.read(name).groupBy().count() for name in filter(lake.has, row_counts)
    }:
        row_counts.update(union_with_label("table_name", count_dfs).collect())
    return row_counts


def preview(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    size: int = 25,
    ordered: bool = False,
) -> DataFrame:
    """Return up to ``size`` rows of each table as ``table_name``, ``row_no`` and ``row_json``.

    By default the rows are arbitrary and only the first files are read. With ``ordered``, rows are
    sorted by all columns first, which makes the result deterministic.
    """
    preview_rows = []
    for name, df in tables.items():
        preview_df = df.orderBy(*df.columns) if ordered else df
        json_rows = preview_df.select(F.to_json(F.struct("*"))).take(size)
        preview_rows += [
            (name, row_no, row_json)
            for row_no, (row_json,) in enumerate(json_rows, start=1)
        ]
    return create_summary_df(
        spark, preview_rows, "table_name string, row_no int, row_json string"
    )


def _count_matches(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Count left rows (``rows``), right rows (``other_rows``) and ``unmatched`` left rows."""
    keys_by_side = {
        "this": left.select(normalize_key(left_key, "key")),
        "other": right.select(normalize_key(right_key, "key")),
    }
    key_counts = (
        union_with_label("side", keys_by_side)
        .groupBy("key")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in keys_by_side))
    )
    unmatched = F.when(F.col("key").isNull() | (F.col("other") == 0), F.col("this"))
    return key_counts.agg(
        F.sum("this").alias("rows"),
        F.sum("other").alias("other_rows"),
        F.sum(unmatched).alias("unmatched"),
    ).fillna(0)


def _unpivot_checks(summary: DataFrame) -> DataFrame:
    return summary.unpivot([], summary.columns, "check_name", "observed")
