"""Table storage layout: format conversion, compaction and partitioning."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import on_date, utc_date
from stridelake.operators.bags import same_rows
from stridelake.plans.zones import training_rows
from stridelake.sources.lake import Lake, Table, schema_ddl

TRAINING_BY_DAY = Table(
    "machine_learning_by_day",
    "step_trainer/curated_by_day",
    partition_by=("reading_date",),
)


def json_backup_name(name: str) -> str:
    """Return the catalog name of the JSON backup that ``convert_to_parquet`` registers."""
    return f"{name}_json"


def convert_to_parquet(lake: Lake, table: Table) -> None:
    """Convert a JSON table to Snappy-compressed Parquet under the same catalog name.

    The copy is written to ``<folder>_parquet``, and the catalog is updated only if the rows match.
    Later jobs keep the new format. The JSON files remain as ``<name>_json`` for rollback.
    """
    table = lake.current(table)
    if table.format == "parquet":
        return
    parquet_table = replace(table, folder=f"{table.folder}_parquet", format="parquet")
    output_dir = lake.output_folder(parquet_table)
    df = lake.read(table.name)
    parquet_table.writer(df).mode("overwrite").save(output_dir)
    if not same_rows(df, lake.spark.read.schema(df.schema).parquet(output_dir)):
        raise RuntimeError(
            f"the Parquet copy of {table.name} differs; the table stays as it is"
        )
    lake.register(
        replace(table, name=json_backup_name(table.name), stream=None), schema_ddl(df)
    )
    lake.register(parquet_table, schema_ddl(df))


def compact(lake: Lake, table: Table) -> None:
    """Compact the small files left by merges or streaming writes into evenly sized files."""
    lake.rewrite(table, lake.read(table.name).hint("rebalance"))


def publish_by_day(lake: Lake, aligned: DataFrame) -> None:
    """Write training rows partitioned by UTC date; rows without a date go to the null partition."""
    lake.publish(
        TRAINING_BY_DAY, aligned.withColumn("reading_date", utc_date("timestamp_ms"))
    )


def get_latest_partition_date(lake: Lake) -> datetime.date | None:
    """Return the latest partition date of the table written by ``publish_by_day``."""
    return lake.partitions(TRAINING_BY_DAY).agg(F.max("reading_date")).first()[0]


def rebuild_date_partition(
    lake: Lake,
    date: datetime.date,
    device_readings: DataFrame,
    phone_readings: DataFrame,
    customers: DataFrame,
) -> None:
    """Rebuild one partition from that date's readings, leaving other partitions untouched."""
    aligned = training_rows(
        device_readings.filter(on_date("sensorreadingtime", date)),
        phone_readings.filter(on_date("timestamp_ms", date)),
        customers,
    )
    lake.replace_partition(TRAINING_BY_DAY, date, aligned)
