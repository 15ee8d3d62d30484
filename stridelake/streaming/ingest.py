"""Incremental ingestion of landing data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.times import MINUTE_MS, time_bucket, utc_date
from stridelake.operators.alignment import prepare_device_readings
from stridelake.operators.bags import new_distinct_rows
from stridelake.operators.matching import keep_sharing
from stridelake.operators.partitions import Touched
from stridelake.sources.lake import Lake, Table
from stridelake.sources.landing import typed_landing_table
from stridelake.sources.records import classify_delivery
from stridelake.sources.schemas import LINES_SCHEMA, STEP_TRAINER, Source
from stridelake.sources.scratch import cached
from stridelake.streaming.batches import MicroBatch, run_stream

LEDGER_ENTRIES = Table("landing_ledger_entries", "ingest/ledger")
MALFORMED_LINES = Table("landing_malformed_lines", "ingest/malformed")
DISTINCT_READINGS = Table(
    "step_trainer_distinct", "step_trainer/distinct", partition_by=("reading_date",)
)

_LEDGER_SCHEMA = (
    "source string, file_path string, landed_ms bigint,"
    " records bigint, blank_lines bigint, malformed_lines bigint"
)


def ingest_lines(lake: Lake, line_streams: Mapping[Source, DataFrame]) -> None:
    """Append new records to ``<source>_landing_typed`` and record line counts in the ledger.

    Malformed lines are quarantined in ``landing_malformed_lines`` with their file path and line
    number. Each batch adds one ledger entry per input file. Every line is parsed once.
    """
    is_blank = F.col("status") == "blank"
    is_malformed = F.col("status") == "malformed"
    is_record = ~(is_blank | is_malformed)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as lines:
            ledger_entries = lines.groupBy("source", "file_path").agg(
                F.max("landed_ms").alias("landed_ms"),
                F.count_if(is_record).alias("records"),
                F.count_if(is_blank).alias("blank_lines"),
                F.count_if(is_malformed).alias("malformed_lines"),
            )
            for source in line_streams:
                records = lines.filter(is_record & (F.col("source") == source.name))
                batch.append(
                    typed_landing_table(source), records.select(*source.columns)
                )
            metadata_cols = "source", "file_path", "line_no", "landed_ms"
            batch.append(
                MALFORMED_LINES,
                lines.filter(is_malformed).select(*metadata_cols, "raw_line"),
            )
            batch.append(LEDGER_ENTRIES, ledger_entries)

    table_schemas = {
        typed_landing_table(source): source.schema for source in line_streams
    }
    table_schemas |= {
        MALFORMED_LINES: f"source string, {LINES_SCHEMA}",
        LEDGER_ENTRIES: _LEDGER_SCHEMA,
    }
    run_stream(
        lake,
        "landing_ingest",
        classify_delivery(line_streams),
        table_schemas,
        process_batch,
    )


def read_ledger(lake: Lake) -> DataFrame:
    """Return each ingested file's landing time and counts of records, blank and malformed lines."""
    counts = (
        F.sum(name).alias(name)
        for name in ("records", "blank_lines", "malformed_lines")
    )
    by_file = lake.read(LEDGER_ENTRIES.name).groupBy("source", "file_path")
    return by_file.agg(F.max("landed_ms").alias("landed_ms"), *counts)


def drop_resent_readings(lake: Lake, device_stream: DataFrame) -> None:
    """Deduplicate device readings and append the new ones to ``step_trainer_distinct``.

    The table itself is the deduplication state, so duplicates are dropped however late they
    arrive, and a replayed batch adds only the rows its first attempt did not write. A batch is
    compared only with existing readings for the same device and minute.
    """
    device_minute_key = F.xxhash64(
        "serialnumber", time_bucket(STEP_TRAINER.time, MINUTE_MS)
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as incoming:
            existing = batch.stored(
                DISTINCT_READINGS, Touched.by(incoming, F.col("reading_date"))
            )
            candidates = keep_sharing(
                existing, device_minute_key, incoming, device_minute_key
            )
            with cached(new_distinct_rows(incoming, candidates)) as new_readings:
                batch.lake.append(DISTINCT_READINGS, new_readings)

    reading_date = utc_date(STEP_TRAINER.time)
    stream = prepare_device_readings(device_stream).withColumn(
        "reading_date", reading_date
    )
    table_schemas = {DISTINCT_READINGS: f"{STEP_TRAINER.schema}, reading_date date"}
    run_stream(lake, DISTINCT_READINGS.name, stream, table_schemas, process_batch)
