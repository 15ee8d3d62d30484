"""Readers for a Parquet export: previously loaded landing data and the next delivery's raw text."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources.records import read_records
from stridelake.sources.schemas import (
    ACCELEROMETER,
    CUSTOMER,
    LINES_SCHEMA,
    SOURCES,
    STEP_TRAINER,
    Source,
)

FILE_STREAM_OPTIONS = {
    # Cap the input per micro-batch; a larger backlog is split across several batches.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default, Spark skips new files over a week older than the latest, such as restored files.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class Export:
    """A directory of ``<source>_landing.parquet`` and ``<source>_lines.parquet`` tables.

    Each table can be a single file or a directory.
    """

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def landing(self, source: Source) -> DataFrame:
        """Read the source's previously loaded landing records."""
        return self.spark.read.schema(source.schema).parquet(
            self.path(source.landing_table)
        )

    @property
    def customers(self) -> DataFrame:
        return self.landing(CUSTOMER)

    @property
    def phone_readings(self) -> DataFrame:
        return self.landing(ACCELEROMETER)

    @property
    def device_readings(self) -> DataFrame:
        return self.landing(STEP_TRAINER)

    def readings_and_customers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return device readings, phone readings and customers, in the standard argument order."""
        return self.device_readings, self.phone_readings, self.customers

    def lines(self, source: Source) -> DataFrame:
        """Read the next delivery as one row per raw input line."""
        return self.spark.read.schema(LINES_SCHEMA).parquet(
            self.path(source.lines_table)
        )

    def delivered(self, source: Source) -> DataFrame:
        """Parse the next delivery into records with the landing schema."""
        return read_records(self.lines(source), source)

    def landing_by_source(
        self, sources: Iterable[Source] = SOURCES
    ) -> dict[Source, DataFrame]:
        return {source: self.landing(source) for source in sources}

    def lines_by_source(
        self, sources: Iterable[Source] = SOURCES
    ) -> dict[Source, DataFrame]:
        return {source: self.lines(source) for source in sources}

    def landing_stream(self, source: Source) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.path(source.landing_table), source.schema
        )

    def lines_stream(self, source: Source) -> DataFrame:
        return read_parquet_stream(
            self.spark, self.path(source.lines_table), LINES_SCHEMA
        )


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    parent_dir, _, name = path.rpartition("/")
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(f"{parent_dir}/{{{name}}}")
