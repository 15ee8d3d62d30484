"""Entry points that land and register an export's delivery in a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources.export import Export
from stridelake.sources.lake import Lake
from stridelake.sources.landing import land_lines, register_landing
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Source


def register_customer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw customer lines to the landing zone, then register and read the table."""
    return _land_and_register(Export(spark, data_dir), CUSTOMER)


def register_accelerometer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw phone lines to the landing zone, then register and read the table."""
    return _land_and_register(Export(spark, data_dir), ACCELEROMETER)


def register_step_trainer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw device lines to the landing zone, then register and read the table."""
    return _land_and_register(Export(spark, data_dir), STEP_TRAINER)


def _land_and_register(export: Export, source: Source) -> DataFrame:
    lake = Lake.scratch(export.spark)
    land_lines(lake, source, export.lines(source))
    register_landing(lake, source)
    return lake.read(source.landing_table)
