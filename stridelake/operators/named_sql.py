"""Run caller-supplied SQL against named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql_with_tables(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL statement with each entry of ``tables`` registered as a temporary view.

    The views exist only for this call, and any temporary views they shadow are restored afterwards.
    The result stays bound to these DataFrames even if later calls reuse the aliases. Cached
    DataFrames remain cached.
    """
    catalog = spark.catalog
    shadowed_views = {
        alias: spark.table(alias)
        for alias in tables
        if catalog.tableExists(alias) and catalog.getTable(alias).isTemporary
    }
    try:
        for alias, df in tables.items():
            # Dropping a view uncaches its plan, so add a no-op filter to protect the caller's cache.
            df.filter(F.lit(True)).createOrReplaceTempView(alias)
        return spark.sql(statement)
    finally:
        for alias in tables:
            if alias in shadowed_views:
                shadowed_views[alias].createOrReplaceTempView(alias)
            else:
                catalog.dropTempView(alias)
