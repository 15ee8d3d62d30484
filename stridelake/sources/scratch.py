"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources.location import Location

_scoped_folder: ContextVar[Location | None] = ContextVar("scoped_folder", default=None)


def get_scratch_folder(spark: SparkSession, scoped: bool = True) -> Location:
    """The folder of this application, or of its ``scratch_scope``, below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder. Without
    ``scoped``, it is the application's folder also within a scope.
    """
    if scoped and (folder := _scoped_folder.get()):
        return folder
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder) / f"stridelake-{sc.applicationId}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder on shared storage for a block, and delete it on success.

    Intermediate results contain personal data and should not be retained. DataFrames created
    inside the block must not be used after it exits.
    """
    with get_scratch_folder(spark).temporary_folder("scope") as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame, parent_folder: Location | None = None) -> DataFrame:
    """Write rows to a new Parquet folder, in scratch storage by default, and read them back.

    This truncates lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = str((parent_folder or get_scratch_folder(spark)).new_folder("rows"))
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
