"""Helpers for running Arrow code in Spark tasks with bounded memory and materializing results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.sources.location import Location
from stridelake.sources.scratch import materialize, scratch_scope, get_scratch_folder

Columns = dict[str, np.ndarray | pa.Array | list]
Batches = Iterable[pa.RecordBatch]

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

# Spark's Parquet reader defaults are tuned for narrow rows, not full documents.
_SCAN_SETTINGS = {
    # Each vectored I/O thread retains an off-heap buffer the size of its largest read.
    "parquet.hadoop.vectored.io.enabled": "false",
    # Multi-megabyte allocations grow the heap even when little of it is in use.
    "parquet.read.allocation.size": str(128 << 10),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and limit their batch size.

    The JVM, the worker and the upstream scan each hold several off-heap copies of a batch. The
    limits stay set on the session because DataFrames are evaluated lazily. Scan settings already
    configured by the caller are preserved.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    for name, value in _SCAN_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    _ship_library(spark)


def _release_memory() -> None:
    """Return unused memory to the OS. Reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, even if it is not installed there."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    # A package that is not a directory was loaded from an archive Spark already distributes.
    if sc in _prepared_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    zip_path = (
        get_scratch_folder(spark, scoped=False).new_folder("code")
        / f"{package.name}-tasks.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _prepared_contexts.add(sc)


def store(df: DataFrame, parent_dir: Location | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, parent_dir)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_scratch_dir = get_scratch_folder(spark)
    with scratch_scope(spark):
        return store(compute(), outer_scratch_dir)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column name to values."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to a DataFrame with a ``text`` column, one batch slice at a time."""
    return map_batches(df, lambda batches: map(func, text_slices(batches)), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def text_slices(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
