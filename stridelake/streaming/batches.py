"""Run streaming queries with exactly-once table writes for each micro-batch.

After an interruption, Spark replays the uncommitted batch with the same ID and input. Each batch's
output is therefore staged next to the stream's checkpoint first. A retry reuses the staged output
and only completes the idempotent commit to the table. Unlike Spark's file sink, this produces
plain folders that the batch jobs can also append to and purge.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from stridelake.operators.partitions import Touched, distinct_values
from stridelake.sources.lake import Lake, LakeError, Table
from stridelake.sources.location import Location
from stridelake.sources.scratch import scratch_scope
from stridelake.sources.summaries import create_summary_df


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input ``rows``, with methods to write its output idempotently."""

    rows: DataFrame
    number: int
    lake: Lake
    staging: Location

    def stored(self, table: Table, partitions: Touched) -> DataFrame:
        """Read a table, filtered to the given values of its first partition column."""
        return self.lake.read(table.name).filter(
            partitions.includes(F.col(table.partition_by[0]))
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        table = self.lake.current(table)
        self._stage(table, table.writer(df)).move_files_to(
            self.lake.root / table.folder
        )

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Like ``Lake.replace_partitions``, but ``df`` may be derived from the target table.

        Returns the written rows, read back from staging.
        """
        staged_folder = self._stage(table, df.write.format("parquet"))
        df = self.lake.spark.read.schema(df.schema).parquet(str(staged_folder))
        self.lake.replace_partitions(table, df)
        return df

    def revise(self, table: Table, partitions: Touched, df: DataFrame) -> None:
        """Like ``overwrite``, but also truncate any ``partitions`` with no rows in ``df``."""
        partition_col = F.col(table.partition_by[0])
        df = self.overwrite(table, df)
        partitions_df = self.lake.partitions(table).filter(
            partitions.includes(partition_col)
        )
        if existing_values := distinct_values(partitions_df, partition_col):
            for stale_value in existing_values - distinct_values(df, partition_col):
                self.lake.replace_partition(table, stale_value, df.filter(F.lit(False)))

    def _stage(self, table: Table, writer: DataFrameWriter) -> Location:
        folder = self.staging / table.name
        success_marker = folder / f"_batch_{self.number}"
        if not success_marker.exists():
            writer.mode("overwrite").save(str(folder))
            success_marker.write_text("")
        return folder


def run_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    table_schemas: Mapping[Table, str],
    process_batch: Callable[[MicroBatch], None],
) -> None:
    """Run ``process_batch`` on all input that has arrived since stream ``name`` last ran.

    ``table_schemas`` maps each output table to its schema. A table populated or rebuilt by another
    writer is rejected, since the stream cannot tell which input it already contains.
    """
    restart_count = _attempts_folder(lake, name).last_number()
    folder = _attempts_folder(lake, name).numbered(restart_count)
    checkpoint = folder / "checkpoint"
    for table, schema in table_schemas.items():
        if not checkpoint.exists():
            if restart_count:
                lake.publish(table, create_summary_df(lake.spark, [], schema))
            _register_stream_table(
                lake, replace(lake.current(table), stream=name), schema
            )
        elif lake.current(table).stream != name or not lake.has(table.name):
            raise LakeError(
                f"{table.name} was replaced after the stream {name} ran; restart it"
            )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(
                MicroBatch(
                    batch_df,
                    batch_id,
                    replace(lake, spark=batch_df.sparkSession),
                    folder / "staging",
                )
            )

    writer = stream.writeStream.option("checkpointLocation", str(checkpoint))
    writer.foreachBatch(on_batch).trigger(availableNow=True).start().awaitTermination()


def reset_stream(lake: Lake, name: str) -> None:
    """Make the next run of a stream truncate its tables and reprocess all input.

    This full refresh lets a streaming table pick up changes to customer records.
    """
    attempts_folder = _attempts_folder(lake, name)
    attempts_folder.numbered(attempts_folder.last_number() + 1).make_folder()


def _attempts_folder(lake: Lake, name: str) -> Location:
    """Return a stream's folder, with numbered subfolders for its first start and each reset."""
    return lake.root / f"_streams/{name}"


def _register_stream_table(lake: Lake, table: Table, schema: str) -> None:
    """Register an empty table for the first run of its stream."""
    if lake.has(table.name) and not lake.read(table.name).isEmpty():
        raise LakeError(
            f"{table.name} has rows that the stream {table.stream} did not write"
        )
    (lake.root / table.folder).make_folder()
    lake.register(table, schema)
