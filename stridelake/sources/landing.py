"""The landing zone: raw files read in place and exposed as typed tables."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.operators.bags import fingerprint, union_with_label, union_all
from stridelake.session import run_concurrently
from stridelake.sources.export import FILE_STREAM_OPTIONS, Export, read_parquet_stream
from stridelake.sources.lake import TEXT_OPTIONS, Lake, Table
from stridelake.sources.location import Location
from stridelake.sources.records import read_records, build_records_query
from stridelake.sources.schemas import SOURCES, Source


def read_landing(
    spark: SparkSession,
    path: str,
    source: Source,
    as_text: Collection[str] = (),
    fail_fast: bool = False,
) -> DataFrame:
    """Read records from a JSON Lines file or directory. See ``read_records`` for the options."""
    lines = spark.read.options(**TEXT_OPTIONS).text(path).toDF("raw_line")
    return read_records(lines, source, as_text=as_text, fail_fast=fail_fast)


def typed_landing_table(source: Source) -> Table:
    """Return the table for landing records ingested from a stream of lines instead of files."""
    return Table(f"{source.name}_landing_typed", f"{source.name}/landing_typed")


def _landing_files_table(source: Source) -> Table:
    return Table(f"{source.name}_landing_files", f"{source.name}/landing", "text")


def _history_table_name(source: Source) -> str:
    return f"{source.name}_landing_history"


def _export_table(name: str, export: Export, source: Source) -> Table:
    return Table(name, str(Location(export.spark, export.path(source.landing_table))))


def land_lines(lake: Lake, source: Source, lines: DataFrame) -> None:
    """Append raw lines, unchanged, to the source's landing directory as JSON Lines files."""
    lake.append(_landing_files_table(source), lines.select("raw_line"))


def land_delivery(lake: Lake, lines: Mapping[Source, DataFrame]) -> None:
    """Run ``land_lines`` concurrently for multiple sources."""
    run_concurrently(
        lake.spark, [partial(land_lines, lake, *item) for item in lines.items()]
    )


def compute_delivery_id(lines: Mapping[Source, DataFrame]) -> str:
    """Compute a content-based ID for detecting duplicate deliveries."""
    all_lines = union_with_label(
        "source", {source.name: df for source, df in lines.items()}
    )
    row_count, checksum = fingerprint(
        all_lines.select("source", "file_path", "line_no", "raw_line")
    )
    return f"delivery-{row_count}-{int(checksum or 0) % 2**64:016x}"


def land_if_absent(
    lake: Lake, delivery_id: str, lines: Mapping[Source, DataFrame]
) -> dict[Source, DataFrame]:
    """Idempotently land a delivery in ``delivery_id`` subdirectories and return its records."""

    def land_source(source: Source) -> DataFrame:
        files_table = _landing_files_table(source)
        delivery_table = replace(
            files_table, folder=f"{files_table.folder}/{delivery_id}"
        )
        path = lake.output_folder(delivery_table)
        success_marker = lake.root / f"{delivery_table.folder}/_landed"
        if not success_marker.exists():
            delivery_table.writer(lines[source].select("raw_line")).mode(
                "overwrite"
            ).save(path)
            success_marker.write_text("")
        return read_landing(lake.spark, path, source)

    return {source: land_source(source) for source in lines}


def register_landing(lake: Lake, source: Source, loaded: Export | None = None) -> None:
    """Expose the JSON files in ``<source>/landing`` as the ``<source>_landing`` view.

    The view applies the fixed schema on read, so no data is moved or copied and new files are
    picked up automatically. It also includes the records of the source's ``typed_landing_table``
    and of the ``loaded`` export, which stays registered for later calls. Registration is
    idempotent.
    """
    files_table = _landing_files_table(source)
    history_name = _history_table_name(source)
    lake.ensure(files_table, "raw_line string")
    if loaded:
        lake.register(_export_table(history_name, loaded, source), source.schema)
    query = build_records_query(lake.qualified(files_table.name), source)
    for table_name in filter(
        lake.has, (history_name, typed_landing_table(source).name)
    ):
        query += f" UNION ALL SELECT * FROM {lake.qualified(table_name)}"
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.qualified(source.landing_table)} AS {query}"
    )


def open_with_landing(spark: SparkSession, root: str, database: str) -> Lake:
    """Open a lake and register its three landing directories."""
    lake = Lake.open(spark, root, database)
    for source in SOURCES:
        register_landing(lake, source)
    return lake


def create_lake_from_export(export: Export) -> Lake:
    """Create a scratch lake that reads an export's landing tables in place."""
    lake = Lake.scratch(export.spark)
    for source in SOURCES:
        lake.register(
            _export_table(source.landing_table, export, source), source.schema
        )
    return lake


def export_landing(lake: Lake, output_dir: str) -> Export:
    """Write the lake's landing data to a new export so it is parsed only once for all reports."""
    export = Export(lake.spark, output_dir)
    for source in SOURCES:
        lake.read(source.landing_table).write.parquet(export.path(source.landing_table))
        read_landed_lines(lake, source).write.parquet(export.path(source.lines_table))
    return export


def stream_landing(lake: Lake, source: Source) -> DataFrame:
    """Stream all of a source's landing records from its raw files, typed table and history."""
    reader = lake.spark.readStream.options(**FILE_STREAM_OPTIONS, **TEXT_OPTIONS)
    lines = reader.text(str(lake.root / _landing_files_table(source).folder))
    (lake.root / typed_landing_table(source).folder).make_folder()
    typed_tables = filter(
        None, (typed_landing_table(source), lake.layout(_history_table_name(source)))
    )
    typed_streams = (
        read_parquet_stream(lake.spark, str(lake.root / t.folder), source.schema)
        for t in typed_tables
    )
    return union_all([read_records(lines.toDF("raw_line"), source), *typed_streams])


def read_landed_lines(lake: Lake, source: Source) -> DataFrame:
    """Read a source's raw landing lines with their file path, line number and arrival time.

    Spark splits large files into blocks. Lines are numbered within each block and then offset by
    the line count of the preceding blocks, so no task has to hold an entire file.
    """
    lines = lake.read(_landing_files_table(source).name).select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.unix_millis("_metadata.file_modification_time").alias("landed_ms"),
        F.regexp_replace("raw_line", r"\r\z", "").alias("raw_line"),
        F.monotonically_increasing_id().alias("position"),
    )
    line_counts = lines.groupBy("file_path", "block").count()
    line_offset = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("count")
    block_line_no = F.row_number().over(
        Window.partitionBy("file_path", "block").orderBy("position")
    )
    return lines.join(
        line_counts.withColumn("before", line_offset), ["file_path", "block"]
    ).select(
        "file_path",
        (F.col("before") + block_line_no).alias("line_no"),
        "landed_ms",
        "raw_line",
    )
