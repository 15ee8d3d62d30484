"""Table storage under a root directory, with registration in a catalog database."""

import datetime
import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.partitions import distinct_values
from stridelake.operators.skew import estimated_bytes
from stridelake.sources.location import Location
from stridelake.sources.scratch import get_scratch_folder

# A carriage return is whitespace within a JSON line, and uploads may be nested in subdirectories.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_FORMAT_OPTIONS = {
    "json": {},
    "parquet": {"compression": "snappy"},
    "text": TEXT_OPTIONS,
}

# JSON Lines output up to this estimated size is left uncompressed so any editor can open it.
_PLAIN_BYTES = 8 * 1024**2

# Gzip files are not splittable, so keep each one small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}

# Directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Empty marker file used to detect whether a write has replaced its parent directory.
_OUTGOING = "_outgoing"

PartitionValue = datetime.date | int | None


class LakeError(ValueError):
    """Raised when an operation is invalid for the lake's current state."""


@dataclass(frozen=True)
class Table:
    """A table's catalog name and storage layout. ``folder`` is absolute or relative to the root.

    ``stream`` names the incremental job, if any, whose progress the table's data reflects.
    """

    name: str
    folder: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    stream: str | None = None

    def write_options(self, df: DataFrame) -> dict[str, str]:
        """Return writer options. JSON lines repeat their keys, so large writes are gzipped."""
        use_gzip = (
            self.format in ("json", "text") and estimated_bytes(df) > _PLAIN_BYTES
        )
        return _FORMAT_OPTIONS[self.format] | (_GZIP_OPTIONS if use_gzip else {})

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer configured with this table's format and partitioning."""
        if self.partition_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self.format).options(**self.write_options(df))
        return writer.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "static"
        )


def schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {sql_type}" for name, sql_type in df.dtypes
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Lake:
    """Stores tables under ``root`` and registers them as external tables in ``database``.

    Table metadata is also persisted in ``<root>/_tables``, so later applications can find the
    tables even when the catalog is session-scoped. Only one writer per table is supported at a
    time.
    """

    spark: SparkSession
    root: Location
    database: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str) -> "Lake":
        """Create the database if needed and register any fully written tables missing from it."""
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise LakeError(f"not a database name: {database!r}")
        lake = cls(spark, Location(spark, root), database)
        lake._claim_database()
        for name in (lake.root / "_tables").names():
            metadata = lake._read_note(name)
            if metadata["schema"] and not lake.has(name):
                lake._create_entry(metadata["table"], metadata["schema"])
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint directory."""
        root = get_scratch_folder(spark).new_folder("lake")
        return cls.open(spark, str(root), root.name)

    def qualified(self, name: str) -> str:
        """Return the database-qualified table name, quoted for SQL."""
        return f"`{self.database}`.`{name}`"

    def has(self, name: str) -> bool:
        """Return whether a table or view is in the catalog. Partially written tables are not."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view by its catalog name, refreshing its file listing first."""
        if not self.has(name):
            raise LakeError(
                f"the lake has no table {name}; run the job that builds it first"
            )
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def layout(self, name: str) -> Table | None:
        """Return a table's stored layout, or None if it has never been stored in this lake."""
        return self._read_note(name)["table"] if self._note(name).exists() else None

    def current(self, table: Table) -> Table:
        """Return a table's stored layout, falling back to ``table`` if there is none."""
        return self.layout(table.name) or table

    def partitions(self, table: Table) -> DataFrame:
        """Return a table's partition values from the catalog, without scanning its data."""
        dtypes = dict(self.spark.table(self.qualified(table.name)).dtypes)
        spec = F.str_to_map("partition", F.lit("/"), F.lit("="))
        columns = (
            spec[name].try_cast(dtypes[name]).alias(name) for name in table.partition_by
        )
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(table.name)}").select(
            *columns
        )

    def output_folder(self, table: Table) -> str:
        """Return a table's output path. Raises for tables outside the root, which are read-only."""
        path = str(self.root / table.folder)
        root_prefix = str(self.root).rstrip("/") + "/"
        if not path.rstrip("/").startswith(root_prefix):
            raise LakeError(
                f"{table.name} does not lie within the lake and can only be read"
            )
        return path

    def register(self, table: Table, schema: str) -> None:
        """Register the table's directory in the catalog without modifying any data files."""
        self._drop(table.name)
        self._write_note(table, schema)
        self._create_entry(table, schema)

    def ensure(self, table: Table, schema: str) -> None:
        """Register a table over any existing files, unless it is already in the catalog."""
        if not self.has(table.name):
            (self.root / table.folder).make_folder()
            self.register(table, schema)

    def publish(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table and update its catalog schema to match ``df``.

        The data is written once to a staging location and swapped in only when complete. A failed
        write therefore leaves the table unchanged, and ``df`` may read from the table itself. A
        stream that populated the table cannot resume afterwards.
        """
        self._replace(replace(self.current(table), stream=None), df)

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table like ``publish``, but allow its stream, if any, to resume."""
        self._replace(self.current(table), df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a stored table."""
        self._write_partitions(self.current(table), df, "append")

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        An unpartitioned table is treated as a single partition.
        """
        self._write_partitions(self.current(table), df, "overwrite")

    def replace_partition(
        self, table: Table, value: PartitionValue, df: DataFrame
    ) -> None:
        """Overwrite a single partition. An empty ``df`` truncates it."""
        table = self.current(table)
        (partition_col,) = table.partition_by
        partition_dir = f"{table.folder}/{partition_col}={_NULL_PARTITION if value is None else value}"
        self._swap(
            replace(table, folder=partition_dir, partition_by=()),
            df.drop(partition_col),
        )
        self._add_partitions(table, [value])

    def _replace(self, table: Table, df: DataFrame) -> None:
        if not self._is_external(table.name):
            path = self.output_folder(table)
            self._write_note(table, schema=None)
            table.writer(df).mode("overwrite").save(path)
        elif table.partition_by:
            (partition_col,) = table.partition_by
            existing_values = distinct_values(
                self.partitions(table), F.col(partition_col)
            )
            for stale_value in existing_values - self._write_partitions(
                table, df, "overwrite"
            ):
                self.replace_partition(table, stale_value, df.limit(0))
        else:
            self._swap(table, df)
        self.register(table, schema_ddl(df))

    def _swap(self, table: Table, df: DataFrame) -> None:
        """Replace the contents of an unpartitioned directory only when the write commits.

        Spark supports this only for partitions, so the directory is registered as the single
        partition of a staging table in ``<root>/_staging``, where the files are written.
        Recreating the staging table also clears any files left by an interrupted write.
        """
        path = self.output_folder(table)
        marker = self.root / f"{table.folder}/{_OUTGOING}"
        staging_table = Table(
            f"{table.name}__next", f"_staging/{table.name}", table.format, ("_slot",)
        )
        staging_name = self.qualified(staging_table.name)
        staging_df = df.withColumn("_slot", F.lit(0))
        self._drop(staging_table.name)
        staging_table.writer(staging_df.limit(0)).mode("overwrite").save(
            self.output_folder(staging_table)
        )
        options = table.write_options(df)
        self._create_entry(
            staging_table,
            schema_ddl(staging_df),
            partitionOverwriteMode="dynamic",
            **options,
        )
        try:
            self.spark.sql(
                f"ALTER TABLE {staging_name} ADD PARTITION (_slot=0) LOCATION {_quote_sql_string(path)}"
            )
            marker.write_text("")
            staging_df.write.insertInto(staging_name, overwrite=True)
        finally:
            self._drop(staging_table.name)
        # Dynamic partition overwrite is a no-op for empty input, so truncate explicitly.
        if marker.exists():
            table.writer(df.limit(0)).mode("overwrite").save(path)

    def _write_partitions(
        self, table: Table, df: DataFrame, mode: str
    ) -> set[PartitionValue]:
        """Write ``df``, register only the affected partitions and return their values."""
        path = self.output_folder(table)
        if not table.partition_by:
            table.writer(df).mode(mode).save(path)
            return set()
        (partition_col,) = table.partition_by
        values = distinct_values(df, F.col(partition_col))
        table.writer(df).option("partitionOverwriteMode", "dynamic").mode(mode).save(
            path
        )
        self._add_partitions(table, values)
        return values

    def _add_partitions(self, table: Table, values: Collection[PartitionValue]) -> None:
        (partition_col,) = table.partition_by
        literals = (
            "NULL" if value is None else _quote_sql_string(str(value))
            for value in values
        )
        if clauses := " ".join(
            f"PARTITION ({partition_col} = {value})" for value in literals
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table.name)} ADD IF NOT EXISTS {clauses}"
            )

    def _claim_database(self) -> None:
        expected_comment = f"Lake at {self.root}"
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` COMMENT {_quote_sql_string(expected_comment)}"
                f" LOCATION {_quote_sql_string(str(self.root / '_database'))}"
            )
            return
        existing_comment = (
            self.spark.catalog.getDatabase(self.database).description or ""
        )
        if (
            existing_comment.startswith("Lake at ")
            and existing_comment != expected_comment
        ):
            raise LakeError(f"database {self.database} is taken: {existing_comment}")

    def _create_entry(self, table: Table, schema: str, **extra_options: str) -> None:
        clauses = [
            f"CREATE TABLE {self.qualified(table.name)} ({schema}) USING {table.format}"
        ]
        if options := _FORMAT_OPTIONS[table.format] | extra_options:
            options_sql = ", ".join(
                f"{key} {_quote_sql_string(value)}" for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({options_sql})")
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
        clauses.append(f"LOCATION {_quote_sql_string(str(self.root / table.folder))}")
        self.spark.sql(" ".join(clauses))
        if table.partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(table.name))

    def _is_external(self, name: str) -> bool:
        """Return whether the table is in the catalog, raising if it is not external.

        Managed tables are rejected because dropping one also deletes its data.
        """
        if not self.has(name):
            return False
        if self.spark.catalog.getTable(self.qualified(name)).tableType != "EXTERNAL":
            raise LakeError(
                f"{self.qualified(name)} exists and is not an external table"
            )
        return True

    def _drop(self, name: str) -> None:
        if self._is_external(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    def _note(self, name: str) -> Location:
        return self.root / f"_tables/{name}"

    def _write_note(self, table: Table, schema: str | None) -> None:
        """Write a table's metadata file. ``schema`` is None until the data is fully written."""
        self._note(table.name).write_text(
            json.dumps({"table": asdict(table), "schema": schema})
        )

    def _read_note(self, name: str) -> dict:
        metadata = json.loads(self._note(name).read_text())
        table = Table(**metadata["table"])
        return {
            **metadata,
            "table": replace(table, partition_by=tuple(table.partition_by)),
        }
