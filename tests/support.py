"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stridelake.sources.lake import Lake
from stridelake.sources.schemas import LINES_SCHEMA, SOURCES

EXPORT_SCHEMAS = {source.landing_table: source.schema for source in SOURCES}
EXPORT_SCHEMAS |= {source.lines_table: LINES_SCHEMA for source in SOURCES}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's default setting, which requires the library to salt hot keys itself.
NO_FORCED_SKEW_JOIN = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
}
_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_to_export(export_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Append a Parquet file to each given table; create any other missing tables as empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        table_dir = export_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(tables.get(name, ()), schema), part_file)
    return str(export_dir)


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        path = Path(export_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, export_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected = connect_duckdb(export_dir).sql(query)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx, expected_row))


def list_data_files(lake: Lake, subdir: str) -> dict[Path, int]:
    """Map each data file under a local lake directory to its modification time."""
    root = Path(str(lake.root / subdir).removeprefix("file:"))
    files = (
        path for path in root.rglob("*") if path.is_file() and path.name[0] not in "._"
    )
    return {path: path.stat().st_mtime_ns for path in files}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_output_rows(df: DataFrame) -> int:
    """Run the query with AQE disabled and return the largest output row count of any plan node."""

    def iter_row_counts(node) -> Iterator[int]:
        if node.metrics().contains("numOutputRows"):
            yield node.metrics().apply("numOutputRows").value()
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan()))


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run the query with AQE disabled and return the total shuffle bytes written."""

    def iter_shuffle_bytes(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleBytesWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_bytes(node.children().apply(i))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum(iter_shuffle_bytes(df._jdf.queryExecution().executedPlan()))


def _approx(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected_rows), key=lambda row: [sort_key(value) for value in row]
    )
