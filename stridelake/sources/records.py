"""Parse raw JSON lines into typed records.

A valid record is a line containing exactly one strict JSON object. Keys must match exactly and
unknown keys are ignored. Numbers may be quoted. A value that is missing, null or invalid for its
column type is read as null without affecting other columns.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.strict_json import (
    is_object,
    number_value,
    parse_fields,
    text_value,
)
from stridelake.operators.bags import union_with_label
from stridelake.sources.schemas import Field, Source

_IS_RECORD = is_object("fields")


def _parse_fields_sql(source: Source) -> str:
    return f"{parse_fields('raw_line', source.json_keys)} AS fields"


def _field_text_sql(field: Field) -> str:
    return f"fields.`{field.json_key}`"


def _typed_columns_sql(source: Source, as_text: Collection[str] = ()) -> list[str]:
    def build_value_sql(field: Field) -> str:
        if field.sql_type == "string" or field.column in as_text:
            return text_value(_field_text_sql(field), "raw_line", field.json_key)
        return number_value(
            _field_text_sql(field), field.sql_type, "raw_line", field.json_key
        )

    return [f"{build_value_sql(field)} AS {field.column}" for field in source.fields]


def _is_blank() -> Column:
    return F.col("raw_line").rlike(r"\A[ \t]*\z")


def build_records_query(lines_table: str, source: Source) -> str:
    """Build the SQL equivalent of ``read_records`` over a catalog table, for use in a view."""
    return (
        f"SELECT {', '.join(_typed_columns_sql(source))}"
        f" FROM (SELECT raw_line, {_parse_fields_sql(source)} FROM {lines_table}) WHERE {_IS_RECORD}"
    )


def read_records(
    lines: DataFrame,
    source: Source,
    keep: Collection[str] = (),
    as_text: Collection[str] = (),
    fail_fast: bool = False,
) -> DataFrame:
    """Parse the ``raw_line`` column of a batch or streaming DataFrame into the landing schema.

    ``keep`` lists columns of ``lines`` to pass through, and ``as_text`` lists numeric columns to
    leave as strings. Blank and malformed lines are dropped; with ``fail_fast``, malformed lines
    raise an error instead.
    """
    is_record = F.expr(_IS_RECORD)
    if fail_fast:
        error = F.raise_error(F.lit(f"a {source.name} line is not one JSON object"))
        is_record = F.when(is_record | _is_blank(), is_record).otherwise(error)
    parsed = lines.selectExpr("*", _parse_fields_sql(source))
    return parsed.filter(is_record).selectExpr(
        *keep, *_typed_columns_sql(source, as_text)
    )


def classify_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Return every line with its landing columns and the first ``status`` that applies.

    - ``blank``: contains only spaces and tabs.
    - ``malformed``: is not a valid record.
    - ``no_known_key``: is a record with none of the source's keys.
    - ``unfit_value``: a numeric field is not a valid number for its type, null or an empty string.
    - ``ok``: none of the above.

    The landing columns are undefined for blank and malformed lines.
    """
    parsed = lines.selectExpr("*", _parse_fields_sql(source)).selectExpr(
        "*", *_typed_columns_sql(source)
    )
    has_value = F.coalesce(*map(_field_text_sql, source.fields)).isNotNull()
    # A null value is indistinguishable from a missing key, so all-null records are parsed again.
    has_known_key = has_value | F.arrays_overlap(
        F.json_object_keys("raw_line"), F.lit(source.json_keys)
    )
    cast_failures = [
        (F.col(_field_text_sql(field)) != "") & F.col(field.column).isNull()
        for field in source.fields
    ]
    status = (
        F.when(_is_blank(), "blank")
        .when(~F.expr(_IS_RECORD), "malformed")
        .when(~has_known_key, "no_known_key")
        .when(F.greatest(*cast_failures), "unfit_value")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("fields")


def classify_delivery(lines: Mapping[Source, DataFrame]) -> DataFrame:
    """Run ``classify_lines`` for each source and union the results, adding a ``source`` column.

    ``raw_line`` is kept only where the status is not ``ok``, which makes the result cheap to cache.
    """
    classified = {
        source.name: classify_lines(df, source) for source, df in lines.items()
    }
    invalid_line = F.when(F.col("status") != "ok", F.col("raw_line"))
    return union_with_label("source", classified).withColumn("raw_line", invalid_line)
