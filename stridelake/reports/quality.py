"""Data quality reports for landing data and raw source files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.consent import RESEARCH_CONSENT, missing_consent_counts
from stridelake.functions.keys import normalize_key
from stridelake.functions.measures import DISTANCE, has_valid_distance
from stridelake.functions.strict_json import is_object, parse_entries
from stridelake.functions.times import DAY_MS, HOUR_MS, utc_date
from stridelake.operators.bags import union_with_label
from stridelake.sources.records import read_records
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, STEP_TRAINER, Source

# The customer column that each sensor's join key references.
_CUSTOMER_KEYS = {ACCELEROMETER: "email", STEP_TRAINER: "serialnumber"}

# Maps the first character of a ``parse_entries`` value to its JSON type. The default is number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def count_missing_consent(customer_lines: DataFrame) -> DataFrame:
    """Count null and empty consent in raw customer lines, where they are still distinguishable."""
    records = read_records(customer_lines, CUSTOMER, as_text=[RESEARCH_CONSENT])
    return records.agg(F.count("*").alias("records"), *missing_consent_counts())


def detect_schema_drift(lines: Mapping[Source, DataFrame]) -> DataFrame:
    """Report each top-level key and JSON type: whether declared, record count and first arrival."""
    entries = F.col("parsed.entries")
    keys = F.array_distinct(F.map_keys(entries))
    first_per_key = F.map_from_arrays(keys, F.transform(keys, lambda key: entries[key]))
    deduplicated = F.when(F.size(keys) == F.size(entries), entries).otherwise(
        first_per_key
    )
    json_type = F.when(F.isnull("initial"), "null")
    for first_char, type_name in _JSON_TYPES.items():
        json_type = json_type.when(F.col("initial") == first_char, type_name)

    def summarize_keys(source: Source) -> DataFrame:
        json_key = F.substr("key", F.lit(2))
        return (
            lines[source]
            .selectExpr("landed_ms", f"{parse_entries('raw_line')} AS parsed")
            .filter(is_object("parsed"))
            .select("landed_ms", F.explode(deduplicated))
            .groupBy("key", F.substring("value", 1, 1).alias("initial"))
            .agg(F.count("*").alias("records"), F.min("landed_ms").alias("landed_ms"))
            .groupBy(
                json_key.alias("json_key"),
                json_type.otherwise("number").alias("json_type"),
                json_key.isin(source.json_keys).alias("declared"),
            )
            .agg(
                F.sum("records").alias("records"),
                F.min("landed_ms").alias("first_landed_ms"),
            )
        )

    return union_with_label(
        "source", {source.name: summarize_keys(source) for source in lines}
    )


def summarize_late_deliveries(lines: Mapping[Source, DataFrame]) -> DataFrame:
    """Count future-dated and late-arriving records per source and arrival date."""
    event_times = {
        source.name: read_records(source_lines, source, keep=["landed_ms"]).select(
            "landed_ms", F.col(source.time).alias("time")
        )
        for source, source_lines in lines.items()
    }
    # Cast to decimal to avoid overflow: the difference of two 64-bit timestamps needs 65 bits.
    delay = F.col("landed_ms").cast("decimal(20)") - F.col("time")
    return (
        union_with_label("source", event_times)
        .groupBy("source", utc_date("landed_ms").alias("landed_date"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("time").isNull()).alias("without_time"),
            F.count_if(delay < 0).alias("ahead"),
            F.count_if(delay > HOUR_MS).alias("over_hour"),
            F.count_if(delay > DAY_MS).alias("over_day"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, empty strings and exact distinct values per column in one scan per table."""

    def build_column_stats(name: str, sql_type: str) -> Column:
        is_empty = F.col(name) == "" if sql_type == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(is_empty).alias("empty_count"),
            F.count_distinct(name).alias("distinct_count"),
        )

    def profile_table(df: DataFrame) -> DataFrame:
        column_stats = F.array(*(build_column_stats(*column) for column in df.dtypes))
        return df.agg(column_stats.alias("tallies")).select(F.inline("tallies"))

    return union_with_label(
        "table_name", {name: profile_table(df) for name, df in tables.items()}
    )


def find_duplicate_readings(readings: Mapping[Source, DataFrame]) -> DataFrame:
    """Find phones and devices with duplicate timestamps; count exact duplicates and conflicts."""

    def count_duplicates(source: Source) -> DataFrame:
        value_columns = [
            name for name in source.columns if name not in (source.key, source.time)
        ]
        return (
            readings[source]
            .filter(F.col(source.key).isNotNull() & F.col(source.time).isNotNull())
            .groupBy(
                normalize_key(source.key, "sensor_key"), source.time, *value_columns
            )
            .agg(F.count("*").alias("copies"))
            .groupBy("sensor_key", source.time)
            .agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"))
            .groupBy("sensor_key")
            .agg(
                F.sum("copies").alias("readings"),
                F.count("*").alias("instants"),
                F.sum(F.col("copies") - F.col("variants")).alias("exact_repeats"),
                F.count_if(F.col("variants") > 1).alias("clashing_instants"),
            )
            .filter(F.col("readings") > F.col("instants"))
        )

    return union_with_label(
        "source", {source.name: count_duplicates(source) for source in readings}
    )


def count_device_faults(device_readings: DataFrame) -> DataFrame:
    """Return counts by fault type and the ``fault_share`` of each device with faulty readings.

    A device clock resets to the Unix epoch (1 January 1970) after a power loss.
    """
    faults = {
        "no_time": F.isnull("sensorreadingtime"),
        "reset_clock": F.col("sensorreadingtime").between(0, DAY_MS - 1),
        "no_distance": F.isnull(DISTANCE),
        "error_codes": ~has_valid_distance(),
    }
    return (
        device_readings.filter(F.col("serialnumber").isNotNull())
        .groupBy(normalize_key("serialnumber"))
        .agg(
            F.count("*").alias("readings"),
            *(F.count_if(condition).alias(name) for name, condition in faults.items()),
            (F.count_if(F.greatest(*faults.values())) / F.count("*")).alias(
                "fault_share"
            ),
        )
        .filter(F.col("fault_share") > 0)
    )


def find_whitespace_key_mismatches(
    readings: Mapping[Source, DataFrame], customers: DataFrame
) -> DataFrame:
    """Find sensor keys that match a customer only after trimming spaces, with reading counts."""

    def find_mismatches(source: Source) -> DataFrame:
        customer_keys = customers.select(
            normalize_key(_CUSTOMER_KEYS[source], "customer_key")
        ).distinct()
        trimmed_keys = customer_keys.groupBy(
            F.trim("customer_key").alias("trimmed")
        ).agg(F.min("customer_key").alias("customer_key"))
        return (
            readings[source]
            .groupBy(normalize_key(source.key, "sensor_key"))
            .agg(F.count("*").alias("readings"))
            .join(customer_keys.toDF("sensor_key"), "sensor_key", "anti")
            .withColumn("trimmed", F.trim("sensor_key"))
            .join(trimmed_keys.filter(F.col("trimmed") != ""), "trimmed")
            .select("sensor_key", "customer_key", "readings")
        )

    return union_with_label(
        "source", {source.name: find_mismatches(source) for source in readings}
    )
