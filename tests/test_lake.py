import dataclasses
import json
import math
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stridelake.sources import landing
from stridelake.sources.lake import Lake, Table
from stridelake.sources.schemas import ACCELEROMETER, STEP_TRAINER
from stridelake.sources.scratch import materialize, scratch_scope, get_scratch_folder
from tests.support import assert_same_rows, list_data_files, make_df, settings

NUMBERS = Table("numbers", "some/numbers", "json")


def reopen_lake(lake):
    """Drop the catalog database and reopen the lake to simulate a new Spark application."""
    lake.spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    return Lake.open(lake.spark, str(lake.root), lake.database)


def inject_failure(df, failing_id):
    return df.select(
        F.when(F.col("id") == failing_id, F.raise_error("stop"))
        .otherwise(1)
        .alias("id")
    )


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_edge_case_values_round_trip(spark, lake, file_format):
    texts = ["", " ", "a\r\nb ", '"\\', "\x00🙂", "NaN", None]
    numbers = [math.nan, math.inf, -math.inf, -0.0, 5e-324, 0.1 + 0.2, None]
    rows = [(text, number, None) for text, number in zip(texts, numbers)] * 2
    table = dataclasses.replace(NUMBERS, format=file_format)
    lake.publish(table, make_df(spark, rows, "text string, number double, nothing int"))
    stored_rows = lake.read(table.name).collect()
    assert sorted(repr(tuple(row)) for row in stored_rows) == sorted(map(repr, rows))


def test_parquet_uses_snappy_regardless_of_session_config(spark, lake):
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        lake.publish(Table("t", "t"), spark.range(1, numPartitions=1))
    (file,) = list_data_files(lake, "t")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "SNAPPY"


def test_publish_overwrites_existing_files_and_schema(spark, lake):
    lake.publish(NUMBERS, spark.range(5))
    lake.publish(NUMBERS, spark.range(1).toDF("other"))
    assert lake.read("numbers").dtypes == [("other", "bigint")]
    assert (
        "".join(file.read_text() for file in list_data_files(lake, NUMBERS.folder))
        == '{"other":0}\n'
    )


@pytest.mark.parametrize("partition_by", [(), ("odd",)])
def test_table_can_be_overwritten_with_subset_of_itself(spark, lake, partition_by):
    table = dataclasses.replace(NUMBERS, partition_by=partition_by)
    lake.publish(
        table, spark.range(5).withColumn("odd", F.nullif(F.col("id") % 2, F.lit(0)))
    )
    lake.publish(table, lake.read("numbers").filter("id < 2"))
    assert_same_rows(lake.read("numbers"), [(0, None), (1, 1)])
    lake.rewrite(table, lake.read("numbers").filter("id > 0"))
    assert_same_rows(lake.read("numbers"), [(1, 1)])
    lake.rewrite(table, lake.read("numbers").filter("id > 1"))
    assert lake.read("numbers").isEmpty()
    assert not any(
        file.read_text()
        for file in list_data_files(lake, "some") | list_data_files(lake, "_staging")
    )


@pytest.mark.parametrize("write", [Lake.publish, Lake.rewrite])
def test_failed_write_leaves_table_unchanged(spark, lake, write):
    lake.publish(NUMBERS, spark.range(5))
    files_before = list_data_files(lake, NUMBERS.folder)
    with pytest.raises(Exception, match="stop"):
        write(lake, NUMBERS, inject_failure(spark.range(9), 8))
    assert list_data_files(lake, NUMBERS.folder) == files_before
    assert (
        lake.read("numbers").count() == reopen_lake(lake).read("numbers").count() == 5
    )


def test_publish_removes_staging_files_from_killed_write(spark, lake):
    lake.publish(NUMBERS, spark.range(5))
    (lake.root / "_staging/numbers/killed/part-0.json").write_text('{"id":7}')
    lake.publish(NUMBERS, spark.range(1))
    assert lake.read("numbers").count() == 1 and not list_data_files(lake, "_staging")


def test_append_registers_only_partitions_it_writes(spark, lake):
    table = Table("by_id", "by_id", "json", partition_by=("id",))
    lake.publish(table, spark.range(1).select(F.lit("a").alias("text"), "id"))
    (lake.root / "by_id/id=7/stray.json").write_text("{}")
    lake.append(
        table, make_df(spark, [("b", 1), ("c", None)], "text string, id bigint")
    )
    lake.append(table, lake.read("by_id").limit(0))
    assert_same_rows(lake.read("by_id"), [("a", 0), ("b", 1), ("c", None)])


def test_reopen_registers_only_fully_written_tables(spark, lake):
    table = Table("by_id", "by_id", partition_by=("id",))
    lake.publish(table, spark.range(3).select(F.lit("a").alias("text"), "id"))
    with pytest.raises(Exception, match="stop"):
        lake.publish(NUMBERS, inject_failure(spark.range(5, numPartitions=1), 3))
    files_before = list_data_files(lake, ".")
    lake = reopen_lake(lake)
    assert not lake.has("numbers") and list_data_files(lake, ".") == files_before
    assert_same_rows(lake.read("by_id"), [("a", 0), ("a", 1), ("a", 2)])


def test_open_rejects_conflicting_root_or_invalid_database_name(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="is taken"):
        Lake.open(spark, str(tmp_path / "elsewhere"), lake.database)
    with pytest.raises(ValueError, match="not a database name"):
        Lake.open(spark, str(lake.root), "a`b")


def test_publish_does_not_overwrite_managed_table(spark, lake):
    spark.range(2).write.saveAsTable(lake.qualified("numbers"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.publish(NUMBERS, spark.range(5))
    assert lake.read("numbers").count() == 2


@pytest.mark.parametrize("folder", ["../elsewhere", "."])
def test_publish_writes_only_to_subfolders_of_root(spark, lake, folder):
    (lake.root / folder / "theirs.txt").write_text("keep")
    with pytest.raises(ValueError, match="can only be read"):
        lake.publish(Table("foreign", folder), spark.range(1))
    assert (lake.root / folder / "theirs.txt").read_text() == "keep"


def test_register_landing_preserves_files_and_picks_up_new_ones(lake):
    folder = lake.root / "step_trainer/landing"
    (folder / "a.json").write_text(
        '{"serialNumber":\r"A"}\r\n{"cut\n{"distanceFromObject":"3"}'
    )
    files_before = list_data_files(lake, "step_trainer")
    for _ in range(2):
        landing.register_landing(lake, STEP_TRAINER)
        assert_same_rows(
            lake.read("step_trainer_landing"), [(None, "A", None), (None, None, 3)]
        )
    assert list_data_files(lake, "step_trainer") == files_before
    (folder / "b.json").write_text("{}\n")
    (folder / "2024/day=01/c.json").write_text("{}\n")
    assert lake.read("step_trainer_landing").count() == 4


def test_read_landing_works_without_lake(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"distanceFromObject":"3"}\n{"distanceFromObject":""}\n[]'
    )
    typed_df = landing.read_landing(spark, str(tmp_path), STEP_TRAINER)
    text_df = landing.read_landing(
        spark, str(tmp_path), STEP_TRAINER, ["distancefromobject"]
    )
    assert [row[-1] for row in typed_df.collect() + text_df.collect()] == [
        3,
        None,
        "3",
        "",
    ]


def test_landing_retains_loaded_history_after_reopen(lake, odd):
    landing.register_landing(lake, ACCELEROMETER, loaded=odd)
    landing.land_lines(lake, ACCELEROMETER, odd.lines(ACCELEROMETER))
    lake = reopen_lake(lake)
    landing.register_landing(lake, ACCELEROMETER)
    expected_df = odd.phone_readings.union(odd.delivered(ACCELEROMETER))
    assert_same_rows(lake.read("accelerometer_landing"), expected_df)


def test_line_numbers_are_continuous_across_file_splits(spark, lake):
    text = "".join(
        json.dumps({"line": line_no}) + "\r\n" for line_no in range(1, 2_001)
    )
    for name in ("a.json", "b.json"):
        (lake.root / f"accelerometer/landing/{name}").write_text(text)
    landing.register_landing(lake, ACCELEROMETER)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = landing.read_landed_lines(lake, ACCELEROMETER).collect()
    assert len({(line.file_path, line.line_no) for line in lines}) == 4_000
    assert all(line.raw_line == json.dumps({"line": line.line_no}) for line in lines)


def test_materialize_writes_to_scratch_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(get_scratch_folder(spark).name in file for file in files)


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    scratch_before = get_scratch_folder(spark).names()
    with scratch_scope(spark):
        assert materialize(outer_df).count() == 3
    assert get_scratch_folder(spark).names() == scratch_before and outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
