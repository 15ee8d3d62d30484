"""CLI tests. The catalog database is dropped before each command to simulate a new session."""

import json
from uuid import uuid4

import pytest

from stridelake.cli import main
from stridelake.plans.validation import read_validation_history
from stridelake.sources.scratch import get_scratch_folder
from tests.support import append_to_export

# Synthetic landing data: one customer with research consent and one without.
FILES = {
    "customer": [
        {
            "email": "Ann@x.example",
            "serialNumber": "A",
            "shareWithResearchAsOfDate": "5",
        },
        {
            "email": "bob@x.example",
            "serialNumber": "B",
            "shareWithResearchAsOfDate": "",
        },
    ],
    "accelerometer": [
        {"user": "ann@x.example", "timestamp": 10, "x": 1, "y": 2, "z": 3},
        {"user": "bob@x.example", "timestamp": 10, "x": 4, "y": 5, "z": 6},
        "no object",
    ],
    "step_trainer": [
        {"sensorReadingTime": 10, "serialNumber": "a", "distanceFromObject": 100},
        {"sensorReadingTime": 10, "serialNumber": "b", "distanceFromObject": 200},
    ],
}
TRAINING_ROW = ("ann@x.example", 10, 1.0, 2.0, 3.0, "a", 10, 100)


@pytest.fixture
def run(spark, tmp_path):
    for source, records in FILES.items():
        folder = tmp_path / source / "landing"
        folder.mkdir(parents=True)
        (folder / "upload.json").write_text("\n".join(map(json.dumps, records)))
    database = f"cli_{uuid4().hex}"

    def run_command(*args):
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        return main([*args, "--root", str(tmp_path), "--database", database], spark)

    return run_command


def test_build_inspect_and_validate(spark, run, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    assert run("job", "machine_learning_curated") == 2
    assert run("build") == 0
    assert run("convert", "accelerometer_trusted") == 0
    assert run("job", "machine_learning_curated") == 0
    assert (
        run("sql", "SELECT * FROM machine_learning_curated", "--output", output_path)
        == 0
    )
    assert spark.read.parquet(output_path).collect() == [TRAINING_ROW]

    assert run("preview", "customer_trusted") == run("quarantine") == run("purge") == 0
    stdout = capsys.readouterr().out
    assert "Ann@x.example" in stdout and "malformed" in stdout and "bob@" not in stdout

    history_path = str(tmp_path / "evidence")
    assert run("validate", "--output", history_path) == 0
    (tmp_path / "step_trainer/trusted/stray.json").write_text('{"serialnumber":"b"}')
    assert run("validate", "--output", history_path) == run("resume") == 1
    changed_df = read_validation_history(spark, history_path).filter(
        "observed_change <> 0"
    )
    assert sorted(changed_df.collect()) == [
        (2, "orphan_step_rows", 1, 0, False, 1),
        (2, "step_trainer_trusted_count", 2, None, None, 1),
    ]


def test_build_and_job_accept_duplicates_option(spark, run, tmp_path):
    (tmp_path / "step_trainer/landing/again.json").write_text(
        json.dumps(FILES["step_trainer"][0])
    )
    training_path = str(tmp_path / "step_trainer/curated")
    assert run("build", "--duplicates", "one_row_per_key") == 0
    assert spark.read.parquet(training_path).collect() == [TRAINING_ROW]
    assert run("merge", append_to_export(tmp_path / "delivery", {})) == 2
    assert run("job", "machine_learning_curated", "--duplicates", "keep_all") == 0
    assert spark.read.parquet(training_path).collect() == [TRAINING_ROW] * 2


def test_follow_processes_new_landing_files(spark, run, tmp_path):
    assert run("follow", "machine_learning_curated") == 0
    (tmp_path / "step_trainer/landing/again.json").write_text(
        json.dumps(FILES["step_trainer"][0])
    )
    assert run("follow", "machine_learning_curated") == 0
    assert run("compact", "machine_learning_curated") == 0
    training_df = spark.read.parquet(str(tmp_path / "step_trainer/curated"))
    assert (
        training_df.collect() == [TRAINING_ROW] * 2
        and len(training_df.inputFiles()) == 1
    )

    late_consent = FILES["customer"][1] | {"shareWithResearchAsOfDate": 99}
    (tmp_path / "customer/landing/bob.json").write_text(json.dumps(late_consent))
    assert run("follow", "machine_learning_curated", "--restart") == 0
    training_df = spark.read.parquet(str(tmp_path / "step_trainer/curated"))
    assert sorted(row.serialnumber for row in training_df.collect()) == ["a", "a", "b"]


def test_build_fails_on_missing_root_without_creating_it(spark, tmp_path):
    assert main(["build", "--root", str(tmp_path / "typo")], spark) == 2
    assert not (tmp_path / "typo").exists()


def test_ingest_delivery_and_release_training_table(spark, run, tmp_path, capsys):
    line = json.dumps({"user": "ann@x.example", "timestamp": 10, "x": 7.5})
    delivery = append_to_export(
        tmp_path / "delivery", {"accelerometer_lines": [("f", 1, 0, line)]}
    )
    assert run("build") == run("partition") == run("merge", delivery) == 0
    assert spark.read.json(str(tmp_path / "accelerometer/trusted")).count() == 2

    assert run("deliver", delivery) == run("partition", "--date", "1970-01-01") == 0
    assert (
        spark.read.parquet(str(tmp_path / "step_trainer/curated_by_day")).count() == 2
    )
    assert run("reconcile") == run("release") == 0
    stdout = capsys.readouterr().out
    assert "7.5" in stdout and "false" not in stdout and "ann@" not in stdout


def test_named_queries_run_on_lake_export(spark, run, tmp_path, capsys):
    export_path = str(tmp_path / "export")
    output_path = str(tmp_path / "result")
    assert run("export", export_path) == 0
    args = [
        "query",
        "orphan_step_readings",
        "--export",
        export_path,
        "--output",
        output_path,
    ]
    assert main(args, spark) == 0
    assert spark.read.parquet(output_path).collect() == [("b", "no_consent", 1)]
    scratch_before = get_scratch_folder(spark).names()
    assert (
        main(["query", "customer_landing_to_trusted", "--export", export_path], spark)
        == 0
    )
    assert get_scratch_folder(spark).names() == scratch_before
    assert main(["queries"]) == 0
    assert "orphan_step_readings" in capsys.readouterr().out
