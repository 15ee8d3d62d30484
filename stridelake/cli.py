"""Build, check and maintain the zones of a lake, or run a named query on an export."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stridelake.models import holdout
from stridelake.operators.named_sql import run_sql_with_tables
from stridelake.plans import (
    build,
    deliveries,
    layout,
    merge,
    release,
    validation,
    withdrawal,
    zones,
)
from stridelake.session import start_session
from stridelake.sources import landing
from stridelake.sources.export import Export
from stridelake.sources.lake import Lake, LakeError
from stridelake.sources.location import Location
from stridelake.sources.schemas import ACCELEROMETER, CUSTOMER, SOURCES, STEP_TRAINER
from stridelake.sources.scratch import scratch_scope
from stridelake.streaming import batches, ingest, monitors, scores
from stridelake.streaming import zones as zone_streams

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("sources", "plans", "reports", "models", "streaming")

# Each stream's job, the sources whose landing folders it follows, and the tables that it looks up.
_STREAMING_JOBS = {
    "accelerometer_trusted": (
        zone_streams.follow_phone_readings,
        [ACCELEROMETER],
        ["customer_landing"],
    ),
    "customer_curated": (
        zone_streams.follow_curated_customers,
        [ACCELEROMETER],
        ["customer_landing"],
    ),
    "step_trainer_trusted": (
        zone_streams.follow_device_readings,
        [STEP_TRAINER],
        ["customer_curated"],
    ),
    "machine_learning_curated": (
        zone_streams.follow_training_rows,
        [STEP_TRAINER, ACCELEROMETER],
        ["customer_landing"],
    ),
    "step_trainer_distinct": (ingest.drop_resent_readings, [STEP_TRAINER], []),
    "hourly_consent": (
        monitors.monitor_hourly_consent,
        [ACCELEROMETER],
        ["customer_landing"],
    ),
    "device_sessions": (monitors.monitor_device_sessions, [STEP_TRAINER], []),
    "consent_state": (monitors.monitor_consent, [CUSTOMER], []),
    "step_scores": (scores.score_steps, [ACCELEROMETER], ["customer_landing"]),
}

_ZONE_TABLES = {table.name: table for table in zones.ZONE_TABLES}


def discover_queries() -> dict[str, Query]:
    """The public functions of every package's ``queries`` module."""
    modules = [
        import_module(f"stridelake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Returns 0, or 1 if the zones fail their checks, or 2 if it cannot run."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:36}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    app_name = f"stridelake {args.command} {vars(args).get('name', '')}".strip()
    spark = spark or start_session(app_name, dict(args.conf))
    try:
        with scratch_scope(spark):
            if args.command == "query":
                _write_or_show(discover_queries()[args.name](spark, args.export), args)
            else:
                _write_or_show(args.run(_open_lake(spark, args), args), args)
    except validation.InvalidZones as error:
        log.error("%s", error)
        return 1
    except LakeError as error:
        log.error("%s", error)
        return 2
    return 0


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    if args.command != "register" and not Location(spark, args.root).exists():
        raise LakeError(f"{args.root} does not exist; use register to start a new lake")
    return landing.open_with_landing(spark, args.root, args.database)


def _write_or_show(result: DataFrame | None, args: argparse.Namespace) -> None:
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _register(lake: Lake, args: argparse.Namespace) -> None:
    """Register the landing folders as tables with their fixed schemas."""
    if args.loaded:
        for source in SOURCES:
            landing.register_landing(lake, source, Export(lake.spark, args.loaded))


def _job(lake: Lake, args: argparse.Namespace) -> None:
    """Run one zone job by itself."""
    zones.run_job(lake, args.name, args.duplicates)


def _build(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild all zones from the landing data, and validate them."""
    build.build_zones(lake, args.duplicates)
    validation.require_valid_zones(lake)


def _resume(lake: Lake, _: argparse.Namespace) -> None:
    """Finish a build that stopped midway, and validate the zones."""
    build.resume_zones(lake)
    validation.require_valid_zones(lake)


def _validate(lake: Lake, args: argparse.Namespace) -> None:
    """Check the stored zones."""
    validation.require_valid_zones(lake, args.output)


def _evidence(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show the checks that validate has kept in a folder, and what changed from run to run."""
    return validation.read_validation_history(lake.spark, args.folder).orderBy(
        "run_no", "check_name"
    )


def _reconcile(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Count the rows that a rebuild would add to and remove from each zone table."""
    return validation.reconcile_zones(lake)


def _preview(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show some rows of tables."""
    return validation.preview(
        lake.spark, {name: lake.read(name) for name in args.tables}
    )


def _sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the lake's tables."""
    tables = lake.spark.catalog.listTables(lake.database)
    bound = {
        table.name: lake.read(table.name) for table in tables if not table.isTemporary
    }
    if monitors.CONSENT_CHANGES.name in bound:
        bound["consent_state"] = monitors.get_current_consent(lake)
    return run_sql_with_tables(lake.spark, args.statement, bound)


def _quarantine(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Set aside the landed lines that do not fit their schema, and count them by reason."""
    deliveries.quarantine_delivery(
        lake, {s: landing.read_landed_lines(lake, s) for s in SOURCES}
    )
    return lake.read(deliveries.QUARANTINE.name).groupBy("source", "reason").count()


def _deliver(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Land the lines of an export, rebuild all zones and validate them."""
    lines = Export(lake.spark, args.export).lines_by_source()
    sizes = merge.refresh_after_delivery(lake, lines)
    validation.require_valid_zones(lake)
    return sizes


def _merge(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Land the lines of an export and bring all zones up to date, without a rebuild."""
    return merge.merge_delivery(lake, Export(lake.spark, args.export).lines_by_source())


def _customers(lake: Lake, args: argparse.Namespace) -> None:
    """Store customer_latest and customer_history, or merge the lines of an export into them."""
    if args.export:
        delivered = Export(lake.spark, args.export).delivered(CUSTOMER)
        deliveries.upsert_customers(lake, delivered)
        deliveries.merge_customer_history(lake, delivered)
    else:
        deliveries.initialize_customer_latest(lake, lake.read(CUSTOMER.landing_table))
        deliveries.initialize_customer_history(lake, lake.read(CUSTOMER.landing_table))


def _ingest(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Add the lines that are new in an export to the landing data, and show the ledger of files."""
    export = Export(lake.spark, args.export)
    ingest.ingest_lines(
        lake, {source: export.lines_stream(source) for source in SOURCES}
    )
    return ingest.read_ledger(lake)


def _purge(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Remove the people who have withdrawn their consent, from the zones and from later builds."""
    return withdrawal.purge_withdrawn(lake)


def _convert(lake: Lake, args: argparse.Namespace) -> None:
    """Switch a zone table from JSON to Parquet."""
    layout.convert_to_parquet(lake, _ZONE_TABLES[args.name])


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Merge the small files of a zone table."""
    layout.compact(lake, _ZONE_TABLES[args.name])


def _partition(lake: Lake, args: argparse.Namespace) -> None:
    """Store a copy of the training table by day, or rebuild one day of that copy."""
    if args.date:
        layout.rebuild_date_partition(
            lake, args.date, *map(lake.read, zones.TRAINING_INPUTS)
        )
    else:
        layout.publish_by_day(lake, lake.read(zones.MACHINE_LEARNING_CURATED.name))


def _train(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Store the distance and step models, and show their errors on held-out days."""
    return holdout.train_both(
        lake, holdout.examples(*map(lake.read, zones.TRAINING_INPUTS))
    )


def _release(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Store and give out the training table with pseudonyms for emails and serial numbers."""
    key = (
        Location(lake.spark, args.key_file).read_text().strip()
        if args.key_file
        else None
    )
    return release.publish_release(lake, key)


def _follow(lake: Lake, args: argparse.Namespace) -> None:
    """Bring a table up to date with the files that have landed since its last run."""
    if args.restart:
        batches.reset_stream(lake, args.name)
    job, sources, lookups = _STREAMING_JOBS[args.name]
    streams = (landing.stream_landing(lake, source) for source in sources)
    job(lake, *streams, *(zones.read_input(lake, name) for name in lookups))


def _export(lake: Lake, args: argparse.Namespace) -> None:
    """Write the landing data to a new folder as Parquet, for the named queries."""
    landing.export_landing(lake, args.folder)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    on_spark = argparse.ArgumentParser(add_help=False)
    on_spark.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    on_lake = argparse.ArgumentParser(add_help=False, parents=[on_spark])
    on_lake.add_argument(
        "--root", required=True, help="the folder that holds the zones"
    )
    on_lake.add_argument(
        "--database", default="stridelake", help="the lake's catalog database"
    )
    with_result = argparse.ArgumentParser(add_help=False)
    with_result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    with_result.add_argument(
        "--show", type=int, default=100, help="otherwise, the rows to print"
    )
    training = argparse.ArgumentParser(add_help=False)
    training.add_argument(
        "--duplicates",
        choices=zones.DEDUP_STRATEGIES,
        default="keep_all",
        help="what the training job does about repeated rows",
    )

    def lake_command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        command = commands.add_parser(
            name, help=run.__doc__, parents=[on_lake, *parents]
        )
        command.set_defaults(run=run)
        return command

    lake_command(_register).add_argument(
        "--loaded", help="an export with earlier landing data"
    )
    lake_command(_job, training).add_argument(
        "name", choices=[job.name for job in zones.JOBS]
    )
    lake_command(_build, training)
    lake_command(_resume)
    lake_command(_validate).add_argument(
        "--output", help="a folder that keeps every run's checks"
    )
    lake_command(_evidence, with_result).add_argument("folder")
    lake_command(_reconcile, with_result)
    lake_command(_preview, with_result).add_argument("tables", nargs="+")
    lake_command(_sql, with_result).add_argument("statement")
    lake_command(_quarantine, with_result)
    lake_command(_deliver, with_result).add_argument("export")
    lake_command(_merge, with_result).add_argument("export")
    lake_command(_customers).add_argument("export", nargs="?")
    lake_command(_ingest, with_result).add_argument("export")
    lake_command(_purge, with_result)
    lake_command(_convert).add_argument("name", choices=_ZONE_TABLES)
    lake_command(_compact).add_argument("name", choices=_ZONE_TABLES)
    lake_command(_partition).add_argument("--date", type=datetime.date.fromisoformat)
    lake_command(_train, with_result)
    lake_command(_release, with_result).add_argument(
        "--key-file", help="a file with a secret key"
    )
    follow = lake_command(_follow)
    follow.add_argument("name", choices=_STREAMING_JOBS)
    follow.add_argument(
        "--restart", action="store_true", help="empty the table and start over"
    )
    lake_command(_export).add_argument("folder")

    commands.add_parser("queries", help="List the named queries.")
    query = commands.add_parser(
        "query", help="Run a named query.", parents=[on_spark, with_result]
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--export", required=True, help="the folder of Parquet tables to read"
    )
    return parser
