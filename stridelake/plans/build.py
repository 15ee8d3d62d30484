"""Run the zone jobs in dependency order and resume interrupted builds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stridelake.plans.validation import require_valid_zones
from stridelake.plans.zones import JOBS, MACHINE_LEARNING_CURATED, get_jobs
from stridelake.sources.lake import Lake
from stridelake.sources.landing import open_with_landing
from stridelake.sources.location import Location

log = logging.getLogger(__name__)


def build_zones(lake: Lake, dedup_strategy: str = "keep_all") -> dict[str, int]:
    """Rebuild all five zone tables in place and return the run number that completed each.

    ``dedup_strategy`` applies to the training job and is persisted so a resumed build reuses it.
    """
    builds_root = lake.root / "_builds"
    build_dir = builds_root.numbered(builds_root.last_number() + 1)
    (build_dir / "_duplicates").write_text(get_jobs(dedup_strategy)[-1].duplicates)
    return _run_pending_jobs(lake, build_dir)


def resume_zones(lake: Lake) -> dict[str, int]:
    """Run the pending jobs of the latest build.

    Each completed job writes an empty marker file, ``<root>/_builds/<build>/<run>/<table>``. A job
    without a marker is rerun along with all later jobs, overwriting their previous output. Returns
    the run number that completed each table.
    """
    builds_root = lake.root / "_builds"
    return _run_pending_jobs(lake, builds_root.numbered(builds_root.last_number() or 1))


def build_from_files(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Build a validated training table from the JSON landing folders under ``root``."""
    lake = open_with_landing(spark, root, database)
    build_zones(lake)
    require_valid_zones(lake)
    return lake.read(MACHINE_LEARNING_CURATED.name)


def _run_pending_jobs(lake: Lake, build_dir: Location) -> dict[str, int]:
    run_by_table = {
        table: int(run)
        for run in build_dir.names()
        for table in (build_dir / run).names()
    }
    run_no = build_dir.last_number() + 1
    run_dir = build_dir.numbered(run_no)
    run_dir.make_folder()
    upstream_run_no = 1
    strategy_file = build_dir / "_duplicates"
    for job in get_jobs(strategy_file.read_text()) if strategy_file.exists() else JOBS:
        table = job.target.name
        if run_by_table.get(table, 0) < upstream_run_no or not lake.has(table):
            log.info("running %s", job.name)
            job.run(lake)
            (run_dir / table).write_text("")
            run_by_table[table] = run_no
        upstream_run_no = run_by_table[table]
    return {job.target.name: run_by_table[job.target.name] for job in JOBS}
