"""Spark session setup and concurrent execution of actions.

The library works with any session. These settings only improve performance.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stridelake.operators.skew import SKEW_JOIN_SETTINGS

DEFAULT_SPARK_CONF = {
    **SKEW_JOIN_SETTINGS,
    # Uploaded files are small. At the default open cost of 4 MB, a task would read only 32.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds session artifacts, so all jobs can share one class loader and its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def start_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``spark-submit`` or ``conf`` sets the master, memory and catalog."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
