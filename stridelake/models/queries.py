"""Train models on an export folder. Models that are persisted go to a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.models import linear, styles, unsteadiness
from stridelake.plans.zones import training_rows
from stridelake.sources.export import Export
from stridelake.sources.lake import Lake


def distance_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit distance as a linear function of acceleration over the whole training table."""
    return linear.fit_distance(
        training_rows(*Export(spark, data_dir).readings_and_customers())
    )


def device_distance_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit distance against vertical acceleration for each device."""
    training_df = training_rows(*Export(spark, data_dir).readings_and_customers())
    return linear.fit_distance_per_device(training_df)


def motion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consenting users into three movement styles."""
    export = Export(spark, data_dir)
    return styles.cluster_movement_styles(
        styles.compute_axis_stddevs(export.phone_readings, export.customers)
    )


def unusual_motion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each consenting user's baseline movement and score their sessions for unsteadiness."""
    sessions = unsteadiness.compute_session_indicators(
        *Export(spark, data_dir).readings_and_customers()
    )
    return unsteadiness.score_sessions(sessions)
