"""Streaming inference on phone readings with the saved step detection model."""

from pyspark.sql import DataFrame

from stridelake.models.holdout import step_probabilities
from stridelake.plans.zones import trusted_phone_readings
from stridelake.sources.lake import Lake, Table
from stridelake.sources.schemas import ACCELEROMETER
from stridelake.streaming.batches import MicroBatch, run_stream

STEP_SCORES = Table("step_scores", "accelerometer/step_scores")


def score_steps(lake: Lake, phone_stream: DataFrame, customers: DataFrame) -> None:
    """Score new readings from consenting customers and append them to ``step_scores``.

    The model saved in the lake predicts the ``probability`` of a foot on the step. No training runs.
    """

    def process_batch(batch: MicroBatch) -> None:
        trusted = trusted_phone_readings(batch.rows, customers)
        batch.append(STEP_SCORES, step_probabilities(batch.lake, trusted))

    table_schemas = {STEP_SCORES: f"{ACCELEROMETER.schema}, probability double"}
    run_stream(lake, STEP_SCORES.name, phone_stream, table_schemas, process_batch)
