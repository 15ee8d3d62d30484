"""Score exercise sessions against each user's baseline movement.

Each session has three indicators. ``sway`` is the standard deviation of lateral acceleration.
``lurch`` is the ratio of the forward to the vertical standard deviation, which normalizes for
effort. ``footing`` is the standard deviation of the device's distance while a foot is on the step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.measures import (
    AXES,
    DISTANCE,
    MEASUREMENTS,
    SESSION_GAP_MS,
    has_valid_distance,
    is_body_motion,
    is_on_step,
)
from stridelake.models.traits import Trait, learn_traits, personal_totals
from stridelake.operators.alignment import (
    PHONE_KEY,
    align_one_per_instant,
    prepare_phone_readings,
)
from stridelake.operators.bags import union_all
from stridelake.operators.sessions import cut_sessions
from stridelake.operators.skew import lookup_join
from stridelake.plans.zones import consenting_people, trusted_customers
from stridelake.sources.scratch import materialize

INDICATORS = ("sway", "lurch", "footing")

# Minimum sample size for a usable standard deviation.
_MIN_VALUES = 8

# A variance below this is floating-point noise from a stuck sensor.
_MIN_VARIANCE = 1e-9


def compute_session_indicators(
    device_readings: DataFrame, phone_readings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the ``INDICATORS`` for every session of a consenting user.

    An indicator is null if the session has too few values or near-zero variance.
    """
    motion = prepare_phone_readings(phone_readings).select(
        *PHONE_KEY,
        *(F.when(is_body_motion(), F.col(axis)).alias(axis) for axis in AXES),
    )
    on_step = device_readings.filter(has_valid_distance() & is_on_step())
    footfalls = align_one_per_instant(
        on_step, phone_readings, trusted_customers(customers)
    )
    # Footfalls share timestamps with phone readings, so they do not change session boundaries.
    readings = union_all([motion, footfalls.select(*PHONE_KEY, DISTANCE)])
    powers = {
        f"{name}_{power}": F.pow(name, power)
        for name in MEASUREMENTS
        for power in (0, 1, 2)
    }
    sessions = cut_sessions(
        readings.withColumns(powers),
        *PHONE_KEY,
        SESSION_GAP_MS,
        dict.fromkeys(powers, F.sum),
    )
    footfall_count = F.coalesce(F.col(f"{DISTANCE}_0").cast("long"), F.lit(0))
    return sessions.join(consenting_people(customers), "user_email", "semi").select(
        "user_email",
        "start_ms",
        "end_ms",
        (F.col("readings") - footfall_count).alias("readings"),
        _sample_stddev("x").alias("sway"),
        (_sample_stddev("y") / _sample_stddev("z")).alias("lurch"),
        _sample_stddev(DISTANCE).alias("footing"),
    )


def score_sessions(sessions: DataFrame, anomaly_threshold: float = 4.0) -> DataFrame:
    """Add the user's ``usual_<indicator>`` baselines and an ``unsteadiness`` score to each session.

    Expects the output of ``compute_session_indicators``. The score is the largest z-score across
    the log-transformed indicators, relative to a baseline from the user's *other* sessions. A
    user's only session is therefore compared with the population. A session whose indicators are
    all null has a null score and is not flagged as ``unusual``.
    """
    log_cols = {f"log_{indicator}": F.log(indicator) for indicator in INDICATORS}
    with_logs = materialize(sessions.withColumns(log_cols))
    with_totals = lookup_join(
        with_logs, personal_totals(with_logs, list(log_cols)), "user_email"
    )
    traits = learn_traits(with_totals, list(log_cols))
    baselines, z_scores = zip(*map(_leave_one_out_stats, traits))
    score = F.greatest(*z_scores)
    return with_totals.select(
        *sessions.columns,
        *(
            F.exp(baseline).alias(f"usual_{name}")
            for name, baseline in zip(INDICATORS, baselines)
        ),
        score.alias("unsteadiness"),
        F.coalesce(score > anomaly_threshold, F.lit(False)).alias("unusual"),
    )


def _sample_stddev(name: str) -> Column:
    """Compute a session's sample standard deviation from its count, sum and sum of squares."""
    count, total, sum_squares = (F.col(f"{name}_{power}") for power in (0, 1, 2))
    variance = F.try_divide(sum_squares - total * total / count, count - 1)
    return F.when((count >= _MIN_VALUES) & (variance > _MIN_VARIANCE), F.sqrt(variance))


def _leave_one_out_stats(trait: Trait) -> tuple[Column, Column]:
    """Return the user's baseline excluding this session, and the session's z-score against it."""
    value = F.col(trait.name)
    other_count = F.col(f"{trait.name}_sessions") - value.isNotNull().cast("int")
    baseline = trait.habit(
        F.col(f"{trait.name}_total") - F.coalesce(value, F.lit(0.0)), other_count
    )
    return baseline, (value - baseline) / trait.deviation(other_count)
