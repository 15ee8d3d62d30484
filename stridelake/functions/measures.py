"""Thresholds and column expressions for accelerometer and step trainer measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lateral, forward and vertical acceleration in m/s^2, including gravity.
AXES = ("x", "y", "z")

# Millimetres from the device to the nearest object. Out-of-range values are error codes.
DISTANCE = "distancefromobject"
MAX_DISTANCE_MM = 2000
ON_STEP_BELOW_MM = 250

MEASUREMENTS = (*AXES, DISTANCE)

# An inactivity gap longer than this ends an exercise session.
SESSION_GAP_MS = 60_000

# Device readings further apart than this are not treated as part of the same movement.
STRIDE_GAP_MS = 2_000

# Acceleration above this threshold indicates an impact on the phone rather than body motion.
MAX_BODY_ACCELERATION = 20


def is_finite(value: Column | str) -> Column:
    """Check that a value is not NaN or infinite (Spark sorts NaN above infinity); null if null."""
    return F.abs(value) < math.inf


def squared_magnitude() -> Column:
    """Return the sum of squares of the three axes."""
    x, y, z = map(F.col, AXES)
    return x * x + y * y + z * z


def magnitude() -> Column:
    """Return the magnitude of the acceleration vector, or null if it is not finite."""
    norm = F.sqrt(squared_magnitude())
    return F.when(is_finite(norm), norm)


def is_body_motion() -> Column:
    """Check that an accelerometer reading is complete and within the body motion threshold."""
    return squared_magnitude() <= MAX_BODY_ACCELERATION**2


def has_valid_distance() -> Column:
    """Check that the device reported a distance rather than an error code."""
    return F.col(DISTANCE).between(0, MAX_DISTANCE_MM)


def is_on_step(distance_col: str = DISTANCE) -> Column:
    """Check whether the distance indicates a foot on the step."""
    return F.col(distance_col) < ON_STEP_BELOW_MM


def is_usable_example() -> Column:
    """Check that a training row has a valid distance and finite acceleration on every axis."""
    x_finite, y_finite, z_finite = map(is_finite, AXES)
    return has_valid_distance() & x_finite & y_finite & z_finite
