"""A piecewise linear model that predicts a numeric target or probability from phone acceleration.

Distance is an S-shaped function of vertical acceleration, so a single linear model fits poorly.
This model bins z into bands of 1 m/s^2 and fits a ridge regression on all three axes per band.
Regularization shrinks sparse bands towards their own mean, and empty bands fall back to the global
mean. Training is a single aggregation. The model is a DataFrame with one row per band, and the
number of bands is unbounded.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.measures import AXES, is_finite
from stridelake.operators.skew import lookup_join

# Sample size at which a band's slopes are shrunk to half their least squares values.
_RIDGE_EXAMPLES = 20

# Keeps the normal equations non-singular when an axis is constant.
_MIN_VARIANCE = 1e-9

# Clip features to this many standard deviations from the band's mean to limit extrapolation.
_REACH = 3

# x and y scale logarithmically beyond roughly this acceleration, so their squares cannot overflow.
_LINEAR_RANGE = 64


def train(training_df: DataFrame, target: Column) -> DataFrame:
    """Fit a model of ``target`` on x, y and z, which must be finite. Empty input gives no rows."""
    features = [value.alias(axis) for axis, value in _features().items()]
    pairs = list(combinations_with_replacement((*AXES, "t"), 2))[:-1]
    stats_df = (
        training_df.select(
            _band().alias("band"), *features, target.cast("double").alias("t")
        )
        .groupBy("band")
        .agg(
            F.count("*").alias("examples"),
            F.avg("t").alias("level"),
            F.min("t").alias("lowest"),
            F.max("t").alias("highest"),
            F.array(*map(F.avg, AXES)).alias("centre"),
            *(F.covar_pop(a, b).alias(a + b) for a, b in pairs),
        )
        .withColumn(
            "reach", F.array(*(_REACH * F.sqrt(F.abs(axis + axis)) for axis in AXES))
        )
    )
    penalty = 1 + _RIDGE_EXAMPLES / F.col("examples")
    ridge_df = stats_df.withColumns(
        {a + a: F.col(a + a) * penalty + _MIN_VARIANCE for a in AXES}
    )
    return ridge_df.withColumn("slope", _slopes()).drop(*(a + b for a, b in pairs))


def predict(df: DataFrame, model: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as ``output_col``, clipped to the range of the training targets.

    The prediction is null if any axis is null or non-finite, or if the model is empty.
    """
    fit = F.col("_fit")
    estimate = fit["level"]
    for i, feature in enumerate(_features().values()):
        centre = fit["centre"][i]
        max_deviation = fit["reach"][i]
        slope = fit["slope"][i]
        estimate += slope * _clamp(feature - centre, -max_deviation, max_deviation)
    band_prediction = F.when(
        fit.isNotNull(), _clamp(estimate, fit["lowest"], fit["highest"])
    )
    global_mean = model.select(
        F.sum(F.col("level") * F.col("examples")) / F.sum("examples")
    ).scalar()
    x_finite, y_finite, z_finite = map(is_finite, AXES)
    prediction = F.when(
        x_finite & y_finite & z_finite, F.coalesce(band_prediction, global_mean)
    )
    fits_df = model.select(F.col("band").alias("_band"), F.struct("*").alias("_fit"))
    joined_df = lookup_join(df.withColumn("_band", _band()), fits_df, "_band", "left")
    return joined_df.select(*df.columns, prediction.alias(output_col))


def _slopes() -> Column:
    """Solve the normal equations by Cramer's rule, using covariance columns named like ``xt``."""

    def determinant(columns: str) -> Column:
        def entry(row: int, column: int) -> Column:
            return F.col(
                "".join(sorted(AXES[row] + columns[column % 3], key="xyzt".index))
            )

        return sum(
            entry(0, i)
            * (entry(1, i + 1) * entry(2, i + 2) - entry(1, i + 2) * entry(2, i + 1))
            for i in range(3)
        )

    slopes = (
        F.try_divide(determinant("xyz".replace(a, "t")), determinant("xyz"))
        for a in AXES
    )
    return F.array(*(F.coalesce(slope, F.lit(0.0)) for slope in slopes))


def _features() -> dict[str, Column]:
    x, y = (
        _LINEAR_RANGE * F.signum(a) * F.log1p(F.abs(a) / _LINEAR_RANGE) for a in "xy"
    )
    return {"x": x, "y": y, "z": F.col("z") - _band()}


def _band() -> Column:
    """Return floor(z) as a double. Spark's built-in floor is limited to the 64-bit long range."""
    nearest = F.rint("z")
    return nearest - (nearest > F.col("z")).cast("double") + 0.0


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return F.least(F.greatest(value, lower), upper)
