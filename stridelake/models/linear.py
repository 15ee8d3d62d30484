"""Ordinary least squares regression of distance on acceleration."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.measures import (
    AXES,
    DISTANCE,
    MEASUREMENTS,
    has_valid_distance,
    is_finite,
    is_usable_example,
)
from stridelake.functions.statistics import correlation, has_variation
from stridelake.models.moments import Moments
from stridelake.sources.summaries import create_summary_df

_FIT_SCHEMA = "row_count long, intercept double, coef_x double, coef_y double, coef_z double, rmse double"

# The axes are numerically collinear if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-12

# Below this fraction of the distance variance, the MSE derived from the moments loses precision.
_MIN_RESIDUAL_SHARE = 1e-6


def fit_distance(aligned_df: DataFrame) -> DataFrame:
    """Regress distance on x, y and z. Return one row, with nulls if the fit is not unique."""
    training_df = aligned_df.filter(is_usable_example())
    summary = training_df.agg(*Moments.aggregates(MEASUREMENTS)).first()
    fit = [None] * 5
    if summary.size and _has_unique_fit(moments := Moments.from_row(summary)):
        fit = _solve(moments, training_df)
    return create_summary_df(
        aligned_df.sparkSession, [(summary.size, *fit)], _FIT_SCHEMA
    )


def fit_distance_per_device(aligned_df: DataFrame, min_rows: int = 20) -> DataFrame:
    """Regress distance on vertical acceleration per device, to help identify anomalous devices."""
    slope = F.try_divide(F.covar_pop("z", DISTANCE), F.var_pop("z"))
    slope = F.when(has_variation(DISTANCE), slope).otherwise(0.0)
    return (
        aligned_df.filter(has_valid_distance() & is_finite("z"))
        .groupBy("serialnumber")
        .agg(
            F.count("*").alias("row_count"),
            slope.alias("slope"),
            (F.avg(DISTANCE) - slope * F.avg("z")).alias("intercept"),
            (correlation("z", DISTANCE) ** 2).alias("r_squared"),
            has_variation("z").alias("has_line"),
        )
        .filter((F.col("row_count") >= min_rows) & F.col("has_line"))
        .drop("has_line")
    )


def _has_unique_fit(moments: Moments) -> bool:
    cov = moments.covariance[:-1, :-1]
    stddev = np.sqrt(np.diag(cov))
    if not (
        np.isfinite(cov).all()
        and stddev.all()
        and (moments.low < moments.high)[:-1].all()
    ):
        return False
    return np.linalg.eigvalsh(cov / np.outer(stddev, stddev))[0] > _MIN_EIGENVALUE


def _solve(moments: Moments, training_df: DataFrame) -> list[float]:
    """Solve the normal equations and return the intercept, the three slopes and the RMSE."""
    target_cov = moments.covariance[:-1, -1]
    target_var = moments.covariance[-1, -1]
    slopes = np.linalg.solve(moments.covariance[:-1, :-1], target_cov).tolist()
    intercept = float(moments.mean[-1] - slopes @ moments.mean[:-1])
    mse = target_var - slopes @ target_cov
    if mse < _MIN_RESIDUAL_SHARE * target_var:
        fitted = sum(
            (F.col(axis) * slope for axis, slope in zip(AXES, slopes)), F.lit(intercept)
        )
        (mse,) = training_df.agg(F.avg((F.col(DISTANCE) - fitted) ** 2)).first()
    return [intercept, *slopes, math.sqrt(mse)]
