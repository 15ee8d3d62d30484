"""Means and covariances: the sufficient statistics for a least squares fit."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a set of columns, in column order. Requires at least one row."""

    size: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def aggregates(columns: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions that produce the input row for ``from_row``."""
        pairs = combinations_with_replacement(columns, 2)
        return [
            F.count("*").alias("size"),
            F.array(*map(F.min, columns)).alias("low"),
            F.array(*map(F.max, columns)).alias("high"),
            F.array(*map(F.avg, columns)).alias("mean"),
            F.array(*(F.covar_pop(*pair) for pair in pairs)).alias("covariance"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        num_columns = len(row.mean)
        covariance = np.empty((num_columns, num_columns))
        upper = np.triu_indices(num_columns)
        covariance[upper] = covariance.T[upper] = row.covariance
        return cls(
            row.size,
            np.array(row.low),
            np.array(row.high),
            np.array(row.mean),
            covariance,
        )
