"""Model tests based on holdout accuracy and synthetic data with known signals."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.functions.times import DAY_MS, HOUR_MS
from stridelake.models import linear, piecewise, queries, styles
from stridelake.plans.zones import training_rows, trusted_phone_readings
from stridelake.reports.activity import sessionize_phone_readings
from tests.support import append_to_export, assert_same_rows, make_df, settings

EXAMPLES_SCHEMA = "x double, y double, z double, distancefromobject int"
SPREADS_SCHEMA = "user_email string, spread_x double, spread_y double, spread_z double"


@pytest.fixture(params=["sample", "odd"])
def export(request):
    return request.getfixturevalue(request.param)


def customer(email, serial, consent=1):
    return (None, email, None, None, serial, None, None, consent, None, None)


def split_examples(export):
    """Split valid, deduplicated examples into training and holdout sets using pandas."""
    pdf = (
        training_rows(*export.readings_and_customers())
        .drop("sensorreadingtime")
        .toPandas()
    )
    is_finite = np.isfinite(pdf[["x", "y", "z"]]).all(axis=1)
    is_valid = is_finite & pdf.distancefromobject.between(0, 2000)
    pdf = (
        pdf[is_valid]
        .drop_duplicates()
        .assign(on_step=lambda df: df.distancefromobject < 250)
    )
    is_holdout = pdf.timestamp_ms // DAY_MS % 5 == 0
    assert min(is_holdout.sum(), (~is_holdout).sum()) >= 200
    return pdf[~is_holdout], pdf[is_holdout]


def baseline_error(training_pdf, holdout_pdf, target):
    """Return the holdout MSE of predicting the training mean for each floor(z) bucket."""
    bucket_means = training_pdf[target].groupby(np.floor(training_pdf.z)).mean()
    predictions = (
        np.floor(holdout_pdf.z).map(bucket_means).fillna(training_pdf[target].mean())
    )
    return ((holdout_pdf[target] - predictions) ** 2).mean()


def test_predictions_are_bounded_for_extreme_inputs_and_null_without_training_data(
    spark,
):
    examples_df = make_df(
        spark, [(0, 0, 1, 10), (1e300, 0, 1.5, 20), (0, 0, -1e300, 60)], EXAMPLES_SCHEMA
    )
    test_df = make_df(
        spark,
        [(-1e308, 1e308, 1.2, 0), (0, 0, 30, 1), (0, 0, -1e300, 2)],
        EXAMPLES_SCHEMA,
    )

    def train_and_predict(training_df):
        model = piecewise.train(training_df, F.col("distancefromobject"))
        return [
            row.guess
            for row in piecewise.predict(test_df, model, "guess").sort("z").collect()
        ]

    extreme_band_pred, seen_band_pred, unseen_band_pred = train_and_predict(examples_df)
    assert (extreme_band_pred, unseen_band_pred) == (
        60,
        30,
    ) and 10 <= seen_band_pred <= 20
    assert train_and_predict(examples_df.limit(0)) == [None] * 3


@pytest.mark.parametrize("bands", [2, 100_000])
def test_piecewise_model_fits_each_band_even_for_large_z(spark, bands):
    band = F.col("id") % bands
    examples_df = spark.range(max(3 * bands, 1200)).select(
        F.sin("id").alias("x"),
        F.lit(0.0).alias("y"),
        (70.5 + 10 * band).alias("z"),
        (100 + 800 * (band % 2) + F.col("id") % 7).alias("distance"),
    )
    scored_df = piecewise.predict(
        examples_df, piecewise.train(examples_df, F.col("distance")), "guess"
    )
    assert (
        scored_df.agg(F.max(F.abs(F.col("guess") - F.col("distance")))).first()[0] <= 6
    )


def test_linear_fit_recovers_exact_coefficients_with_zero_residual(spark):
    corners = product((0, 7), (1, 4), (2, 99))
    points = [(x, y, z, 900 + 2 * x - 3 * y + 5 * z) for x, y, z in corners]
    fit_df = linear.fit_distance(make_df(spark, points, EXAMPLES_SCHEMA))
    assert_same_rows(fit_df, [(8, 900.0, 2.0, -3.0, 5.0, 0.0)])


@pytest.mark.parametrize(
    "points",
    [
        [(i, i * i, 0.1, i) for i in range(30)],
        [(0.1 * i, math.sin(i), 0.3 * i - math.sin(i), i) for i in range(30)],
        [(1, 2, 3, 4), (2, 7, 1, 8), (3, 1, 4, 1)] * 9,
    ],
    ids=["constant axis", "dependent axes", "three points"],
)
def test_linear_fit_is_null_for_rank_deficient_input(spark, points):
    fit_df = linear.fit_distance(make_df(spark, points, EXAMPLES_SCHEMA))
    assert fit_df.collect() == [(len(points), None, None, None, None, None)]


def assert_good_clusters(result_df):
    users_pdf = result_df.toPandas().sort_values(["spread_z", "user_email"])
    points = users_pdf[list(styles.STDDEV_COLUMNS)].to_numpy()
    centroids = users_pdf.groupby("cluster_no")[list(styles.STDDEV_COLUMNS)].mean()
    assert list(centroids.index) == [1, 2, 3][: len(centroids)]
    assert centroids.spread_z.is_monotonic_increasing
    sq_dists = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_dists = sq_dists[np.arange(len(points)), users_pdf.cluster_no - 1]
    assert (assigned_sq_dists <= sq_dists.min(axis=1) + 1e-12).mean() >= 0.99
    tertiles = [part for part in np.array_split(points, 3) if len(part)]
    assert (
        assigned_sq_dists.sum()
        <= sum(part.var(axis=0).sum() * len(part) for part in tertiles) + 1e-12
    )
    return users_pdf


def test_movement_clustering_converges_and_is_no_worse_than_tertile_baseline(
    spark, export
):
    users_pdf = assert_good_clusters(queries.motion_clusters(spark, export.folder))
    readings_pdf = trusted_phone_readings(
        export.phone_readings, export.customers
    ).toPandas()
    readings_pdf = readings_pdf[
        readings_pdf.x**2 + readings_pdf.y**2 + readings_pdf.z**2 <= 400
    ]
    groups = readings_pdf[["x", "y", "z"]].groupby(readings_pdf.user_email.str.lower())
    expected_pdf = groups.std(ddof=0)[groups.size() >= 20].reset_index()
    assert_same_rows(users_pdf.iloc[:, :-1].values, expected_pdf.values)
    assert set(users_pdf.cluster_no) == {1, 2, 3}


@pytest.mark.parametrize(
    "points",
    [
        [(1, 1, 1)],
        [(1, 1, 2), (1, 1, 1)],
        [(1, 1, 1)] * 7,
        [(i % 5, i // 20, 1) for i in range(61)],
        [(0, 0, z) for z in (0, 0.1, 0.2, 9, 9.1, 9.2)],
    ],
    ids=["one person", "two people", "all alike", "same vertical spread", "two clumps"],
)
def test_movement_clustering_handles_degenerate_inputs(spark, points):
    stddev_df = make_df(
        spark, [(f"{i:02}", *point) for i, point in enumerate(points)], SPREADS_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        users_pdf = assert_good_clusters(styles.cluster_movement_styles(stddev_df))
    assert len(users_pdf) == len(points) and users_pdf.cluster_no.nunique() == min(
        3, len(points)
    )


def test_session_anomaly_scores_are_finite_or_null(spark, export):
    scored_rows = queries.unusual_motion_model(spark, export.folder).collect()
    sessions = sessionize_phone_readings(
        export.phone_readings, export.customers
    ).collect()
    assert_same_rows([row[:4] for row in scored_rows], [row[:4] for row in sessions])
    assert all(
        math.isfinite(row.unsteadiness) for row in scored_rows if row.sway is not None
    )
    assert sum(row.unusual for row in scored_rows) < len(scored_rows) / 5


def test_unsteadiness_is_scored_against_per_user_baseline(spark, tmp_path):
    rng, readings = random.Random(8), []
    baselines = {f"p{i}": 0.2 * 1.1**i for i in range(24)}
    anomalies = {(f"p{i}", i * HOUR_MS) for i in range(4)}
    for email, baseline_sway in baselines.items():
        for start_ms in range(0, 8 * HOUR_MS, HOUR_MS):
            # Even when tripled, the anomalous sway stays below some other users' baselines.
            sway = baseline_sway * (3 if (email, start_ms) in anomalies else 1)
            for i in range(60):
                axes = rng.gauss(0, sway), rng.gauss(0, 0.4), rng.gauss(9.8, 1)
                readings.append((email, start_ms + 300 * i, *axes))
    tables = {
        "accelerometer_landing": readings,
        "customer_landing": [customer(e, e) for e in baselines],
    }
    scored_df = queries.unusual_motion_model(spark, append_to_export(tmp_path, tables))
    assert_same_rows(
        scored_df.where("unusual").select("user_email", "start_ms"), anomalies
    )
