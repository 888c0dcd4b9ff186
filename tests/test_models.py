"""Test models against reference implementations, held-out data and synthetic series with known patterns."""

import statistics
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_rows,
    at,
    make_declarations_df,
    collect_rows,
    run_duckdb,
    table,
)
from wattmix.models import outliers, sibling_drift
from wattmix.models.change_points import mix_change_points
from wattmix.models.hydro_rainfall import predict_hydro
from wattmix.models.load_forecast import forecast_load
from wattmix.models.meter_faults import detect_faults
from wattmix.models.plant_forecast import forecast_plants
from wattmix.models.season_index import fit_seasonal_indexes
from wattmix.models.source_inference import infer_sources
from wattmix.operators.cleaning import clean
from wattmix.queries import inputs, models
from wattmix.queries.metering import READINGS_TO_MONTHLY_SQL
from wattmix.sources.tables import read_input
from wattmix.vocabulary import HYDRO, SOLAR, THERMAL, WIND

READING_SCHEMA = """
    unit_id bigint, plant_id bigint, din_instante timestamp_ntz, subsystem string,
    nom_tipousina string, mw double"""


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def absolute_errors(result, column):
    assert np.isfinite(result[column]).all() and (result[column] >= 0).all()
    return (result[column] - result.actual_mw).abs()


def triple_where(df, condition, column):
    return df.withColumn(column, expr(f"if({condition}, {column} * 3, {column})"))


def test_plant_forecast_beats_mean_baseline_without_data_leakage(spark, small_dir):
    facts = inputs.facts(spark, small_dir)
    result = forecast_plants(facts, 2024).toPandas()
    scale = result.baseline_mw.where(result.baseline_mw > 0)
    error_reduction = absolute_errors(result, "baseline_mw") - absolute_errors(
        result, "forecast_mw"
    )
    assert (error_reduction / scale).sum() > 0
    perturbed = forecast_plants(
        triple_where(facts, "year >= 2024", "avg_mw"), 2024
    ).toPandas()
    assert sorted(perturbed.forecast_mw) == sorted(result.forecast_mw)


def test_hydro_prediction_beats_baseline_without_data_leakage(spark, small_dir):
    facts = inputs.facts(spark, small_dir)
    rain = read_input(spark, small_dir, "rainfall_monthly")
    predictions = predict_hydro(facts, rain, 2023)
    result = predictions.toPandas()
    assert (
        absolute_errors(result, "predicted_mw").sum()
        <= 0.9 * absolute_errors(result, "baseline_mw").sum()
    )

    perturbed_rain = triple_where(rain, "year(period) >= 2024", "rain_mm")
    perturbed = predict_hydro(
        triple_where(facts, "year >= 2023", "avg_mw"), perturbed_rain, 2023
    )
    before, after = (
        df.where("year(period) = 2023").drop("actual_mw")
        for df in (predictions, perturbed)
    )
    assert_rows(after, collect_rows(before))


def test_load_forecast_beats_naive_baseline_without_data_leakage(spark, medium_dir):
    sql = models.NAIVE_BASELINE_ERROR_SQL
    ((naive_error,),) = collect_rows(run_duckdb(sql, medium_dir))
    loads = inputs.loads(spark, medium_dir)
    forecasts = forecast_load(loads, date(2024, 1, 1))
    result = forecasts.toPandas()
    error = absolute_errors(result, "forecast_mw").sum()
    assert error < min(naive_error, absolute_errors(result, "baseline_mw").sum())

    perturbed = triple_where(loads, "date(din_instante) >= '2024-01-05'", "mw")
    before, after = (
        df.where("date(din_instante) <= '2024-01-05'").drop("actual_mw")
        for df in (forecasts, forecast_load(perturbed, date(2024, 1, 1)))
    )
    assert_rows(after, collect_rows(before))


def test_source_inference_excludes_labels_from_same_plant(spark):
    profiles = {
        SOLAR: lambda hour: max(0, 6 - abs(hour % 24 - 12)),
        WIND: lambda hour: 5 + hour % 3,
    }
    plants = [(SOLAR, SOLAR), (SOLAR, SOLAR), (WIND, WIND), (WIND, WIND), (None, SOLAR)]
    rows = [
        (
            plant * 10 + unit,
            plant,
            at(hour),
            "Sul",
            label,
            float(profiles[source](hour)),
        )
        for plant, (label, source) in enumerate(plants)
        for unit in range(2)
        for hour in range(48)
    ]
    rows += [
        (unit, 9, at(hour), "Sul", THERMAL, 4.0)
        for unit in (90, 91)
        for hour in range(48)
    ]
    labels = table(
        spark, "plant_type_labels", [(name, name) for name in (SOLAR, WIND, THERMAL)]
    )
    inferred = infer_sources(table(spark, READING_SCHEMA, rows), labels).drop("unit_id")
    assert set(collect_rows(inferred)) == {
        (SOLAR, SOLAR),
        (WIND, WIND),
        (None, SOLAR),
        (THERMAL, WIND),
    }


def reference_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 6)
    for _ in range(15):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[nearest == n].mean(axis=0) for n in np.unique(nearest)]
        )
    return squared_distances.min(axis=1).sum() + 1e-12


def assert_indexes_fit(power, indexes):
    masked_indexes = indexes * (power > 0)
    fitted = masked_indexes * (power.sum(axis=1) / masked_indexes.sum(axis=1))[:, None]
    assert indexes.mean() == pytest.approx(1)
    assert fitted.sum(axis=0) == pytest.approx(power.sum(axis=0), rel=1e-10)


def test_seasonal_indexes_converge_when_only_complete_year_has_near_zero_output():
    rng = np.random.default_rng(0)
    power = rng.lognormal(5, 2, (200, 3, 12))
    power[:, 0] = rng.uniform(0.01, 0.05, (200, 12))
    power[:, 1, :6] = power[:, 2, 6:] = 0
    for plant_power, indexes in zip(
        power, fit_seasonal_indexes(power.reshape(-1, 12), np.full(200, 3))
    ):
        assert_indexes_fit(plant_power, indexes)


def reference_sigma_clip(values):
    retained, iterations = [Fraction(str(value)) for value in values], 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    stats = map(float, (statistics.mean(retained), min(retained), max(retained)))
    return (len(retained), len(values) - len(retained), iterations, *stats)


def test_sigma_clipping_matches_exact_arithmetic_across_magnitudes_and_sample_sizes(
    spark,
):
    plants = [
        [5.0],
        [0.1] * 30,
        [0.02] * 17 + [0.01, 0.03],
        [0.1] * 40 + [10.0**exponent for exponent in range(1, 6)],
        [100.0] * 30 + [0.0],
        [*map(float, range(1, 41)), 1e200],
        [0.0] * 30 + [1e-200],
        np.random.default_rng(2).lognormal(2, 1, 5000).round(2).tolist(),
        np.random.default_rng(3).lognormal(2, 1, 300).round(2).tolist(),
    ]
    rows = [
        (plant, date(2020, 1, 1), SOLAR, mw)
        for plant, mws in enumerate(plants)
        for mw in mws
    ]
    facts = clean(
        make_declarations_df(
            spark, [*rows, (0, None, SOLAR, 999), (0, date.min, SOLAR, "n/d")]
        )
    )
    summary = outliers.clip_outliers(facts)
    expected = [
        (plant, *reference_sigma_clip(values)) for plant, values in enumerate(plants)
    ]
    assert_rows(summary, expected)
    assert outliers.get_outlier_facts(facts, summary).count() == sum(
        row[2] for row in expected
    )


def test_detects_injected_meter_faults_without_false_positives(spark):
    rng = np.random.default_rng(4)
    hours = np.arange(14 * 168)
    weather = (1 + 0.2 * np.sin(hours * np.pi / 12)) * np.linspace(1, 1.5, len(hours))
    power = 50 * weather * rng.normal(1, 0.03, (8, len(hours)))
    power[0, 700] *= 6
    power[1, 160:180] = 55.55
    power[2] *= np.exp(-0.05 * hours / 168)
    power[3, 300:400] = 0
    power[4] = np.minimum(power[4], 65)
    rows = [
        (
            unit,
            unit,
            at(int(hour)),
            "Sul",
            "HÍDRICA",
            round(float(power[unit, hour]), 2),
        )
        for unit in range(len(power))
        for hour in hours
    ]
    rows += [(8, 8, at(0), None, None, 1.0), (9, 9, at(0), None, None, 0.0)]
    labels = table(spark, "plant_type_labels", [("HÍDRICA", HYDRO)])
    faults = (
        detect_faults(table(spark, READING_SCHEMA, rows), labels)
        .orderBy("unit_id")
        .collect()
    )
    assert [row[:2] for row in faults] == [(0, "spike"), (1, "frozen"), (2, "drift")]
    spike, frozen, drift = faults
    assert (spike.started_at, frozen.started_at, frozen.readings) == (
        at(700),
        at(160),
        20,
    )
    assert drift.ended_at - drift.started_at > timedelta(weeks=8)
    assert drift.observed_mw < 0.7 * drift.expected_mw


@pytest.mark.parametrize("step_at", [None, 66])
def test_change_points_detect_level_shift_but_not_seasonality_trend_or_temporary_dip(
    spark, step_at
):
    rng, rows = np.random.default_rng(5), []
    for month in set(range(120)) - {17}:
        hydro = (
            1000
            * (1 + 0.3 * np.sin(month * np.pi / 6))
            * (0.8 if 30 <= month < 35 else 1)
        )
        wind = 100 * 1.01**month + (200 if step_at and month >= step_at else 0)
        for source, mw in {HYDRO: hydro, WIND: wind}.items():
            period = date(2015 + month // 12, month % 12 + 1, 1)
            rows.append((1, period, source, round(mw * rng.normal(1, 0.03), 2)))
    change_points = mix_change_points(clean(make_declarations_df(spark, rows)))
    expected = (
        [(WIND, date(2020, 7, 1), True), (HYDRO, date(2020, 7, 1), False)]
        if step_at
        else []
    )
    assert_rows(
        change_points.select("source", "period", col("shift_pct") > 0), expected
    )


def test_sibling_drift_reports_date_range_and_gain(spark):
    rng = np.random.default_rng(5)
    days = np.arange(30 * 24) // 24
    capacities = np.array([10, 12, 9, 11, 50, 50])[:, None]
    power = (
        capacities
        * rng.uniform(0.2, 1, len(days))
        * rng.normal(1, 0.03, (6, len(days)))
    )
    power[0, (days >= 8) & (days < 14)] *= 1.6
    power[1, days >= 20] *= 0.5
    power[2, days == 16] *= 2
    power[3, days == 17] = 0
    # The second plant has only two units, so the drift can't be attributed to either one.
    power[4, days >= 10] *= 2
    rows = [
        (unit // 4, unit, at(hour), mw) for (unit, hour), mw in np.ndenumerate(power)
    ]
    schema = "plant_id bigint, unit_id bigint, din_instante timestamp_ntz, mw double"
    assert collect_rows(
        sibling_drift.detect_drift_periods(table(spark, schema, rows))
    ) == [
        (0, 0, date(2024, 1, 9), date(2024, 1, 15), 6, pytest.approx(1.6, rel=0.12)),
        (0, 1, date(2024, 1, 21), None, 10, pytest.approx(0.5, rel=0.12)),
    ]
