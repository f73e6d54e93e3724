"""Tests for fitted models and approximations, using invariants and error bounds, not fixed values."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from curbscore import load_model
from curbscore.config import SIGNALS
from curbscore.jobs import JOBS
from curbscore.learning import calibration, forecast
from curbscore.learning.anomalies import weather_anomalies
from curbscore.learning.imputation import impute_score, revenue_imputation
from curbscore.learning.segments import city_segments, segment_profiles
from curbscore.model.demand import SCORE_COLUMNS
from curbscore.plans.audits.quality import approx_signal_quantiles
from curbscore.plans.market.all_cities import all_city_demand
from curbscore.plans.market.peers import similar_cities
from curbscore.plans.weather.monitoring import approx_daily_cities
from curbscore.sources.inputs import read_inputs
from curbscore.sources.schemas import INPUT_SCHEMAS
from curbscore.sql_checks import list_checked_jobs
from tests.support import (
    MORNING,
    assert_rows,
    at,
    make_payload,
    make_response,
    collect_rows,
    run_reference_sql,
    write_inputs,
)

JOBS_REQUIRING_PRIOR_RUN = {"resume_demand_run", "demand_rescore_job"}
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in list_checked_jobs() | JOBS_REQUIRING_PRIOR_RUN
]


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def sql_to_pandas(name, input_dir):
    return run_reference_sql(name, input_dir).to_pandas()


def compute_profiles(input_dir):
    scores = sql_to_pandas("all_city_score_matrix", input_dir).set_index("city")
    return np.log1p(len(scores) * scores.clip(lower=0) / 100)


def write_ride_counts(input_dir, counts):
    rows = [
        (count_id, city, at(hour), rides)
        for count_id, (city, hour, rides) in enumerate(counts)
    ]
    return write_inputs(input_dir, {"ride_counts": rows})


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_handles_empty_inputs(spark, empty, name):
    assert JOBS[name](spark, empty).count() == (
        len(SIGNALS) if name == "fit_blend_weights" else 0
    )


def test_blend_weights_solve_non_negative_least_squares(spark, folder, outputs):
    fit = (
        calibration.fit_blend_weights(spark, folder, outputs)
        .toPandas()
        .set_index("signal")
    )
    mean_rides = sql_to_pandas("usable_counts", folder).groupby("city").rides.mean()
    cities = sql_to_pandas("all_city_score_matrix", folder).join(
        mean_rides, on="city", how="inner"
    )
    scores = cities[[f"{signal}_score" for signal in fit.index]].to_numpy()
    residual = scores @ fit.coefficient.to_numpy() - cities.rides.to_numpy()
    gradient = (
        scores.T @ residual / np.linalg.norm(scores, axis=0) / np.linalg.norm(residual)
    )
    # KKT conditions: the gradient is zero for positive coefficients and non-negative for the rest.
    assert np.allclose(gradient[fit.coefficient > 0], 0) and (gradient > -1e-9).all()
    assert (fit.coefficient >= 0).all() and (fit.cities == len(cities)).all()
    assert fit.weight.sum() == pytest.approx(0.9)
    assert (
        load_model(spark, outputs.path(calibration.WEIGHTS_FILE)).weights
        == fit.weight.to_dict()
    )


def test_hour_profile_reproduces_hourly_ride_totals(spark, folder):
    profile = (
        calibration.fit_hour_profile(spark, folder)
        .toPandas()
        .set_index("hour")
        .sort_index()
    )
    counts = sql_to_pandas("usable_counts", folder)
    hour = counts.hour_start.dt.hour
    counts["factor"] = hour.map(profile.learned_score)
    city_totals = counts.groupby("city")[["rides", "factor"]].transform("sum")
    predicted = (
        (counts.factor * city_totals.rides / city_totals.factor).groupby(hour).sum()
    )
    assert np.allclose(predicted, counts.rides.groupby(hour).sum(), rtol=1e-7)
    assert profile.counts.tolist() == counts.groupby(hour).size().tolist()
    assert profile.learned_score.sum() == pytest.approx(100)


def test_hour_profile_is_unbiased_by_uneven_city_coverage(
    spark, tiny, outputs, tmp_path
):
    counts = [("big", 8, 1000), ("big", 9, 3000)]
    counts += [("small", 9, 6), ("small", 10, 12), ("small", 3, 0)]
    profile_df = calibration.fit_hour_profile(
        spark, write_ride_counts(tmp_path, counts), outputs
    )
    scores = dict(collect_rows(profile_df.select("hour", "learned_score")))
    assert scores == pytest.approx({3: 0, 8: 10, 9: 30, 10: 60})

    fitted_model = load_model(spark, outputs.path(calibration.HOURS_FILE))
    row = all_city_demand(spark, tiny, outputs, fitted_model, MORNING).first()
    assert row.expected_demand - row.base_demand == pytest.approx(3.0)


def test_hour_profile_is_null_without_rides(spark, tmp_path):
    source = write_ride_counts(tmp_path, [("a", 1, 0), ("b", 1, 0)])
    assert_rows(calibration.fit_hour_profile(spark, source), [(1, 2, None)])


def test_forecast_beats_city_mean_baseline_without_leakage(spark, sample, outputs):
    result = (
        forecast.ride_forecast(spark, sample, outputs).toPandas().set_index("count_id")
    )
    counts = sql_to_pandas("usable_counts", sample)
    training = counts[counts.hour_start < "2024-01-12"]
    baseline = result.city.map(training.groupby("city").rides.mean()).fillna(
        training.rides.mean()
    )
    mae = (result.predicted_rides - result.rides).abs().mean()
    assert len(result) == len(counts) - len(training)
    assert mae <= 0.5 * (baseline - result.rides).abs().mean()

    unseen_city_df = spark.createDataFrame(
        [("nowhere", at(hour), None, None) for hour in (3, 9)],
        "city string, hour_start timestamp_ntz, temp_marks long, rain_marks long",
    )
    night, morning = (
        forecast.predict_rides(unseen_city_df, outputs).orderBy("hour_start").collect()
    )
    assert 0 < night.predicted_rides < morning.predicted_rides

    source = read_inputs(spark, sample, INPUT_SCHEMAS)
    inflated_rides = expr(
        "if(hour_start < TIMESTAMP_NTZ '2024-01-12', rides, rides * 100)"
    )
    source["ride_counts"] = source["ride_counts"].withColumn("rides", inflated_rides)
    rerun_result = (
        forecast.ride_forecast(spark, source).toPandas().set_index("count_id")
    )
    assert np.allclose(
        rerun_result.predicted_rides[result.index], result.predicted_rides
    )


@pytest.mark.parametrize("train_hours", [-1, 100])
def test_forecast_is_finite_with_little_or_no_training_data(
    spark, awkward, train_hours
):
    result = forecast.ride_forecast(
        spark, awkward, train_before=at(train_hours)
    ).toPandas()
    assert "stranger" in set(result.city)
    assert (
        np.isfinite(result.predicted_rides).all()
        and (result.predicted_rides >= 0).all()
    )


def test_forecast_ignores_weather_fetched_after_hour_start(spark, tmp_path):
    days = range(12)
    responses = [
        make_response(day, "alder", 24 * day, make_payload(25, 20 * (day % 2)))
        for day in days
    ]
    counts = [(day, "alder", at(24 * day), 10 if day % 2 else 100) for day in days]
    # Three Mondays: no rain, heavy rain just after hour_start, and heavy rain exactly at hour_start.
    responses += [
        make_response(day, "alder", 24 * day - 1, make_payload(25))
        for day in (14, 21, 28)
    ]
    responses += [
        make_response(n, "alder", h, make_payload(25, 20))
        for n, h in [(31, 504.001), (32, 672)]
    ]
    counts += [(day, "alder", at(24 * day), 0) for day in (14, 21, 28)]
    source = write_inputs(
        tmp_path, {"weather_payloads": responses, "ride_counts": counts}
    )
    result = forecast.ride_forecast(spark, source, train_before=at(24 * 13))
    predicted = dict(result.select("count_id", "predicted_rides").collect())
    assert predicted[21] == predicted[14] > 2 * predicted[28]


def test_revenue_imputation_beats_median_baseline(spark, sample):
    result = revenue_imputation(spark, sample).toPandas()
    known = result[result.known]
    log_error = np.log(known.predicted_score / known.revenue_score).abs().median()
    assert (
        log_error
        <= 0.6
        * np.log(known.revenue_score.median() / known.revenue_score).abs().median()
    )


def test_imputed_revenue_is_positive_for_every_city(spark, folder):
    result = revenue_imputation(spark, folder).toPandas()
    assert len(result) == len(sql_to_pandas("all_city_score_matrix", folder))
    assert (
        np.isfinite(result.predicted_score).all() and (result.predicted_score > 0).all()
    )
    expected = result.revenue_score.where(result.known, result.predicted_score)
    assert result.filled_score.equals(expected)


def test_imputation_does_not_leak_target_city_revenue(spark, awkward):
    def predict_alder_score(revenue):
        matrix = sql_to_pandas("all_city_score_matrix", awkward)
        matrix.loc[matrix.city == "alder", "revenue_score"] = revenue
        imputed_df = impute_score(spark.createDataFrame(matrix), "revenue_score")
        return imputed_df.where("city = 'alder'").first().predicted_score

    assert (
        0 < predict_alder_score(1.0) == pytest.approx(predict_alder_score(1e6), abs=0)
    )


def distances_to_centroids(profiles, labels):
    centroids = profiles.groupby(labels).mean().to_numpy()
    return np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)


def kmeans_cost_from_random_init(profiles, seed):
    labels = np.random.default_rng(seed).integers(5, size=len(profiles))
    for _ in range(40):
        labels = distances_to_centroids(profiles, labels).argmin(axis=1)
    return (distances_to_centroids(profiles, labels).min(axis=1) ** 2).sum()


def test_segments_converge_near_best_cost_of_random_restarts(spark, folder, outputs):
    profiles = compute_profiles(folder)
    result = (
        city_segments(spark, folder, outputs)
        .toPandas()
        .set_index("city")
        .loc[profiles.index]
    )
    distances = distances_to_centroids(profiles, result.segment)
    best_cost = min(kmeans_cost_from_random_init(profiles, seed) for seed in range(10))
    assert sorted(set(result.segment)) == [1, 2, 3, 4, 5]
    assert np.allclose(
        result.distance, distances[range(len(result)), result.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 1.1 * best_cost
    assert spark.table("segment_centres").count() == 5


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_segment_count_is_min_of_k_and_distinct_profiles(spark, outputs, distinct):
    levels = [0] * 500 + [10.0**power - 1 for power in range(distinct)]
    rows = [
        (str(n), [float(level)] * len(SCORE_COLUMNS)) for n, level in enumerate(levels)
    ]
    profiles_df = spark.createDataFrame(rows, "city string, profile array<double>")
    segments = {
        segment
        for _, segment, _ in collect_rows(segment_profiles(profiles_df, 5, outputs))
    }
    assert segments == set(range(1, min(distinct, 5) + 1))


def test_similar_cities_have_high_nearest_neighbour_recall(spark, folder):
    profiles = compute_profiles(folder)
    result = similar_cities(spark, folder).toPandas()
    points = profiles.to_numpy()
    kth_distance = profiles.apply(
        lambda p: np.sort(np.linalg.norm(points - p, axis=1))[5], 1, raw=True
    )
    offsets = (
        profiles.loc[result.city].to_numpy() - profiles.loc[result.neighbour].to_numpy()
    )
    assert len(result) == 5 * len(profiles) and (result.city != result.neighbour).all()
    assert np.allclose(result.distance, np.linalg.norm(offsets, axis=1))
    assert (result.distance <= result.city.map(kth_distance) + 1e-9).mean() >= 0.95


def test_approx_daily_city_counts_are_within_five_percent(spark, folder):
    readings = sql_to_pandas("city_readings", folder)
    days = readings.fetched_at.dt.date
    rows = collect_rows(approx_daily_cities(spark, folder))
    assert len(rows) == days.nunique()
    for day, count, daily_cities, cumulative_cities in rows:
        assert count == (days == day).sum()
        assert daily_cities == pytest.approx(
            readings.city[days == day].nunique(), rel=0.05
        )
        assert cumulative_cities == pytest.approx(
            readings.city[days <= day].nunique(), rel=0.05
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    signals = {
        "revenue": sql_to_pandas("revenue_score", folder).city_revenue,
        "transport": sql_to_pandas("transport_score", folder).transport_raw_score,
        "poi": sql_to_pandas("poi_score", folder).poi_raw_score,
        "safety": sql_to_pandas("safety_score", folder).safety_raw,
        "temperature": sql_to_pandas("weather_readings", folder).temperature,
    }
    rows = collect_rows(approx_signal_quantiles(spark, folder))
    assert len(rows) == 25
    for signal, percentile, count, estimate in rows:
        values = np.sort(signals[signal].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= count / 1000 + 1


def test_anomalies_are_detected_against_per_city_baseline(spark, tmp_path):
    rng = np.random.default_rng(0)
    mean_temps = {"cold": 2, "mild": 17, "warm": 32}
    normal_readings = [
        (
            city,
            hour,
            make_payload(
                mean_temp + 6 * np.sin(hour / 24 * 2 * np.pi) + rng.uniform(-2, 2)
            ),
        )
        for city, mean_temp in mean_temps.items()
        for hour in range(240)
    ]
    normal_readings += [("seen once", 3, make_payload(30)), (None, 3, make_payload(30))]
    # Deliberately implausible readings, mapped to their expected anomaly labels.
    anomalies = {
        ("cold", 0, make_payload(32)): "unusual_for_city",
        ("warm", 0, make_payload(2)): "unusual_for_city",
        ("mild", 0, make_payload(290.15)): "kelvin",
        ("mild", 1, make_payload(-999)): "impossible_temperature",
        ("mild", 2, make_payload(17, -1)): "impossible_rain",
    }
    responses = [
        make_response(i, *row) for i, row in enumerate([*anomalies, *normal_readings])
    ]
    result = weather_anomalies(
        spark, write_inputs(tmp_path, {"weather_payloads": responses})
    ).toPandas()
    flagged = result.dropna(subset="anomaly").set_index("response_id").anomaly.to_dict()
    assert flagged == dict(enumerate(anomalies.values()))
    assert len(result) == len(responses) and result.trusted_marks.isna().equals(
        result.anomaly.notna()
    )
