"""Test the regression models against NumPy reference fits on the unaggregated training sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.jobs import predictions as jobs
from roomcast.operators import features, regression
from roomcast.operators.device_regression import (
    FORECAST_FEATURES,
    fit_device_regressions,
)
from roomcast.operators.features import FEATURES
from roomcast.operators.ordered import SKEW_THRESHOLD_SETTING
from roomcast.operators.regression import RISE_TASK, TEMPERATURE_TASK
from roomcast.plans import predictions as plans
from roomcast.sources.warehouse import PREDICTIONS
from tests.building import NOW, at, make_df, make_reading, values, make_weather

TRAINING_SETS = {
    TEMPERATURE_TASK: features.temperature_training_set,
    RISE_TASK: features.rise_training_set,
}
parametrize_tasks = pytest.mark.parametrize(
    "task", TRAINING_SETS, ids=lambda task: task.name
)


@pytest.fixture(scope="module")
def inputs(spark):
    """Return four days of readings and weather, with nulls, duplicates and refetched hours."""
    rng = np.random.default_rng(3)

    def sample_value(mean):
        return None if rng.random() < 0.1 else float(np.round(mean + rng.normal(0, 2)))

    weather_rows = [
        make_weather(
            at(hour),
            sample_value(25 + 5 * np.sin(hour / 4)),
            sample_value(60),
            fetched_at=at(hour - lead_hours),
        )
        for hour in range(-96, 30)
        for lead_hours in (30, 3)
    ]
    reading_rows = [
        make_reading(
            device,
            at(hour + rng.random()),
            sample_value(24 + np.sin(hour / 4)),
            temp_exterior_c=sample_value(26),
        )
        for hour in range(-100, 0)
        for device in "aabc"
    ]
    reading_rows = [
        row | {"reading_id": reading_id} for reading_id, row in enumerate(reading_rows)
    ]
    reading_rows += reading_rows[::9] + [
        make_reading("retired", at(days=-8), 20.0, reading_id=-1)
    ]
    return make_df(spark, "readings", reading_rows), make_df(
        spark, "weather_hours", weather_rows + weather_rows[::7]
    )


def build_design_matrix(pdf, fill_values):
    return np.column_stack(
        [pdf[list(FEATURES)].astype(float).fillna(fill_values), np.ones(len(pdf))]
    )


def fit_reference_model(task, pdf):
    fill_values = pdf[list(FEATURES)].astype(float).mean().fillna(0)
    x = build_design_matrix(pdf, fill_values)
    y = pdf[task.label].to_numpy(float)
    if task is TEMPERATURE_TASK:
        return np.linalg.lstsq(x, y)[0], fill_values
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.lstsq((x.T * p * (1 - p)) @ x, x.T @ (y - p), rcond=1e-12)[
            0
        ]
    return weights, fill_values


def compute_loss(task, scores, pdf):
    y = pdf[task.label].to_numpy(float)
    if task is TEMPERATURE_TASK:
        return np.sqrt(np.mean((scores - y) ** 2))
    return np.mean(np.logaddexp(0, scores) - y * scores)


def to_pandas(df):
    return df.toArrow().to_pandas()


@parametrize_tasks
def test_saved_model_matches_reference_fit(inputs, warehouse, task):
    model = jobs.train_model(task, *inputs, warehouse, NOW)
    train_pdf = to_pandas(TRAINING_SETS[task](*inputs, NOW))
    weights, fill_values = fit_reference_model(task, train_pdf)
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        weights, rel=1e-6
    )
    assert model.fill_values == pytest.approx(fill_values.to_dict())
    assert model.training_rows == len(train_pdf)
    assert model.training_error == pytest.approx(
        compute_loss(
            task, build_design_matrix(train_pdf, fill_values) @ weights, train_pdf
        )
    )
    assert jobs.load_model(task, warehouse) == model


@parametrize_tasks
def test_training_minimizes_loss_with_all_null_and_collinear_features(inputs, task):
    readings_df = inputs[0].withColumn("temp_exterior_c", F.lit(None).cast("double"))
    weather_df = inputs[1].withColumn("humidity", F.col("temp_c") * 2 + 1)
    model = regression.train(task, readings_df, weather_df, NOW)
    train_pdf = to_pandas(TRAINING_SETS[task](readings_df, weather_df, NOW))
    weights, fill_values = fit_reference_model(task, train_pdf)
    assert model.fill_values["estimated_outdoor_temp"] == 0
    assert model.training_error == pytest.approx(
        compute_loss(
            task, build_design_matrix(train_pdf, fill_values) @ weights, train_pdf
        )
    )


def test_aggregation_preserves_total_weight_and_uses_default_parallelism(spark, inputs):
    labelled_df = features.temperature_labels(inputs[0], NOW)
    aggregated_df = regression.aggregate_training_rows(
        TEMPERATURE_TASK, labelled_df, inputs[1]
    )
    assert (
        sum(values(aggregated_df, "weight"))
        == features.temperature_training_set(*inputs, NOW).count()
    )
    assert aggregated_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_single_row_fits_constant_and_single_class_fits_no_classifier(
    spark, inputs, warehouse
):
    weather_df = make_df(spark, "weather_hours", [make_weather(NOW, 30.0)])
    constant_temp_df = make_df(
        spark, "readings", [make_reading("a", at(minutes=n), 21.0) for n in range(9)]
    )
    constant_model = regression.train(
        TEMPERATURE_TASK, constant_temp_df.limit(1), weather_df, NOW
    )
    assert constant_model.intercept == pytest.approx(21)

    jobs.train_models(*inputs, warehouse, NOW)
    assert (
        jobs.train_model(RISE_TASK, constant_temp_df, weather_df, warehouse, NOW)
        is None
    )
    assert jobs.run_predictions(*inputs, warehouse, NOW).count() == 0


def test_perfectly_separable_labels_produce_finite_model(spark):
    rows = [
        make_reading("a", at(minutes=n), float(min(n, 15)), temp_exterior_c=n)
        for n in range(30)
    ]
    inputs = make_df(spark, "readings", rows), make_df(
        spark, "weather_hours", [make_weather(NOW, 30.0)]
    )
    model = regression.train(RISE_TASK, *inputs, NOW)
    assert np.isfinite(model.intercept) and model.training_error < 1e-6


@parametrize_tasks
def test_evaluation_fits_on_training_split_only(inputs, task):
    pdf = to_pandas(TRAINING_SETS[task](*inputs, NOW))
    split_ts = at(-24.5)
    train_pdf = pdf[pdf.ts < split_ts]
    test_pdf = pdf[pdf.ts >= split_ts]
    weights, fill_values = fit_reference_model(task, train_pdf)
    label_mean = train_pdf[task.label].mean()
    baseline_score = (
        label_mean
        if task is TEMPERATURE_TASK
        else np.log(label_mean / (1 - label_mean))
    )
    losses = compute_loss(
        task, build_design_matrix(test_pdf, fill_values) @ weights, test_pdf
    ), compute_loss(task, baseline_score, test_pdf)
    (result,) = values(regression.evaluate(task, *inputs, NOW, split_ts))
    assert result == pytest.approx((task.name, len(train_pdf), len(test_pdf), *losses))


def assert_scores_match_reference(
    run_pdf, training_inputs, trained_at, weather_df, as_of
):
    forecast_pdf = to_pandas(features.build_forecast_features(weather_df, as_of))
    scored_pdf = run_pdf.merge(forecast_pdf, on="prediction_hour")
    assert len(scored_pdf) == len(run_pdf) == 3 * len(forecast_pdf) > 0
    scores = {}
    for task, build_training_set in TRAINING_SETS.items():
        weights, fill_values = fit_reference_model(
            task, to_pandas(build_training_set(*training_inputs, trained_at))
        )
        scores[task] = build_design_matrix(scored_pdf, fill_values) @ weights
    assert scored_pdf.predicted_temp_c.to_numpy() == pytest.approx(
        scores[TEMPERATURE_TASK]
    )
    assert list(scored_pdf.will_increase_6h) == list(scores[RISE_TASK] > 0)


def test_scoring_is_idempotent_and_skips_runs_without_weather(inputs, warehouse):
    jobs.train_models(*inputs, warehouse, NOW)
    run_pdf = to_pandas(jobs.run_predictions(*inputs, warehouse, NOW))
    assert_scores_match_reference(run_pdf, inputs, NOW, inputs[1], NOW)

    jobs.run_predictions(*inputs, warehouse, at(6))
    files_before = set(warehouse[PREDICTIONS].read().inputFiles())
    for as_of in (NOW, at(40)):
        assert jobs.run_predictions(*inputs, warehouse, as_of).count() == 0
    assert set(warehouse[PREDICTIONS].read().inputFiles()) == files_before
    assert set(values(warehouse[PREDICTIONS].read(), "created_at")) == {NOW, at(6)}


def test_backfill_is_point_in_time_correct_and_resumable(inputs, warehouse):
    def get_inputs_as_of(as_of):
        readings_df, weather_df = inputs
        return readings_df.where(F.col("ts") <= as_of), weather_df.where(
            F.col("fetched_at") <= as_of
        )

    jobs.catch_up(*inputs, warehouse, at(-21), at(-15))
    resumed_df = jobs.catch_up(*inputs, warehouse, at(-21), at(-4))
    assert set(values(resumed_df, "created_at")) == {at(-9)}
    assert jobs.load_model(TEMPERATURE_TASK, warehouse) is None

    stored_pdf = to_pandas(warehouse[PREDICTIONS].read())
    for run_ts, trained_at in [
        (at(-21), at(-39)),
        (at(-15), at(-15)),
        (at(-9), at(-15)),
    ]:
        run_pdf = stored_pdf[stored_pdf.created_at == run_ts]
        assert_scores_match_reference(
            run_pdf,
            get_inputs_as_of(trained_at),
            trained_at,
            get_inputs_as_of(run_ts)[1],
            run_ts,
        )


def test_device_is_skewed_only_if_one_training_window_exceeds_threshold(spark, setting):
    setting(SKEW_THRESHOLD_SETTING, "5")
    rows = [(i, "steady", at(240 * i), 20.0, None) for i in range(12)]
    rows += [(i, "burst", at(2000 + 24 * i), 20.0, None) for i in range(6)]
    schema = """
        reading_id BIGINT, device_id STRING, ts TIMESTAMP, temp_interior_c DOUBLE,
        temp_exterior_c DOUBLE"""
    assert features.find_skewed_devices(
        spark.createDataFrame(rows, schema), NOW
    ).keys == ["burst"]


def assert_least_squares_for_each_device(models_pdf, train_pdf):
    groups = train_pdf.dropna(subset=list(FORECAST_FEATURES)).groupby("device_id")
    assert sorted(models_pdf.device_id) == sorted(groups.groups)
    for model in models_pdf.to_dict("records"):
        device_pdf = groups.get_group(model["device_id"])
        x = np.column_stack(
            [device_pdf[list(FORECAST_FEATURES)], np.ones(len(device_pdf))]
        )
        weights = [
            *(model[f"coef_{name}"] for name in FORECAST_FEATURES),
            model["intercept"],
        ]
        min_rmse = compute_loss(
            TEMPERATURE_TASK,
            x @ np.linalg.lstsq(x, device_pdf.temp_interior_c)[0],
            device_pdf,
        )
        assert model["training_rows"] == len(device_pdf)
        assert model["rmse"] == pytest.approx(
            compute_loss(TEMPERATURE_TASK, x @ weights, device_pdf), abs=1e-6
        )
        assert model["rmse"] == pytest.approx(min_rmse, abs=1e-6)


def test_device_regressions_handle_one_or_two_readings(spark, inputs):
    sparse_rows = [
        make_reading("one", at(-5), 20.0),
        make_reading("two", at(-5), 20.0),
        make_reading("two", at(-50), 9.0),
    ]
    readings_df = inputs[0].unionByName(make_df(spark, "readings", sparse_rows))
    train_df = features.temperature_training_set(readings_df, inputs[1], NOW)
    assert_least_squares_for_each_device(
        to_pandas(fit_device_regressions(train_df)), to_pandas(train_df)
    )


@pytest.fixture(params=["data_dir", "tiny_data_dir", "odd_data_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_device_regressions_match_reference_on_fleet_data(spark, tables):
    models_pdf = to_pandas(plans.per_device_temperature_models(spark, tables))
    assert_least_squares_for_each_device(
        models_pdf, to_pandas(plans.temperature_training_set(spark, tables))
    )


def test_rise_model_matches_reference_on_fleet_data(spark, tables):
    terms_pdf = to_pandas(plans.train_rise_model(spark, tables)).set_index("term")
    train_pdf = to_pandas(plans.rise_training_set(spark, tables))
    weights, fill_values = fit_reference_model(RISE_TASK, train_pdf)
    assert list(terms_pdf.coefficient[[*FEATURES, "intercept"]]) == pytest.approx(
        weights, rel=1e-6
    )
    assert set(terms_pdf.positive_rows) == {train_pdf.will_increase_6h.sum()}
    assert list(terms_pdf.log_loss) == pytest.approx(
        [
            compute_loss(
                RISE_TASK,
                build_design_matrix(train_pdf, fill_values) @ weights,
                train_pdf,
            )
        ]
        * 6
    )
