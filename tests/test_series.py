"""Tests for hourly averages, time series resampling and model training sets."""

import pytest

from roomcast.jobs.hourly import VIEW_NAME, publish_hourly_view
from roomcast.operators import features, series
from tests.building import NOW, at, make_df, make_reading, values, make_weather


def make_series(spark, points):
    rows = [make_reading(device, at(hour), temp) for device, hour, temp in points]
    return series.hourly_series(make_df(spark, "readings", rows), NOW)


def test_hourly_view_averages_inputs_while_training_join_fans_out(spark):
    reading_rows = [
        make_reading("a", at(0.1), 20.0),
        make_reading("a", at(0.9), 22.0),
        make_reading("a", at(1), 25.0),
    ]
    weather_rows = [make_weather(NOW, temp) for temp in (30.0, 32.0, 34.0)] + [
        make_weather(at(1.5), 40.0)
    ]
    inputs = (
        make_df(spark, "readings", reading_rows),
        make_df(spark, "weather_hours", weather_rows),
        NOW,
    )

    publish_hourly_view(*inputs)
    view_df = spark.sql(f"SELECT temperature_in, temperature_out FROM {VIEW_NAME}")
    assert values(view_df) == [(21.0, 32.0), (25.0, None)]
    assert features.temperature_training_set(*inputs).count() == 2 * 3 + 1


def test_gaps_are_detected_and_linearly_interpolated(spark):
    observed_df = make_series(
        spark, [("a", -4, 20.0), ("a", -3, None), ("a", -1, 26.0), ("b", 0, 5.0)]
    )
    assert values(series.find_reporting_gaps(observed_df)) == [("a", at(-3), at(-2), 2)]
    assert values(series.regularize_hourly(observed_df)) == [
        ("a", at(-4), 20.0, False),
        ("a", at(-3), 22.0, True),
        ("a", at(-2), 24.0, True),
        ("a", at(-1), 26.0, False),
        ("b", NOW, 5.0, False),
    ]


@pytest.mark.parametrize(("period", "enough"), [(24, 48), (5, 9)])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, period, enough):
    def get_seasonal_component(hour):
        return hour % period - (period - 1) / 2

    lengths = {"long": enough, "short": enough - 1}
    points = [
        (device, h, 0.1 * h + get_seasonal_component(h))
        for device, n in lengths.items()
        for h in range(n)
    ]
    components_df = series.decompose_series(
        series.regularize_hourly(make_series(spark, points)), period
    )
    for device, hour_ts, _, trend, seasonal, remainder in values(components_df):
        hour = int((hour_ts - NOW).total_seconds() // 3600)
        has_trend = period // 2 <= hour < lengths[device] - period // 2
        assert trend == (pytest.approx(0.1 * hour) if has_trend else None)
        assert seasonal == (
            pytest.approx(get_seasonal_component(hour)) if device == "long" else None
        )
        assert remainder == (
            pytest.approx(0) if has_trend and device == "long" else None
        )


def test_rise_label_requires_increase_over_half_degree_six_readings_later(
    spark, crowding
):
    temps = [20.0, 20.0, None, 20.0, 0.0, 0.0, 20.5, 20.75, 30.0, None, 9.0]
    rows = [make_reading("a", at(minutes=n // 2), temp) for n, temp in enumerate(temps)]
    labels_df = features.rise_labels(make_df(spark, "readings", rows), NOW)
    expected = [(0, False), (1, True), (2, False), (4, True)]
    assert values(labels_df, "reading_id", "will_increase_6h") == expected


def test_time_based_labels_require_observation_exactly_six_hours_later(spark):
    observed_df = make_series(
        spark, [("a", -7, 9.0), ("a", -6, 20.0), ("a", 0, 21.0), ("b", -1, 1.0)]
    )
    assert values(features.rise_labels_by_time(observed_df)) == [
        ("a", at(-6), 20.0, 21.0, True)
    ]


@pytest.mark.parametrize("limit", [1, 3, 4, 10, 99])
def test_training_row_limit_can_split_rows_of_same_reading(spark, limit):
    readings_df = make_df(
        spark,
        "readings",
        [make_reading("a", at(seconds=40 * n), 20.0) for n in range(6)],
    )
    weather_df = make_df(
        spark, "weather_hours", [make_weather(NOW, temp) for temp in (None, 2.0, 1.0)]
    )
    train_df = features.temperature_training_set(readings_df, weather_df, NOW)
    expected_order = [
        (n, temp) for n in reversed(range(6)) for temp in (1.0, 2.0, None)
    ]
    capped_rows = values(
        features.cap_training_rows(train_df, limit), "reading_id", "real_outdoor_temp"
    )
    assert sorted(capped_rows, key=expected_order.index) == expected_order[:limit]


def test_prediction_grid_covers_horizon_starting_mid_hour(spark):
    as_of = at(minutes=20)
    weather_df = make_df(
        spark,
        "weather_hours",
        [make_weather(at(h), 20.0) for h in (0, 0.5, 24.25, 24.5)],
    )
    devices_df = make_df(spark, "devices", [{"device_id": "a"}, {"device_id": "b"}])
    grid_df = features.build_prediction_grid(
        features.build_forecast_features(weather_df, as_of), devices_df, as_of
    )
    expected = [(at(hour), device) for hour in (0.5, 24.25) for device in "ab"]
    assert values(grid_df, "prediction_hour", "device_id") == expected
