"""Features and labels for training and scoring the regression models."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.execution import broadcast_if_small
from roomcast.functions.times import calendar_features, event_date, to_epoch_hour
from roomcast.operators.ordered import SkewedKeys, lead
from roomcast.operators.readings import filter_lookback_window
from roomcast.operators.series import add_future_temperature
from roomcast.operators.weather import HORIZON_HOURS, get_forecast_horizon

TRAINING_DAYS = 30
RISE_STEPS = 6
RISE_DEGREES = 0.5

FEATURES = (
    "hour_of_day",
    "day_of_week",
    "real_outdoor_temp",
    "humidity",
    "estimated_outdoor_temp",
)
TEMPERATURE_LABEL = "temp_interior_c"
RISE_LABEL = "will_increase_6h"

_READING_COLUMNS = ("reading_id", "device_id", "ts")

# A global top-k ends in a single task, which merges the top rows from this many partitions.
_TOP_K_PARTITIONS = 16


def rise_label(
    current_temp: Column, future_temp: Column, degrees: float = RISE_DEGREES
) -> Column:
    """Return whether the temperature rises by strictly more than ``degrees``; false if unknown."""
    return F.coalesce(future_temp - current_temp > degrees, F.lit(False))


def temperature_labels(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the readings in the training window that have a non-null indoor temperature."""
    return _filter_training_window(readings, as_of).where(
        F.isnotnull(TEMPERATURE_LABEL)
    )


def rise_labels(
    readings: DataFrame,
    as_of: datetime,
    steps: int = RISE_STEPS,
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Label the readings in the training window by the temperature ``steps`` readings later.

    Duplicate rows and null temperatures count towards the offset. Readings with no future
    temperature are dropped.
    """
    recent_df = _filter_training_window(readings, as_of)
    indoor_temp = F.col("temp_interior_c")
    with_future_df = lead(
        recent_df,
        "device_id",
        ["ts", "reading_id"],
        indoor_temp,
        steps,
        "future_temp",
        crowds,
    )
    return _add_rise_label(with_future_df, indoor_temp)


def find_skewed_devices(readings: DataFrame, as_of: datetime) -> SkewedKeys:
    """Find the devices that are skewed keys in this or any later training window, in one scan."""
    day = F.unix_date(event_date("ts")).alias("day")
    daily_counts_df = (
        _filter_training_window(readings, as_of).groupBy("device_id", day).count()
    )
    window = (
        Window.partitionBy("device_id").orderBy("day").rangeBetween(-TRAINING_DAYS, 0)
    )
    rolling_counts_df = daily_counts_df.select(
        "device_id", F.sum("count").over(window).alias("rows")
    )
    return SkewedKeys.among(rolling_counts_df.groupBy("device_id").max("rows"))


def rise_labels_by_time(series: DataFrame, hours: int = RISE_STEPS) -> DataFrame:
    """Label each device-hour by the temperature ``hours`` later, regardless of reporting rate."""
    return _add_rise_label(
        add_future_temperature(series, hours), F.col("temperature_in")
    )


def _filter_training_window(readings: DataFrame, as_of: datetime) -> DataFrame:
    recent_df = filter_lookback_window(readings, as_of, timedelta(days=TRAINING_DAYS))
    return recent_df.select(*_READING_COLUMNS, "temp_interior_c", "temp_exterior_c")


def _add_rise_label(df: DataFrame, current_temp: Column) -> DataFrame:
    future_temp = F.col("future_temp")
    return df.where(future_temp.isNotNull()).withColumn(
        RISE_LABEL, rise_label(current_temp, future_temp)
    )


def add_features(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add calendar and weather features to rows that have ``ts`` and ``temp_exterior_c``.

    Weather is inner-joined on the clock hour, so a row fans out to one per fetch and location,
    and is dropped if its hour has no weather.
    """
    weather_features_df = weather.select(
        to_epoch_hour("forecast_hour").alias("_hour"),
        F.col("temp_c").alias("real_outdoor_temp"),
        "humidity",
    )
    return (
        df.withColumns({"_hour": to_epoch_hour("ts"), **calendar_features("ts")})
        .withColumnRenamed("temp_exterior_c", "estimated_outdoor_temp")
        .join(broadcast_if_small(weather_features_df), "_hour")
        .drop("_hour")
    )


def temperature_training_set(
    readings: DataFrame, weather: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the full training set for the temperature regression."""
    features_df = add_features(temperature_labels(readings, as_of), weather)
    return features_df.select(*_READING_COLUMNS, TEMPERATURE_LABEL, *FEATURES)


def rise_training_set(
    readings: DataFrame, weather: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the full training set for the rise classifier."""
    features_df = add_features(rise_labels(readings, as_of), weather)
    return features_df.select(*_READING_COLUMNS, RISE_LABEL, *FEATURES)


def cap_training_rows(training_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` training rows, with deterministic tie-breaking.

    Per-minute row counts locate the cutoff first, so only rows from the cutoff onward are ranked.
    """
    minute = (F.floor(F.unix_seconds("ts") / 60) * 60).alias("start")
    minute_counts_df = (
        training_df.groupBy(minute).count().orderBy(F.desc("start")).limit(limit)
    )
    newer_row_count = F.sum("count").over(Window.orderBy(F.desc("start"))) - F.col(
        "count"
    )
    required_minutes_df = minute_counts_df.withColumn(
        "newer_rows", newer_row_count
    ).where(F.col("newer_rows") < limit)
    (cutoff,) = required_minutes_df.agg(F.min("start")).first()

    candidates_df = training_df.where(F.col("ts") >= F.timestamp_seconds(F.lit(cutoff)))
    return (
        candidates_df.repartition(_TOP_K_PARTITIONS)
        .orderBy(
            F.desc("ts"),
            F.desc("reading_id"),
            F.asc_nulls_last("real_outdoor_temp"),
            F.asc_nulls_last("humidity"),
        )
        .limit(limit)
    )


def build_forecast_features(
    weather: DataFrame, as_of: datetime, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Build features for each upcoming hour, substituting the forecast for the outdoor sensor."""
    return (
        get_forecast_horizon(weather, as_of, hours)
        .withColumns(calendar_features("forecast_hour"))
        .withColumns(
            {
                "real_outdoor_temp": F.col("temp_c"),
                "estimated_outdoor_temp": F.col("temp_c"),
            }
        )
        .select(F.col("forecast_hour").alias("prediction_hour"), *FEATURES)
    )


def build_prediction_grid(
    features_df: DataFrame,
    devices: DataFrame,
    as_of: datetime,
    hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Pair every device with each ``features_df`` row whose ``prediction_hour`` is in the horizon.

    Devices are exploded to one row per clock hour of the horizon and joined on that hour, which
    keeps this an equi-join regardless of the size of either side.
    """
    first_hour = to_epoch_hour(F.lit(as_of))
    device_hours_df = devices.select(
        "device_id",
        F.explode(F.sequence(first_hour, first_hour + hours)).alias("_hour"),
    )
    grid_df = device_hours_df.join(
        features_df.withColumn("_hour", to_epoch_hour("prediction_hour")), "_hour"
    )
    return grid_df.select(
        "prediction_hour", "device_id", *features_df.drop("prediction_hour").columns
    )
