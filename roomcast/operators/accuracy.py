"""Evaluate stored forecasts, predictions and alerts against actual sensor readings.

The actual for a device and hour is its mean indoor temperature in that hour. Readings are filtered
to the time range of the rows being evaluated.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.execution import (
    prepare_skew_join_lookup,
    pin,
    create_literal_df,
    collect_time_bounds,
    with_columns_no_pushdown,
)
from roomcast.functions.numbers import finite, is_finite
from roomcast.functions.times import (
    from_iso,
    hour_bucket,
    to_epoch_hour,
    seconds_between,
    shift_hours,
)
from roomcast.operators.alerts import BREACH_THRESHOLD_C
from roomcast.operators.features import RISE_STEPS, rise_label
from roomcast.operators.hourly import HOUR_KEY, hourly_means
from roomcast.operators.readings import filter_to_time_range
from roomcast.operators.series import add_future_temperature

# Temperatures at which notifications describe a room as warm and as hot, respectively.
HEAT_LEVELS = (28, 32)
CANDIDATE_THRESHOLDS = tuple(26 + step / 2 for step in range(17))


def forecast_accuracy(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and prediction interval coverage by lead time in whole hours."""
    valid_forecasts = forecasts.where(
        is_finite("predicted_temp")
        & (F.col("forecast_timestamp") > F.col("generated_at"))
    ).withColumnRenamed("forecast_timestamp", "hour_ts")
    actual = F.col("temperature_in")
    error = F.col("predicted_temp") - actual
    has_bounds = is_finite("lower_bound") & is_finite("upper_bound")
    is_within_bounds = actual.between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        valid_forecasts.distinct()
        .join(_get_hourly_actuals(readings, valid_forecasts), HOUR_KEY)
        .groupBy(
            F.ceil(seconds_between("generated_at", "hour_ts") / 3600).alias(
                "lead_hours"
            )
        )
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.when(has_bounds, is_within_bounds.cast("double"))).alias(
                "coverage"
            ),
        )
    )


def prediction_accuracy(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each regression run's temperature MAE and its confusion matrix for rises."""
    hourly_predictions = predictions.withColumnRenamed("prediction_hour", "hour_ts")
    actuals = add_future_temperature(
        _get_hourly_actuals(readings, hourly_predictions, RISE_STEPS), RISE_STEPS
    )
    actual = F.col("temperature_in")
    future = F.col("future_temp")
    error = F.abs(F.col("predicted_temp_c") - actual)
    predicted_rise = F.col("will_increase_6h")
    actual_rise = F.when(future.isNotNull(), rise_label(actual, future))
    return (
        hourly_predictions.distinct()
        .join(actuals, HOUR_KEY, "left")
        .groupBy("created_at")
        .agg(
            F.count(error).alias("scored_rows"),
            F.avg(error).alias("mae"),
            F.count_if(predicted_rise & actual_rise).alias("true_positives"),
            F.count_if(predicted_rise & ~actual_rise).alias("false_positives"),
            F.count_if(~predicted_rise & actual_rise).alias("false_negatives"),
            F.count_if(~predicted_rise & ~actual_rise).alias("true_negatives"),
        )
    )


def alert_outcomes(
    alerts: DataFrame, readings: DataFrame, threshold: float = BREACH_THRESHOLD_C
) -> DataFrame:
    """Count each device's alerts, those with a matching actual, and those the actual confirms."""
    unique_alerts = pin(
        _add_forecast_hour(alerts)
        .select("message_id", *HOUR_KEY, "predicted_temp")
        .distinct()
    )
    actual = F.col("temperature_in")
    return (
        unique_alerts.join(
            prepare_skew_join_lookup(
                _get_hourly_actuals(readings, unique_alerts), *HOUR_KEY
            ),
            HOUR_KEY,
            "left",
        )
        .groupBy("device_id")
        .agg(
            F.count("*").alias("alert_count"),
            F.count(actual).alias("checked_count"),
            F.count_if(actual >= threshold).alias("confirmed_count"),
            F.avg(F.abs(F.col("predicted_temp") - actual)).alias("mae"),
        )
    )


def evaluate_alert_thresholds(
    forecasts: DataFrame,
    readings: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    heat_levels: Sequence[int] = HEAT_LEVELS,
    horizon_hours: int = 6,
) -> DataFrame:
    """Count hits, misses and false alarms for each combination of heat level and alert threshold.

    A case is a (device, run) pair with an actual within ``horizon_hours`` after the run. It is hot
    if any of those actuals reaches the heat level, and alerted if the forecast for any of them
    reaches the threshold. Failed forecasts never trigger an alert. Every combination gets a row,
    with null rates where the denominator is zero.
    """
    generated_at = F.col("generated_at")
    in_horizon = forecasts.withColumnRenamed("forecast_timestamp", "hour_ts")
    in_horizon = in_horizon.where(
        F.col("hour_ts").between(generated_at, shift_hours(generated_at, horizon_hours))
    )
    cases = in_horizon.join(
        prepare_skew_join_lookup(_get_hourly_actuals(readings, in_horizon), *HOUR_KEY),
        HOUR_KEY,
    )
    cases = cases.groupBy("device_id", generated_at).agg(
        _highest_level_reached(heat_levels, F.max("temperature_in")).alias("heat"),
        _highest_level_reached(
            thresholds, F.max(finite(F.col("predicted_temp")))
        ).alias("warning"),
    )

    # Pre-aggregate each device's equivalent cases before exploding them over the parameter grid.
    pairs = [
        {"heat_level": level, "threshold": threshold}
        for level in heat_levels
        for threshold in thresholds
    ]
    grid = F.from_json(
        F.lit(json.dumps(pairs)), "ARRAY<STRUCT<heat_level INT, threshold DOUBLE>>"
    )
    placeholder = create_literal_df(forecasts.sparkSession, [(0,)], "count BIGINT")
    case_counts = cases.groupBy("device_id", "heat", "warning").count()
    grid_cases = case_counts.unionByName(placeholder, allowMissingColumns=True).select(
        "*", F.inline(grid)
    )

    is_hot = (F.col("heat") >= F.col("heat_level")).eqNullSafe(True)
    is_alerted = (F.col("warning") >= F.col("threshold")).eqNullSafe(True)

    def count_cases(condition: Column) -> Column:
        return F.sum(F.col("count") * condition.cast("int"))

    hits = count_cases(is_alerted & is_hot)
    false_alarms = count_cases(is_alerted & ~is_hot)
    return grid_cases.groupBy("heat_level", "threshold").agg(
        hits.alias("hits"),
        count_cases(is_hot & ~is_alerted).alias("misses"),
        false_alarms.alias("false_alarms"),
        count_cases(~is_hot & ~is_alerted).alias("quiet_cases"),
        F.count_distinct(F.when(is_hot & ~is_alerted, F.col("device_id"))).alias(
            "missed_devices"
        ),
        F.try_divide(hits, count_cases(is_hot)).alias("hit_rate"),
        F.try_divide(false_alarms, count_cases(is_alerted)).alias("false_alarm_share"),
    )


def heat_episodes(
    series: DataFrame,
    alerts: DataFrame,
    threshold: float = BREACH_THRESHOLD_C,
    max_gap_hours: int = 6,
) -> DataFrame:
    """Sessionize each device's hot hours into episodes and find the earliest alert for each.

    An episode ends at an observed hour below the threshold, or at a gap between readings of more
    than ``max_gap_hours``. Its ``verdict`` is ``warned`` if an alert predicted any of its hours,
    otherwise ``missed`` if it falls within the alert log's time range, and otherwise ``unknown``.
    """
    warnings = (
        _add_forecast_hour(alerts)
        .where(F.col("published_at") <= F.col("hour_ts"))
        .groupBy(*HOUR_KEY)
        .agg(F.min("published_at").alias("warned_at"))
    )
    device_window = Window.partitionBy("device_id").orderBy("hour_ts")
    hot_hour = F.when(F.col("temperature_in") >= threshold, to_epoch_hour("hour_ts"))
    gap_hours = F.lead(hot_hour).over(device_window) - hot_hour
    covered_hours = F.when(gap_hours <= max_gap_hours, gap_hours)
    # Forward-fill each hot hour over the missing hours up to the next one in the same episode.
    episode_hours = (
        series.withColumn("covered", covered_hours)
        .withColumn(
            "episode",
            F.count_if(F.lag("covered").over(device_window).isNull()).over(
                device_window
            ),
        )
        .where(hot_hour.isNotNull())
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.coalesce("covered", F.lit(1)) - 1))
        )
        .withColumn("hour_ts", shift_hours("hour_ts", F.col("step")))
    )
    log_start, log_end = collect_time_bounds(alerts, "published_at", "published_at")
    is_in_log_range = (F.min("hour_ts") >= log_start) & (F.max("hour_ts") <= log_end)
    verdict = F.when(F.count("warned_at") > 0, "warned").when(is_in_log_range, "missed")
    return (
        episode_hours.join(warnings, HOUR_KEY, "left")
        .groupBy("device_id", "episode")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            F.count_if(F.col("step") == 0).alias("hot_hours"),
            F.max("temperature_in").alias("peak_temp"),
            F.min("warned_at").alias("first_warned_at"),
            verdict.otherwise("unknown").alias("verdict"),
        )
        .drop("episode")
    )


def _highest_level_reached(levels: Sequence[float], value: Column) -> Column:
    return F.coalesce(
        *(F.when(value >= level, level) for level in sorted(levels, reverse=True))
    )


def _add_forecast_hour(alerts: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        alerts, {"hour_ts": hour_bucket(from_iso(F.col("forecast_for")))}
    )


def _get_hourly_actuals(
    readings: DataFrame, scored_df: DataFrame, lookahead_hours: int = 0
) -> DataFrame:
    end = shift_hours("hour_ts", lookahead_hours + 1)
    return hourly_means(
        filter_to_time_range(readings, scored_df, F.col("hour_ts"), end)
    )
