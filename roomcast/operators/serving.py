"""Batch serving of read requests, each evaluated as of its own request time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.execution import (
    is_broadcastable,
    prepare_skew_join_lookup,
    pin,
    collect_time_bounds,
)
from roomcast.functions.times import event_date, shift_hours
from roomcast.operators import reads
from roomcast.operators.ordered import (
    forward_fill,
    earliest_first_rank,
    max_row_per_key,
    add_running_count,
    top_n_per_key,
)
from roomcast.operators.readings import filter_to_time_range

ADMIN_USER_ID = "api-key-user"

# Numbered rows are joined by block, so a request for a hundred rows needs only a few probe rows.
_BLOCK_ROWS = 32


def authorize(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Add each request's ``verdict``: ``unauthorized``, ``not_found``, ``ok`` or ``forbidden``.

    The target is a user for the ``devices`` route and a device for all others. Only its owner and
    the administrator may read it.
    """
    owners = devices.select(
        F.col("device_id").alias("target_id"), F.struct("user_id").alias("device")
    )
    joined = requests.join(owners, "target_id", "left")
    return joined.select(
        *requests.columns, _authorization_verdict(F.col("device")).alias("verdict")
    )


def _authorization_verdict(device: Column) -> Column:
    targets_user = F.col("route") == "devices"
    owner = F.when(targets_user, F.col("target_id")).otherwise(device["user_id"])
    return (
        F.when(F.isnull("caller_id"), "unauthorized")
        .when(~targets_user & device.isNull(), "not_found")
        .when(_has_read_access(owner), "ok")
        .otherwise("forbidden")
    )


def _has_read_access(owner: Column) -> Column:
    return F.col("caller_id").isin(owner, ADMIN_USER_ID)


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.where(F.col("route") == route)


def _get_authorized_requests(
    requests: DataFrame, route: str, devices: DataFrame
) -> DataFrame:
    authorized = authorize(_filter_by_route(requests, route), devices).where(
        F.col("verdict") == "ok"
    )
    return authorized.select(
        "request_id", "requested_at", F.col("target_id").alias("device_id")
    )


def serve_user_devices(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each authorized request's device list, truncated once per user before the join."""
    authorized = _filter_by_route(requests, "devices").where(
        _has_read_access(F.col("target_id"))
    )
    user_devices = reads.get_user_devices(devices).withColumn(
        "device_count", F.count("*").over(Window.partitionBy("user_id"))
    )
    joined = authorized.join(
        prepare_skew_join_lookup(user_devices, "user_id"),
        F.col("target_id") == F.col("user_id"),
    )
    return joined.select(
        "request_id",
        "device_id",
        "user_id",
        "device_name",
        "firmware_version",
        "last_seen",
        "last_telemetry.temp_interior_c",
        "device_count",
    )


def serve_device_latest(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each request's verdict, plus the latest device state if the verdict is ``ok``."""
    states = reads.get_latest_device_state(devices)
    state_struct = F.struct(*states.drop("device_id").columns)
    state_lookup = states.select(
        F.col("device_id").alias("target_id"), state_struct.alias("device")
    )
    return (
        _filter_by_route(requests, "latest")
        .join(state_lookup, "target_id", "left")
        .withColumn("verdict", _authorization_verdict(F.col("device")))
        .withColumn("device", F.when(F.col("verdict") == "ok", F.col("device")))
        .select(
            "request_id", F.col("target_id").alias("device_id"), "verdict", "device.*"
        )
    )


def serve_device_history(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each authenticated request's latest readings, within its time window and row limit.

    Device ownership is not checked. To enforce it, pass only the ``ok`` rows from ``authorize``.
    """
    hours = _bounded_parameter(
        "hours_param", reads.HISTORY_HOURS, reads.MAX_HISTORY_HOURS
    )
    limit = _bounded_parameter(
        "limit_param", reads.HISTORY_ROWS, reads.MAX_HISTORY_ROWS
    )
    valid_requests = (
        _filter_by_route(requests, "history")
        .where(F.isnotnull("caller_id") & (hours >= 0) & (limit > 0))
        .select(
            "request_id",
            "requested_at",
            F.col("target_id").alias("device_id"),
            shift_hours("requested_at", -hours).alias("window_start"),
            limit.alias("limit"),
        )
    )
    recent = filter_to_time_range(
        readings, valid_requests, F.col("window_start"), F.col("requested_at")
    )
    requested_readings = _filter_requested_readings(
        recent.select("device_id", "reading_id", *reads.HISTORY_COLUMNS), valid_requests
    )
    return (
        _get_latest_readings_per_request(valid_requests, requested_readings)
        .where(F.col("ts") >= F.col("window_start"))
        .select("request_id", "row_no", "device_id", *reads.HISTORY_COLUMNS)
    )


def _filter_requested_readings(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter each device's readings to the overall time range of its requests.

    The result is read several times, so it is materialized if the join requires a shuffle.
    """
    time_ranges = requests.groupBy(F.col("device_id").alias("asked_id")).agg(
        F.min("window_start").alias("first"), F.max("requested_at").alias("last")
    )
    join_condition = (F.col("device_id") == F.col("asked_id")) & F.expr(
        "ts BETWEEN first AND last"
    )
    if is_broadcastable(time_ranges):
        return readings.join(F.broadcast(time_ranges), join_condition, "left_semi")
    return pin(
        readings.join(
            prepare_skew_join_lookup(time_ranges, "asked_id"),
            join_condition,
            "left_semi",
        )
    )


def _bounded_parameter(name: str, default: int, max_value: int) -> Column:
    """Clamp a request parameter. Any negative is invalid, and -1 avoids timestamp overflow."""
    return F.greatest(
        F.least(F.coalesce(name, F.lit(default)), F.lit(max_value)), F.lit(-1)
    )


def _get_latest_readings_per_request(
    requests: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each request's latest ``limit`` readings at or before its time, ranked by ``row_no``.

    A direct join would be quadratic for a high-volume device. Instead, requests and readings are
    unioned and ordered newest first per device. A running count numbers the readings and gives each
    request its offset, so the request joins only the blocks holding the next ``limit`` readings.
    """
    request_events = requests.select(
        "device_id", F.col("requested_at").alias("ts"), F.struct("*").alias("request")
    )
    events = readings.unionByName(request_events, allowMissingColumns=True)
    order_by = [F.desc("ts"), F.desc_nulls_first("reading_id"), "request.request_id"]
    timeline = pin(
        add_running_count(events, "device_id", order_by, F.isnull("request"), "number")
    )
    row_number = F.col("number")
    offset = F.col("skipped")
    numbered_readings = timeline.where(F.isnull("request")).withColumn(
        "block", _block_index(row_number)
    )
    probes = (
        timeline.where(F.isnotnull("request"))
        .select("request.*", row_number.alias("skipped"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    _block_index(offset + 1), _block_index(offset + F.col("limit"))
                )
            ),
        )
    )
    join_keys = ["device_id", "block"]
    if is_broadcastable(probes):
        probes = F.broadcast(probes)
    elif is_broadcastable(probe_keys := probes.select(join_keys).distinct()):
        numbered_readings = numbered_readings.join(
            F.broadcast(probe_keys), join_keys, "left_semi"
        )
    return (
        probes.join(numbered_readings, join_keys)
        .where((row_number - offset).between(1, F.col("limit")))
        .withColumn("row_no", (row_number - offset).cast("int"))
    )


def _block_index(row_number: Column) -> Column:
    return F.floor(row_number / _BLOCK_ROWS)


def serve_latest_prediction(
    requests: DataFrame, devices: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the first predicted hour of the device's latest run as of each authorized request.

    This is an as-of join: each run is reduced to its first hour, unioned with the requests and
    forward-filled onto later requests. Requests made before the first run get nulls.
    """
    first_request_at, last_request_at = collect_time_bounds(
        _filter_by_route(requests, "prediction_latest"), "requested_at", "requested_at"
    )
    # Only the latest run before the first request matters, so clamp earlier runs to that timestamp.
    prediction_events = predictions.where(
        F.col("created_at") <= last_request_at
    ).select(
        "device_id",
        F.greatest("created_at", first_request_at).alias("requested_at"),
        F.struct(*reads.PREDICTION_COLUMNS).alias("run"),
    )
    order_by = ["run.created_at", earliest_first_rank("run.prediction_hour")]
    runs = max_row_per_key(prediction_events, ["device_id", "requested_at"], order_by)
    authorized = _get_authorized_requests(requests, "prediction_latest", devices)
    events = pin(authorized.unionByName(runs, allowMissingColumns=True))
    timeline = forward_fill(events, "device_id", ["requested_at", "request_id"], "run")
    return timeline.where(F.isnotnull("request_id")).select(
        "request_id", "device_id", "run.*"
    )


def serve_upcoming_predictions(
    requests: DataFrame, devices: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the first 24 predictions for the next 24 hours, as of each authorized request.

    Joining on date limits each request to the two dates its window overlaps. Duplicate rows each
    get a row number: they are collapsed to a count before the join and exploded after the limit.
    """
    requested_at = F.col("requested_at")
    window_end = shift_hours("requested_at", reads.UPCOMING_HOURS)
    authorized = _get_authorized_requests(
        requests, "prediction_today", devices
    ).withColumn(
        "date", F.explode(F.sequence(event_date(requested_at), event_date(window_end)))
    )
    time_bounds = collect_time_bounds(
        _filter_by_route(requests, "prediction_today"), requested_at, window_end
    )
    prediction_counts = (
        predictions.where(F.col("prediction_hour").between(*time_bounds))
        .groupBy("device_id", *reads.PREDICTION_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("date", event_date("prediction_hour"))
    )
    candidates = authorized.join(prediction_counts, ["device_id", "date"]).where(
        (F.col("created_at") <= requested_at)
        & F.col("prediction_hour").between(requested_at, window_end)
    )
    order_by = ["prediction_hour", F.desc("created_at")]
    running_count = F.sum("copies").over(
        Window.partitionBy("request_id").orderBy("row_no")
    )
    row_numbers = F.sequence("first", F.least("last", F.lit(reads.UPCOMING_ROW_LIMIT)))
    return (
        top_n_per_key(candidates, ["request_id"], order_by, reads.UPCOMING_ROW_LIMIT)
        .withColumn("last", running_count)
        .withColumn("first", F.col("last") - F.col("copies") + 1)
        .where(F.col("first") <= reads.UPCOMING_ROW_LIMIT)
        .withColumn("row_no", F.explode(row_numbers.cast("ARRAY<INT>")))
        .select("request_id", "row_no", "device_id", *reads.PREDICTION_COLUMNS)
    )
